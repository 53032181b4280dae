"""Strict ``from_json`` wrappers for potentially malformed input.

``from_json`` stops after the first value and returns partial results on error, so concatenated
or truncated events would appear valid. To detect these, the input is parsed as the first element
of an array that ends with a sentinel. The sentinel is the second element only if the input is
exactly one complete JSON value. The sentinel and the array's field name are randomly generated,
so the input cannot spoof them.

``from_json`` also converts floating-point literals to doubles, even for string fields. These
literals are quoted before parsing to preserve their original digits.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END, _ITEMS, _NUMBER = (
    f"{name}_{secrets.token_hex(8)}" for name in ("end", "items", "number")
)
_SENTINEL_OBJECT = f'{{"{_END}":true}}'
_OBJECT_START = r"\A[ \t\r\n]*\{"
_QUOTED_BRACE = r'"(?:\{|\\u007[bB])'
_STRINGIFIED_DOUBLE = r"[0-9]\.[0-9]|Infinity"
_MAY_CONTAIN_FLOAT = r"[:,\[]\s*+-?[0-9]++[.eE]"
# Captures the text before the next float outside a string, then the float unless it is a key.
_NEXT_FLOAT = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Returns false for null input."""
    items = F.from_json(
        _wrap_text("[", text, f',"{_END}"]'), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.get(items, 1).eqNullSafe(_END)


def parse_object(text: Column, fields: str) -> Column:
    """Parse exactly one JSON object into a struct of the DDL ``fields``; otherwise return null.

    A type mismatch nulls only the affected field. ``from_json`` flags both type mismatches and
    malformed JSON as corrupt records, so only flagged rows are parsed again to tell them apart.
    """

    def extract_if_valid(parsed: Column) -> Column:
        is_complete = F.when(
            parsed["trouble"].isNull(), F.get(parsed[_ITEMS], 1)[_END]
        ).otherwise(text.rlike(_OBJECT_START) & is_json(text))
        return F.when(is_complete, F.get(parsed[_ITEMS], 0).dropFields(_END))

    return _parse_with_sentinel(
        text, _SENTINEL_OBJECT, f"struct<{fields}, {_END}: boolean>", extract_if_valid
    )


def parse_objects(text: Column, fields: str) -> Column:
    """Parse each element like ``parse_object``; null unless the text is exactly one JSON array.

    Arrays of well-formed objects are parsed in one pass. Others are split into elements first.
    """
    # Once unquoted, a string that starts with a brace looks like an object, so detect element
    # types from a copy with those braces removed.
    type_probes = _split_json_array(F.regexp_replace(text, _QUOTED_BRACE, '"'))
    parsed_per_element = F.zip_with(
        _split_json_array(_quote_floats(text)),
        type_probes,
        lambda item, probe: F.when(
            probe.startswith("{"), F.from_json(item, f"struct<{fields}>")
        ),
    )

    def extract_if_valid(parsed: Column) -> Column:
        objects = F.get(parsed[_ITEMS], 0)
        sentinel = F.get(F.get(parsed[_ITEMS], 1), 0)
        return F.when(parsed["trouble"].isNotNull(), parsed_per_element).when(
            sentinel[_END],
            F.transform(objects, lambda element: element.dropFields(_END)),
        )

    item_type = f"array<struct<{fields}, {_END}: boolean>>"
    return _parse_with_sentinel(
        text, f"[{_SENTINEL_OBJECT}]", item_type, extract_if_valid
    )


def array_elements(text: Column) -> Column:
    """Return each element as a string, or null unless the text is exactly one JSON array."""
    return F.transform(_split_json_array(_mark_floats(text)), _restore_floats)


def field_json(text: Column, field: str) -> Column:
    """Extract a field from a valid JSON object as JSON text; null if it is missing or null."""
    variant = F.from_json(text, f"{field} variant")[field]
    has_quoted_brace = text.contains('"{') | text.contains("\\u007")

    def to_json_text(value: Column) -> Column:
        # Parsing strips the quotes from JSON strings, so restore them.
        may_be_string = value.isNotNull() & (~value.startswith("{") | has_quoted_brace)
        is_string = may_be_string & (F.schema_of_variant(variant) == "STRING")
        return F.when(is_string, F.to_json(variant)).otherwise(_restore_floats(value))

    return _bind_once(
        F.from_json(_mark_floats(text), f"{field} string")[field], to_json_text
    )


def _split_json_array(text: Column) -> Column:
    arrays = F.from_json(
        _wrap_text("[", text, f',["{_END}"]]'),
        "array<array<string>>",
        _STRICT_JSON_OPTIONS,
    )
    return _bind_once(
        arrays,
        lambda parsed: F.when(F.get(F.get(parsed, 1), 0) == _END, F.get(parsed, 0)),
    )


def _parse_with_sentinel(
    text: Column, sentinel: str, item_type: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse the text and the sentinel as array elements, then apply ``extract`` to the result.

    ``trouble`` is the corrupt record column. The text is parsed again with floats quoted only if
    the first result may contain a stringified double.
    """
    schema = f"struct<{_ITEMS}: array<{item_type}>, trouble: string>"
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "trouble"}

    def parse_if_needed(parsed: Column, is_retry: Column) -> Column:
        source = F.when(is_retry, _quote_floats(text)).otherwise(text)
        wrapped = _wrap_text(f'{{"{_ITEMS}":[', source, f",{sentinel}]}}")
        should_parse = ~is_retry | parsed.cast("string").rlike(_STRINGIFIED_DOUBLE)
        return F.when(should_parse, F.from_json(wrapped, schema, options)).otherwise(
            parsed
        )

    return F.aggregate(
        F.lit([False, True]), F.lit(None).cast(schema), parse_if_needed, extract
    )


def _quote_floats(text: Column, prefix: str = "") -> Column:
    return F.regexp_replace(text, _NEXT_FLOAT, f'$1"{prefix}$2"')


def _mark_floats(text: Column) -> Column:
    marked = _quote_floats(text, _NUMBER)
    return F.when(text.rlike(_MAY_CONTAIN_FLOAT), marked).otherwise(text)


def _restore_floats(text: Column) -> Column:
    restored = F.regexp_replace(text, f'"?{_NUMBER}([^"]*+)"?', "$1")
    return F.when(text.contains(_NUMBER), restored).otherwise(text)


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]
