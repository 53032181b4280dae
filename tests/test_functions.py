import json
import random
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbwatch.functions import strict_json, text, times
from tests.building import utc_datetime, event, make_df
from tests.comparing import collect_dicts

pytestmark = pytest.mark.usefixtures("spark")


def evaluate_column_function(function, inputs):
    input_df = make_df("text string", [(value,) for value in inputs])
    return [
        row["out"]
        for row in collect_dicts(input_df.select(function(F.col("text")).alias("out")))
    ]


def assert_outputs(function, expected):
    assert dict(zip(expected, evaluate_column_function(function, expected))) == expected


def test_timestamps_are_parsed_to_utc():
    assert_outputs(
        times.parse_instant,
        {
            "2024-01-07T23:59:59Z": utc_datetime("2024-01-07 23:59:59"),
            "2024-01-08T01:00:00+02:00": utc_datetime("2024-01-07 23:00"),
            "2024-01-08T01:00:00-0330": utc_datetime("2024-01-08 04:30"),
            "2024-01-08T01:00:00+02": utc_datetime("2024-01-07 23:00"),
            "2024-01-07T23:59:59.123456789+00:00": utc_datetime(
                "2024-01-07 23:59:59.123456"
            ),
            "2024-03-10T02:30:00": utc_datetime("2024-03-10 02:30"),
            "2024-03-10 02:30:00.5": utc_datetime("2024-03-10 02:30:00.5"),
            "2025-03-10T12:00Z": utc_datetime("2025-03-10 12:00"),
            "2025-03-10T12:00": utc_datetime("2025-03-10 12:00"),
            "2025-03-10T12:00-01:00": utc_datetime("2025-03-10 13:00"),
            "2025-03-10T12:00:00,25Z": utc_datetime("2025-03-10 12:00:00.25"),
            "20250310T120001Z": utc_datetime("2025-03-10 12:00:01"),
        },
    )


def test_invalid_timestamps_parse_to_null():
    inputs = [
        "junk",
        "",
        None,
        "2025",
        "12:30:00",
        "now",
        "2025-02-29T00:00:00Z",
        "1741564800",
    ]
    inputs += [
        "0000-00-00T00:00:00Z",
        "2025-01-01T25:00:00Z",
        "2025-01-01T00:00:00+99:00",
    ]
    inputs += ["2025-03-10T12:00:0NZ", "2025-03-10T12:00:0 Z", "2025-03-10T12Z"]
    assert_outputs(times.parse_instant, dict.fromkeys(inputs))


def test_weeks_start_on_monday_in_utc():
    assert_outputs(
        lambda col: times.week_start(times.parse_instant(col)),
        {
            "2024-01-07T23:59:59.999999Z": utc_datetime("2024-01-01"),
            "2024-01-08T00:00:00Z": utc_datetime("2024-01-08"),
            "2024-01-08T01:00:00+02:00": utc_datetime("2024-01-01"),
            "2025-01-01T00:00:00Z": utc_datetime("2024-12-30"),
            "1969-12-28T23:59:59.5Z": utc_datetime("1969-12-22"),
        },
    )
    assert times.get_week_start(utc_datetime("2024-01-08T01:00+02:00")) == datetime(
        2024, 1, 1, tzinfo=UTC
    )


def test_dates_and_periods_round_down():
    assert_outputs(
        lambda col: times.utc_date(times.parse_instant(col)),
        {
            "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
            "2025-01-01T00:00:00Z": date(2025, 1, 1),
        },
    )
    noon = F.lit(datetime(2025, 1, 1, 12, tzinfo=UTC))
    assert_outputs(
        lambda col: times.periods_between(times.parse_instant(col), noon, 1),
        {
            "2025-01-01T11:59:58.5Z": 1,
            "2025-01-01T12:00:00Z": 0,
            "2025-01-01T12:00:00.5Z": -1,
        },
    )


def test_numeric_ids():
    valid_ids = {"007": 7, " +7 ": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    invalid_ids = dict.fromkeys(
        [str(2**63), "7.0", "7e1", "0x7", "7L", "\u0667", "", "+", "7 7", None]
    )
    assert_outputs(text.numeric_id, valid_ids | invalid_ids)


def test_only_leading_and_trailing_whitespace_is_stripped():
    assert_outputs(
        text.stripped, {" \ta/b \r": "a/b", "\xa0a b\u3000\u2028": "a b", "\x85 ": ""}
    )
    assert_outputs(text.stripped, {"\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a"})


def test_only_ascii_letters_are_lowercased():
    assert_outputs(text.ascii_lower, {"Acme/ÜBER": "acme/Über"})


def loaded(json_str):
    """Parse a string as standard JSON, returning ``...`` if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(json_str, parse_constant=reject_constant)
    except ValueError:
        return ...


def generate_corrupted_copies(json_str, count):
    """Yield deliberately corrupted copies of a JSON string as synthetic test input."""
    rng = random.Random(3)
    fragments = [
        "",
        "}",
        "]",
        "{",
        "[",
        ",",
        '"',
        "'",
        ":",
        "\\",
        "\t",
        "NaN",
        "tru",
        "0",
        json_str,
    ]
    for _ in range(count):
        start = rng.randint(0, len(json_str))
        end = rng.choice([start, start + 1, rng.randint(start, len(json_str))])
        yield json_str[:start] + rng.choice(fragments) + json_str[end:]
    yield from (
        f"{json_str}{suffix}"
        for suffix in ["", " ", "]", "}", ",{}", '],"x":[1', ",null"]
    )


def test_json_object_validation_matches_python():
    payload = {"commits": [{"message": "a"}, {}], "n": 1.5}
    inputs = ["null", "[]", "{}", '""', "1", "", '"{}"']
    for json_str in [
        event("1", payload=payload),
        event("1", repo=[{"name": "x"}], payload=payload),
    ]:
        inputs += generate_corrupted_copies(json_str, 2000)
    parsed = evaluate_column_function(
        lambda col: strict_json.parse_object(col, "repo: struct<name: string>"), inputs
    )
    for json_str, struct, is_json in zip(
        inputs, parsed, evaluate_column_function(strict_json.is_json, inputs)
    ):
        assert (struct is not None) == isinstance(loaded(json_str), dict), json_str
        assert is_json == (loaded(json_str) is not ...), json_str


def parse_ids(body):
    return strict_json.parse_objects(body, "id: string")


def payload_of(line):
    return strict_json.field_json(line, "payload")


def test_json_injection_cannot_escape_wrapper():
    # Synthetic inputs crafted to close the parser's JSON wrapper early.
    injection_inputs = [
        '{"id":"30"}],"items":[{"id":"40"}',
        '[{"id":"30"}]],"items":[[{"id":"40"}]',
    ]
    assert_outputs(
        lambda col: strict_json.parse_object(col, "id: string"),
        dict.fromkeys(injection_inputs),
    )
    assert_outputs(parse_ids, dict.fromkeys(injection_inputs))


def test_numeric_literals_are_preserved_verbatim():
    numbers = [
        "0.12345678901234567890123",
        "1e400",
        "1.50",
        "1.5",
        "-0.0",
        "2E-3",
        "9" * 30,
    ]
    objects = [
        f'{{"id":{number},"text":"a:1.50 \\" 2.0","more":[{number}]}}'
        for number in numbers
    ]
    values = [*numbers, *objects]
    assert_outputs(
        payload_of, {f'{{"payload": {value}}}': value for value in [*values, '"1.50"']}
    )
    assert_outputs(strict_json.array_elements, {f"[{', '.join(values)}]": values})
    ids = [{"id": number} for number in numbers]
    assert_outputs(
        lambda col: strict_json.parse_object(col, "id: string"), dict(zip(objects, ids))
    )
    assert_outputs(
        parse_ids,
        {f"[{','.join(objects)}]": ids, f"[{','.join(objects)},7]": [*ids, None]},
    )


def test_json_array_validation_matches_python():
    inputs = [
        "null",
        "[]",
        "{}",
        '""',
        "1",
        "",
        '"[]"',
        *generate_corrupted_copies(f"[{event(1)},7,[{{}}]]", 2000),
    ]
    inputs += generate_corrupted_copies(f"[{event(1)},null,{event(2)}]", 2000)
    for json_str, structs in zip(inputs, evaluate_column_function(parse_ids, inputs)):
        assert (structs is not None) == isinstance(loaded(json_str), list), json_str


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
    | st.sampled_from(["{}", '{"id":"1"}', '"{']),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(st.lists(json_values, min_size=1, max_size=20))
def test_nested_json_round_trips(values):
    [structs] = evaluate_column_function(parse_ids, [json.dumps(values)])
    [elements] = evaluate_column_function(
        strict_json.array_elements, [json.dumps(values)]
    )
    objects = [value if isinstance(value, dict) else None for value in values]
    assert [
        struct and json.loads(json_str) for struct, json_str in zip(structs, elements)
    ] == objects

    payloads = evaluate_column_function(
        payload_of, [json.dumps({"payload": value}) for value in values]
    )
    assert [payload and json.loads(payload) for payload in payloads] == values


def test_large_json_is_parsed_without_truncation():
    body = "é" * 300_000
    line = json.dumps({"payload": {"body": body}, "id": "last"})
    schema = "id: string, payload: string"
    [parsed] = evaluate_column_function(
        lambda col: strict_json.parse_object(col, schema), [line]
    )
    assert (parsed["id"], json.loads(parsed["payload"])) == ("last", {"body": body})
    payload = {"body": '\\"' * 200_000, "sizes": [1] * 200_000, "share": 0.5}
    assert (
        json.loads(
            evaluate_column_function(payload_of, [json.dumps({"payload": payload})])[0]
        )
        == payload
    )
