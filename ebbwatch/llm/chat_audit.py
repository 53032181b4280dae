"""Compute digests of formatted conversations for round-trip validation against their source."""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ebbwatch.llm.chat_template import ChatTemplate, extract_loss_text, parse_turns

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_TEXT_COLUMNS = ("turns", "loss")


def conversation_digests(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row of digests per ``conv_id`` from the formatted output of ``collect_turns``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a line
    feed. ``loss_sha256`` hashes the ``loss_chars`` unescaped code points under the loss mask.
    ``formatted_chars`` is the formatted length, and ``extra_columns`` come from the first part.

    Only multipart conversations are shuffled. SHA-256 is sequential, so their parts are parsed in
    parallel and then streamed in order through a single task, one batch at a time.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    text = F.col("formatted")
    parsed = {
        "turns": parse_turns(text, template),
        "loss": extract_loss_text(text, F.col("loss_spans")),
    }
    parts = formatted.withColumns(parsed).select(
        "conv_id",
        "whole",
        "part",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("turns", serialize_turn), "").alias("turns"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        "loss",
        F.length(text).cast("bigint").alias("formatted_chars"),
        *extra_columns,
    )
    single_part = parts.where("whole").withColumns(
        {name: F.sha2(name, 256) for name in _TEXT_COLUMNS}
    )
    multipart = (
        parts.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digests = single_part.drop("whole", "part").unionByName(
        _stream_digests(multipart.drop("whole", "part"))
    )
    return digests.withColumnsRenamed(
        {name: f"{name}_sha256" for name in _TEXT_COLUMNS}
    )


def _stream_digests(sorted_parts: DataFrame) -> DataFrame:
    schema = to_arrow_schema(sorted_parts.schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist([_merge_parts(parts)], schema)

    return sorted_parts.mapInArrow(compute_digests, sorted_parts.schema)


def _merge_parts(parts: Iterator[dict]) -> dict:
    """Merge all parts into the first, summing counts and replacing text columns with digests."""
    first, counts = next(parts), Counter()
    hashers = {name: hashlib.sha256() for name in _TEXT_COLUMNS}
    for part in chain([first], parts):
        counts.update({name: part[name] for name in _COUNT_COLUMNS})
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return {
        **first,
        **counts,
        **{name: hasher.hexdigest() for name, hasher in hashers.items()},
    }
