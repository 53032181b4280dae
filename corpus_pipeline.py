"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input columns, regardless of their names. Every stage accepts an
empty DataFrame.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import mixing, quality, sharding
from ebbwatch.llm.decontamination import drop_contaminated
from ebbwatch.llm.near_duplicates import SimHashSettings, drop_near_duplicates
from ebbwatch.llm.queries import CURRICULUM, MIX, SHARDS, read_table
from ebbwatch.llm.words import word_count
from ebbwatch.sources.scratch import scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the standard quality policy, dropping null and empty texts. Does not deduplicate."""
    evaluated = quality.with_verdict(
        quality.with_quality_metrics(_pack_document(docs, "text")), quality.STANDARD
    )
    return evaluated.filter("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last)."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=3))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times according to the curriculum, in training order.

    Each epoch of a source is ordered by increasing difficulty. A null source is treated as a
    separate source, and texts with no words are excluded.
    """
    schedules = mixing.assign_schedules_round_robin(docs, CURRICULUM)
    packed = _pack_document(docs, "doc_id", "source")
    num_words = word_count("document.text")
    difficulty = mixing.reading_level("document.text", num_words)
    positioned = mixing.with_positions(
        packed, schedules, num_words, MIX, difficulty=difficulty
    )
    return mixing.training_order(positioned).select("document.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` columns, giving each row a unique slot.

    Rows read from Parquet keep their stored (curriculum) order. Other inputs are ordered by id.
    """
    return sharding.with_shards(
        docs, SHARDS, _output_sort_order(docs), sharding.record_bytes("text")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written under ``spark.checkpoint.dir`` and read back, so losing an
    executor recomputes at most part of one stage. Each checkpoint is deleted once the next one
    is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = scratch_folder(spark)
    previous_stage = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(checkpoint_dir / name)
        docs = spark.read.parquet(checkpoint_dir / name)
        if previous_stage:
            checkpoint_dir.remove(previous_stage)
        previous_stage = name
    return docs


def _pack_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct that operators won't overwrite."""
    return docs.select(*columns, F.struct("*").alias("document"))


def _output_sort_order(docs: DataFrame) -> list[Column]:
    try:
        metadata = docs.metadataColumn("_metadata")
        # Part file numbers are only padded to five digits, so sort by name length first.
        sort_keys = [
            F.length(metadata["file_name"]),
            metadata["file_name"],
            metadata["row_index"],
        ]
        docs.select(*sort_keys)
    except AnalysisException:
        return [F.col("doc_id"), F.xxhash64("text")]
    return sort_keys
