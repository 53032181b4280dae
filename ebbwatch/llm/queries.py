"""Predefined corpus queries, each taking a SparkSession and a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, source), ``pages`` (page_id,
url, html) and ``benchmark`` (item_id, text). Each query runs one operator over a whole table with
production settings and reports on every row. Long texts are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.llm import licenses, mixing, pii, quality, sharding
from ebbwatch.llm.decontamination import with_leaks
from ebbwatch.llm.license_templates import CORE_MENTIONS, TEMPLATES
from ebbwatch.llm.main_text import with_main_text
from ebbwatch.llm.near_duplicates import duplicate_groups
from ebbwatch.llm.repeated_passages import with_repeats_removed
from ebbwatch.llm.words import utf8, word_count, split_words
from ebbwatch.operators.columns import with_column_once
from ebbwatch.sources.scratch import materialize

SHARDS = 40
# Average weights of 1, 2 and 3. Low-weight sources peak early in training, high-weight ones late.
CURRICULUM = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
MIX = mixing.MixSettings(normalize=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as comma-separated ``kind:start:end`` entries.

    The counts and ``base_sha256`` cover only ``certain`` spans. ``spans`` also includes those
    detected by the classifier.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    candidates_df = materialize(
        docs.select("doc_id", pii.voted_candidates().alias("candidates"))
    )
    model = pii.fit_span_model(candidates_df, candidates_column="candidates")
    spans_df = pii.with_spans(candidates_df, model, candidates_column="candidates")
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return spans_df.select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels``, best ``score`` and core mention positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches_df = licenses.with_licenses(docs, licenses.build_index(docs))
    core_template_ids = [TEMPLATES.index(mention) for mention in CORE_MENTIONS]
    core_matches = F.filter(
        "licenses", lambda match: match["template"].isin(core_template_ids)
    )
    active_matches = F.filter("licenses", lambda match: ~match["superseded"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return matches_df.select(
        "doc_id",
        "n_words",
        F.size(core_matches).cast("bigint").alias("n_base"),
        F.array_min(core_matches["start"]).alias("first_word"),
        F.array_max(core_matches["start"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(F.concat(core_matches, active_matches)).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked items and maximum coverage (0 if none)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.size(F.flatten("leaks.tiles")).cast("bigint").alias("n_tiles"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its near-duplicate group."""
    groups = duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of roughly equal size in bytes.

    Documents are sorted by checksum, so identical texts are adjacent and are split only at shard
    boundaries. ``grown_shard`` is null because adding a byte-balanced shard moves every boundary.
    """
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_bytes("text").alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
    )
    order_by = [F.col("text_crc32"), F.col("size"), F.col("doc_id")]
    return sharding.with_shards(
        materialize(doc_stats), SHARDS, order_by, F.col("size")
    ).select(
        *doc_stats.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a digest of the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_column_once(
        with_repeats_removed(docs), "kept", split_words("kept_text")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and results under the minimal and standard policies."""
    metrics_df = quality.write_quality_metrics(read_table(spark, data_dir, "documents"))
    return quality.with_verdict(metrics_df, quality.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL.keeps(F.col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of dropping or requiring each quality rule under the standard policy."""
    return quality.compute_rule_ablations(
        quality.write_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) and first use in the curriculum.

    Both are derived from the training order. A document's first use is preceded by ``first_step``
    documents totaling ``first_token`` words, roughly the fraction ``first_position`` of all words.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "size", word_count("text")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    size = F.col("size")
    level = F.col("level")
    scored_docs = docs.withColumn("level", mixing.reading_level("text", size))
    doc_stats = materialize(scored_docs.select(row_id, "doc_id", "source", size, level))
    schedules = mixing.assign_schedules_round_robin(doc_stats, CURRICULUM)
    positions = materialize(
        mixing.with_positions(doc_stats, schedules, size, MIX, difficulty=level)
    )
    samples = mixing.with_steps(mixing.training_order(positions))
    usage_stats = samples.groupBy("row").agg(
        F.sum(size).alias("taken"),
        F.min("position").alias("first_position"),
        F.min("step").alias("first_step"),
        F.min("tokens_before").alias("first_token"),
    )
    return positions.join(usage_stats, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "first_position",
        "first_step",
        "first_token",
    )
