"""Project identity resolution: track inactive watched repos across renames and forks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.strict_json import parse_object
from ebbwatch.functions.times import as_utc, parse_instant
from ebbwatch.operators.events import flatten_events, from_raw, filter_tracked
from ebbwatch.operators.graphs import (
    connected_components,
    find_roots,
    aggregate_descendants,
)
from ebbwatch.operators.joins import skew_join
from ebbwatch.operators.watchlist import Watchlist
from ebbwatch.operators.weekly import weekly_counts
from ebbwatch.schemas import COUNTS, FORK, PUSH, SILENT_WEEKS
from ebbwatch.sources.scratch import materialize


def group_repo_aliases(archive_events: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Group repo names by project and find each project's most recent name.

    A renamed repo keeps its id and a re-created repo keeps its name. Names that share an id are
    therefore linked, and each connected component is one project.
    """
    id_name_pairs = materialize(
        archive_events.filter(
            F.col("repo.id").isNotNull() & F.col("repo.name").isNotNull()
        )
        .groupBy(
            F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name")
        )
        .agg(F.max(parse_instant(F.col("created_at"))).alias("last_seen"))
    )
    min_names = id_name_pairs.groupBy("repo_id").agg(F.min("repo_name").alias("a"))
    edges = skew_join(id_name_pairs, min_names, ["repo_id"], "inner")
    components = connected_components(edges.select("a", F.col("repo_name").alias("b")))
    names = (
        id_name_pairs.groupBy("repo_name")
        .agg(F.max("last_seen").alias("last_seen"))
        .join(components.withColumnRenamed("node", "repo_name"), "repo_name", "left")
        .withColumn("group_name", F.coalesce("smallest", "repo_name"))
    )
    recency = F.struct(-F.unix_micros("last_seen"), "repo_name")
    summaries = names.groupBy("group_name").agg(
        F.count("*").alias("group_size"),
        F.min(F.when(F.col("last_seen").isNotNull(), recency))["repo_name"].alias(
            "current_name"
        ),
    )
    grouped = skew_join(watchlist.mark(names), summaries, ["group_name"], "inner")
    return grouped.select(
        "repo_name", "group_name", "group_size", "current_name", "watched"
    )


def project_counts(archive_events: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compute weekly counts, keyed by current name, for projects with any alias on the watchlist.

    A name that never occurs with a repo id is treated as a separate project.
    """
    names = materialize(group_repo_aliases(archive_events, watchlist))
    project_name = F.coalesce("current_name", "group_name")
    aliases = names.select("repo_name", project_name.alias("project"))

    def resolve_aliases(df: DataFrame) -> DataFrame:
        joined = df.join(aliases, "repo_name", "left")
        return joined.withColumn("repo_name", F.coalesce("project", "repo_name")).drop(
            "project"
        )

    return (
        resolve_aliases(weekly_counts(flatten_events(filter_tracked(archive_events))))
        .groupBy("repo_name", "week_start")
        .agg(*[F.sum(name).alias(name) for name in COUNTS])
        .join(resolve_aliases(watchlist.names()), "repo_name", "left_semi")
    )


def fork_lineage(archive_events: DataFrame) -> DataFrame:
    """Return each fork's parent, root repo, depth and own push count."""
    is_fork = F.col("type") == FORK
    forkee_id = parse_object(F.col("payload"), "forkee: struct<id: bigint>")["forkee"][
        "id"
    ]
    repos = (
        filter_tracked(archive_events, [FORK, PUSH])
        .withColumn("node", F.when(is_fork, forkee_id).otherwise(F.col("repo.id")))
        .groupBy("node")
        .agg(
            F.min(F.when(is_fork & F.col("node").isNotNull(), F.col("repo.id"))).alias(
                "parent"
            ),
            F.count_if(~is_fork).alias("push_count"),
        )
    )
    return find_roots(materialize(repos.filter(F.col("parent").isNotNull()))).select(
        F.col("node").alias("fork_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        "push_count",
    )


def find_successor_forks(
    archive_events: DataFrame,
    raw_events: DataFrame,
    watchlist: Watchlist,
    as_of: datetime,
    weeks: int = SILENT_WEEKS,
) -> DataFrame:
    """Find the fork with the most pushes in the last ``weeks`` for each inactive watched name.

    Only names with at least one event are considered. A name is inactive if neither source has a
    push in that period under the name, or to any repo that has had it. All descendants count as
    forks and are reported under their latest name. The successor is null if no fork has a push.
    If several repos have had a name, the one with the best successor is selected, falling back to
    the most recently seen.
    """
    as_of, event_ts = as_utc(as_of), F.col("event_ts")
    live_repo_id = parse_object(F.col("payload"), "repo: struct<id: bigint>")["repo"][
        "id"
    ]
    live = from_raw(
        raw_events, live_repo_id.alias("repo_id"), F.lit(True).alias("is_live")
    )
    archived = flatten_events(
        archive_events, F.col("repo.id").alias("repo_id"), F.lit(False).alias("is_live")
    )
    events = archived.select(live.columns).union(live).filter(event_ts < as_of)
    names = materialize(
        events.groupBy("repo_id", "repo_name").agg(F.max(event_ts).alias("last_seen"))
    ).filter(F.col("repo_name").isNotNull())
    pushes = materialize(
        _count_distinct_pushes(
            events.filter(event_ts >= as_of - timedelta(weeks=weeks))
        )
    )
    active_names = names.join(pushes, "repo_id", "left_semi").select("repo_name")
    inactive = watchlist.keep(names).join(
        active_names.union(pushes.select("repo_name")), "repo_name", "left_anti"
    )
    sort_key = F.struct(
        F.col("best.pushes"), F.col("repo_id").isNotNull(), "last_seen", "repo_id"
    )
    return (
        inactive.join(
            _summarize_active_forks(archive_events, names, pushes), "repo_id", "left"
        )
        .groupBy("repo_name")
        .agg(
            F.max_by(F.struct("repo_id", "active_forks", "best"), sort_key).alias(
                "shown"
            )
        )
        .select(
            "shown.repo_id",
            "repo_name",
            F.zeroifnull("shown.active_forks").alias("active_forks"),
            F.col("shown.best.repo_id").alias("successor_id"),
            F.col("shown.best.repo_name").alias("successor_name"),
            F.col("shown.best.pushes").alias("successor_pushes"),
        )
    )


def _count_distinct_pushes(events: DataFrame) -> DataFrame:
    """Count ``pushes`` per repo id and name, deduplicating by event id (archive preferred)."""
    has_no_id = F.col("id").isNull()
    repo_cols = ("repo_id", "repo_name")
    deduplicated = (
        filter_tracked(events, [PUSH])
        .groupBy("id", F.when(has_no_id, F.struct(*repo_cols)).alias("destination"))
        .agg(
            F.max(F.struct(~F.col("is_live"), *repo_cols)).alias("copy"),
            F.count("*").alias("copies"),
        )
    )
    weight = F.when(has_no_id, F.col("copies")).otherwise(1)
    return deduplicated.groupBy("copy.repo_id", "copy.repo_name").agg(
        F.sum(weight).alias("pushes")
    )


def _summarize_active_forks(
    archive_events: DataFrame, names: DataFrame, pushes: DataFrame
) -> DataFrame:
    """Count ``active_forks`` per ``repo_id`` and pick the ``best``: most pushes, then lowest id."""
    latest_names = names.groupBy("repo_id").agg(
        F.max_by("repo_name", F.struct("last_seen", "repo_name")).alias("repo_name")
    )
    best = F.struct((-F.col("pushes")).alias("rank"), "repo_id", "repo_name", "pushes")
    active = (
        pushes.groupBy("repo_id")
        .agg(F.sum("pushes").alias("pushes"))
        .join(latest_names, "repo_id", "left")
        .select(
            F.col("repo_id").alias("node"),
            F.lit(1).alias("active_forks"),
            best.alias("best"),
        )
    )
    forks = fork_lineage(archive_events).filter(F.col("root_id").isNotNull())
    agg_exprs = [
        F.sum("active_forks").alias("active_forks"),
        F.min("best").alias("best"),
    ]
    parents = forks.select("fork_id", "parent_id").toDF("node", "parent")
    return aggregate_descendants(parents, active, agg_exprs).withColumnRenamed(
        "node", "repo_id"
    )
