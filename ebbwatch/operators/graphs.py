"""Graph traversals that need a number of iterations logarithmic in the path length.

Each iteration is materialized to shared scratch storage, so executor loss only recomputes that one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.operators.joins import skew_join
from ebbwatch.sources.scratch import (
    materialize,
    materialize_with_metric,
    make_rolling_materializer,
)


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to a DataFrame with a unique ``node`` and its ``parent``.

    The root is the first ancestor that does not appear in ``node``. Both columns are null if a
    node's ancestors form a cycle. Uses pointer jumping: each iteration doubles the distance that
    unresolved pointers span. Every iteration resolves at least one node while an acyclic chain
    remains, so an iteration that resolves none means only cycles are left.
    """
    pointers = parents.withColumns(
        {
            "root": F.col("parent"),
            "depth": F.lit(1).cast("bigint"),
            "settled": F.lit(False),
        }
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.unionByName, resolved_dfs, pointers).select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("up"),
        )
        updated = skew_join(pointers, ancestors, ["root"], "left").select(
            *parents.columns,
            F.coalesce("up.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("up.depth", F.lit(0))).alias("depth"),
            F.coalesce("up.settled", F.lit(True)).alias("settled"),
        )
        metric = F.struct(F.count_if("settled"), F.count_if(~F.col("settled")))
        updated, (resolved_count, unresolved_count) = materialize_with_metric(
            updated, metric
        )
        resolved_dfs.append(updated.filter("settled"))
        pointers = updated.filter("not settled")
        if not resolved_count or not unresolved_count:
            break
    return reduce(DataFrame.unionByName, resolved_dfs, pointers).select(
        *parents.columns,
        F.when(F.col("settled"), F.col("root")).alias("root"),
        F.when(F.col("settled"), F.col("depth")).alias("depth"),
    )


def aggregate_descendants(
    parents: DataFrame, values: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate ``values`` over all descendants of each ancestor in a forest.

    ``parents`` must be acyclic, with a unique ``node`` and its ``parent``. Each of ``agg_exprs``
    must aggregate a column of ``values`` and be aliased to that column's name. Each iteration
    doubles the depth covered, so the transitive closure is never built.
    """

    def propagate_up(df: DataFrame, pointers: DataFrame) -> DataFrame:
        return (
            df.join(pointers, "node").drop("node").withColumnRenamed("parent", "node")
        )

    pointers, count = materialize_with_metric(
        parents.select("node", "parent"), F.count("*")
    )
    aggregated = propagate_up(values, pointers).groupBy("node").agg(*agg_exprs)
    while count:
        combined = aggregated.unionByName(propagate_up(aggregated, pointers))
        aggregated = materialize(combined.groupBy("node").agg(*agg_exprs))
        two_hop = skew_join(
            pointers, pointers.toDF("parent", "further"), ["parent"], "inner"
        )
        pointers, count = materialize_with_metric(
            two_hop.select("node", F.col("further").alias("parent")), F.count("*")
        )
    return aggregated


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``smallest`` node in its component, given edges (``a``, ``b``).

    The smallest node of each component is omitted. This is the alternating algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014): edges are redirected to smaller
    nodes until each component is a star. The edge count never increases.
    """
    edges = input_edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    checkpoint = make_rolling_materializer(input_edges.sparkSession)
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("edges"), _min_neighbour())
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("edges") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(_min_neighbour()).withColumnRenamed("node", "other")
    )
    joined = skew_join(edges, min_neighbours, ["other"], "left")
    return joined.select("node", F.coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join(
        edges, edges.groupBy("node").agg(_min_neighbour()), ["node"], "left"
    )
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("other")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _min_neighbour() -> Column:
    return F.min("other").alias("least")
