"""The manually maintained list of repos to watch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.functions.text import stripped
from ebbwatch.operators.joins import skew_join


class Watchlist:
    """Repo names read from non-blank lines, stripped of whitespace and matched exactly.

    The watchlist acts as a filter, so duplicate entries never produce duplicate rows.
    """

    def __init__(self, lines: DataFrame):
        names = lines.select(stripped(F.col("line")).alias("repo_name"))
        self._entries = names.filter(F.col("repo_name") != "")

    def names(self) -> DataFrame:
        """Return the distinct ``repo_name`` values."""
        return self._entries.distinct()

    def listings(self) -> DataFrame:
        """Return each ``repo_name`` with its number of entries as ``times_listed``."""
        return self._entries.groupBy("repo_name").agg(
            F.count("*").alias("times_listed")
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter a batch or streaming DataFrame to rows whose ``repo_name`` is on the watchlist.

        Call this after aggregating by repo. Spark pushes the join below the aggregation if it can
        broadcast the watchlist; a larger watchlist is joined to the already aggregated rows.
        """
        return skew_join(df, self._entries, ["repo_name"], "left_semi")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``watched`` flag for whether each row's ``repo_name`` is on the watchlist."""
        watched_repos = self.names().withColumn("watched", F.lit(True))
        return skew_join(df, watched_repos, ["repo_name"], "left").fillna(
            {"watched": False}
        )
