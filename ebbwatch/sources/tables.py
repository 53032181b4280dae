"""Factories for the shared tables. A target is a folder, or ``db:NAME`` for a database table."""

from pyspark.sql import SparkSession

from ebbwatch import schemas
from ebbwatch.settings import DatabaseSettings
from ebbwatch.sources.bronze import BronzeTable
from ebbwatch.sources.database import DatabaseTable
from ebbwatch.sources.parquet import IdTable, KeyedTable, ParquetTable

_DATABASE_PREFIX = "db:"

Table = ParquetTable | DatabaseTable
RawTable = IdTable | DatabaseTable


def bronze_table(spark: SparkSession, path: str) -> BronzeTable:
    """Return the flattened, typed table of watched repos' tracked events, partitioned by type."""
    return BronzeTable(spark, path)


def weekly_parquet_table(
    spark: SparkSession, path: str, served: Table | None = None
) -> KeyedTable:
    """Return the Parquet weekly features table, replicating upserts to ``served`` if given."""
    if served and not isinstance(served, DatabaseTable):
        raise ValueError(
            f"the served copy must be a database table, given as {_DATABASE_PREFIX}NAME"
        )
    return KeyedTable(
        spark, path, schemas.WEEKLY_SCHEMA, schemas.WEEK_KEY, served=served
    )


def weekly_table(
    spark: SparkSession, target: str, database: DatabaseSettings | None = None
) -> Table:
    """Return the weekly features table: one row per repo and week with at least one event."""
    if not target.startswith(_DATABASE_PREFIX):
        return weekly_parquet_table(spark, target)
    settings = database or DatabaseSettings.from_env()
    name = target.removeprefix(_DATABASE_PREFIX)
    return DatabaseTable(spark, settings, name, schemas.WEEKLY_SCHEMA, schemas.WEEK_KEY)


def raw_table(
    spark: SparkSession, target: str, database: DatabaseSettings | None = None
) -> RawTable:
    """Return the raw table of live events, with one row per id."""
    if not target.startswith(_DATABASE_PREFIX):
        return IdTable(spark, target, schemas.RAW_EVENTS_SCHEMA)
    settings = database or DatabaseSettings.from_env()
    name = target.removeprefix(_DATABASE_PREFIX)
    return DatabaseTable(spark, settings, name, schemas.RAW_EVENTS_SCHEMA, ["id"])


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of rejected messages and their rejection reasons."""
    return ParquetTable(spark, path, schemas.QUARANTINE_SCHEMA)
