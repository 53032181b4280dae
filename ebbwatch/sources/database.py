"""Relational database tables, accessed through Spark's JDBC source."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ebbwatch.settings import DatabaseSettings
from ebbwatch.sources.id_blocks import BLOCK_BITS, Blocks
from ebbwatch.sources.scratch import is_local_mode, empty_dataframe, staged

log = logging.getLogger(__name__)

_WRITE_ATTEMPTS = 3
_KEY_DIGEST = "row_key"
_MAX_ID_RANGES = 100


class DatabaseTable:
    """A keyed JDBC table that uses at most ``connections`` concurrent connections.

    The last ``key`` column is used to range-partition reads and must be numeric or temporal.
    Composite keys are hashed into a separate primary key column, so keys are compared exactly
    regardless of their length or how the database handles case and trailing spaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: DatabaseSettings,
        name: str,
        schema: str,
        key: Sequence[str],
        connections: int = 8,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._options = settings.options()
        self._key = list(key)
        self._split_by = key[-1]
        self._primary_key = f'"{_KEY_DIGEST if len(key) > 1 else key[0]}"'
        self._connections = connections

    def create_if_missing(self) -> None:
        if not self._exists(self.name):
            self._write(
                empty_dataframe(self.spark, self.schema), "errorifexists", self.name
            )
            self._add_primary_key()

    def read(self) -> DataFrame:
        column = f'"{self._split_by}"'
        bounds_df = self.query(
            f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self.name}"
        )
        low, high = bounds_df.select(
            [F.col(c).cast("string") for c in bounds_df.columns]
        ).first()
        reader = self._reader(dbtable=self.name)
        if low != high:
            reader = reader.options(
                partitionColumn=self._split_by,
                lowerBound=low,
                upperBound=high,
                numPartitions=self._connections,
            )
        return reader.load().drop(_KEY_DIGEST)

    def read_blocks(self, blocks: Blocks) -> DataFrame:
        """Read the given id blocks using primary key ranges. May return additional rows."""
        if blocks is None or len(blocks) > _MAX_ID_RANGES:
            return self.read()
        ranges = [
            f"id BETWEEN {n << BLOCK_BITS} AND {((n + 1) << BLOCK_BITS) - 1}"
            for n in blocks
        ]
        return self.read().filter(" OR ".join(ranges) or "false")

    def read_newest(self, column: str, limit: int) -> DataFrame:
        """Read the latest ``limit`` rows by ``column``, plus ties and rows where it is null.

        The query is pushed down to the database, as Spark would fetch the whole table to sort it.
        """
        ts_col = f'"{column}"'
        top_k_sql = (
            f"SELECT {ts_col} FROM {self.name} WHERE {ts_col} IS NOT NULL "
            f"ORDER BY {ts_col} DESC FETCH FIRST {limit:d} ROWS ONLY"
        )
        cutoff_sql = f"SELECT MIN({ts_col}) FROM ({top_k_sql}) newest"
        return self.query(
            f"SELECT * FROM {self.name} WHERE {ts_col} IS NULL OR {ts_col} >= ({cutoff_sql})"
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader(query=sql).load()

    def replace(self, df: DataFrame) -> int:
        """Create or replace the table and return the number of rows written.

        The input is materialized before the existing table is dropped.
        """
        count = self._fill(self.name, df)
        self._add_primary_key()
        return count

    def insert_absent(self, df: DataFrame, ids: DataFrame | None = None) -> int:
        """Insert rows with new keys and return their count. ``df`` must have one row per key.

        The database skips existing keys in a single statement, so the insert is idempotent.
        ``ids`` is unused: only file-based tables need the ids up front.
        """
        key = self._primary_key
        with self._staging(df) as staging_table:
            match_sql = f"SELECT 1 FROM {self.name} t WHERE t.{key} = s.{key}"
            new_rows_sql = f"{staging_table} s WHERE NOT EXISTS ({match_sql})"
            count = self._count(new_rows_sql)
            columns = ", ".join(self._columns())
            self._execute(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {new_rows_sql}"
            )
        return count

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` (one row per key) in a single MERGE, leaving other rows untouched."""
        key, columns = self._primary_key, self._columns()
        value_cols = [
            name for name in columns if name != key and name.strip('"') not in self._key
        ]
        with self._staging(df) as staging_table:
            self._execute(
                f"MERGE INTO {self.name} t USING {staging_table} s ON t.{key} = s.{key} "
                f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{n} = s.{n}' for n in value_cols)} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) "
                f"VALUES ({', '.join(f's.{name}' for name in columns)})"
            )

    @contextmanager
    def _staging(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name and drop it on exit."""
        name = f"{self.name}_{uuid4().hex[:12]}"
        try:
            self._fill(name, df)
            yield name
        finally:
            if self._exists(name):
                self._execute(f"DROP TABLE {name}")

    def _fill(self, name: str, df: DataFrame) -> int:
        """Overwrite a table, retrying on a row count mismatch, as a rerun task can commit twice."""
        with staged(df) as staged_df:
            count = staged_df.count()
            for _ in range(_WRITE_ATTEMPTS):
                self._write(staged_df, "overwrite", name)
                if (actual_count := self._count(name)) == count:
                    return count
                log.warning("%s holds %d rows instead of %d", name, actual_count, count)
        raise RuntimeError(f"could not write exactly {count} rows to {name}")

    def _add_primary_key(self) -> None:
        self._execute(
            f"ALTER TABLE {self.name} ALTER COLUMN {self._primary_key} SET NOT NULL"
        )
        self._execute(f"ALTER TABLE {self.name} ADD PRIMARY KEY ({self._primary_key})")

    def _columns(self) -> list[str]:
        return [
            f'"{name}"'
            for name in self._keyed(empty_dataframe(self.spark, self.schema)).columns
        ]

    def _keyed(self, df: DataFrame) -> DataFrame:
        if len(self._key) == 1:
            return df
        key_json = F.to_json(F.struct(*self._key), {"timeZone": "UTC"})
        return df.withColumn(_KEY_DIGEST, F.sha2(key_json, 256))

    def _count(self, source: str) -> int:
        return self.query(f"SELECT COUNT(*) AS n FROM {source}").first()[0]

    def _execute(self, statement: str) -> None:
        """Execute a statement through the JDBC source's ``sessionInitStatement`` option."""
        one_row = "(VALUES (1)) AS constant (n)"
        # A nonzero fetch size makes Spark disable PostgreSQL autocommit, rolling the statement back.
        self._reader(
            dbtable=one_row, sessionInitStatement=statement, fetchsize=0
        ).load().collect()

    def _exists(self, name: str) -> bool:
        try:
            self._reader(dbtable=name).load()
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def _reader(self, **options: str | int) -> DataFrameReader:
        options = {**self._options, "fetchsize": 10_000, **options}
        return self.spark.read.format("jdbc").options(**options)

    def _write(self, df: DataFrame, mode: str, name: str) -> None:
        writer = (
            self._keyed(df).write.format("jdbc").mode(mode).options(**self._options)
        )
        if len(self._key) > 1:
            writer = writer.option(
                "createTableColumnTypes", f"{_KEY_DIGEST} VARCHAR(64)"
            )
        writer.options(
            dbtable=name, numPartitions=self._connections, batchsize=10_000
        ).save()


def serving_database(spark: SparkSession) -> DatabaseSettings:
    """Return the configured database settings, falling back to ``in_process_database``."""
    settings = DatabaseSettings.from_env()
    return settings if settings.url else in_process_database(spark)


def in_process_database(spark: SparkSession) -> DatabaseSettings:
    """Return settings for a new, empty in-memory Derby database, for testing in local mode."""
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot share an in-process database: set EBBWATCH_DB_URL"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return DatabaseSettings(url=f"jdbc:derby:memory:ebbwatch{uuid4().hex};create=true")
