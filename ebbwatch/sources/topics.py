"""Event topics. Each message is unkeyed and holds one complete event as UTF-8 JSON."""

from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbwatch.schemas import MESSAGES_SCHEMA, POSITION_COLUMNS
from ebbwatch.settings import BrokerSettings
from ebbwatch.sources.files import file_stream_reader
from ebbwatch.sources.folders import Folder

_KAFKA_PREFIX = "kafka:"


class Topic(Protocol):
    """A durable message queue whose rows follow ``schemas.MESSAGES_SCHEMA``."""

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of all messages, starting from the earliest."""

    def read(self) -> DataFrame:
        """Return a batch DataFrame of the messages currently in the topic."""

    def publish(self, messages: DataFrame, idempotency_key: str) -> None:
        """Append messages after all earlier ones. Retries must reuse ``idempotency_key``.

        As with topic partitions, read order is not guaranteed across the partitions of one write.
        """


def open_topic(
    spark: SparkSession, address: str, broker: BrokerSettings | None = None
) -> Topic:
    """Return a Kafka topic for ``kafka:NAME``, or a file-backed topic for any other address."""
    if address.startswith(_KAFKA_PREFIX):
        return KafkaTopic(
            spark,
            address.removeprefix(_KAFKA_PREFIX),
            broker or BrokerSettings.from_env(),
        )
    return FolderTopic(spark, address)


class KafkaTopic:
    """A Kafka topic with at-least-once publishing. ``batch_limit`` counts messages."""

    connector = "kafka"

    def __init__(self, spark: SparkSession, name: str, broker: BrokerSettings):
        self._spark = spark
        self.source_options = {
            **broker.options(),
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        self.sink_options = {**broker.options(), "topic": name}

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        reader = self._spark.readStream.format(self.connector).options(
            **self.source_options
        )
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return records_to_messages(reader.load())

    def read(self) -> DataFrame:
        reader = self._spark.read.format(self.connector).options(**self.source_options)
        return records_to_messages(reader.load())

    def publish(self, messages: DataFrame, idempotency_key: str) -> None:
        values = messages.sortWithinPartitions(*POSITION_COLUMNS).select("value")
        values.write.format(self.connector).options(**self.sink_options).mode(
            "append"
        ).save()


class FolderTopic:
    """A Parquet-backed topic with idempotent publishing. ``batch_limit`` counts files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.folder = Folder(spark, path)
        self.folder.create()

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        return (
            file_stream_reader(self._spark, batch_limit)
            .schema(MESSAGES_SCHEMA)
            .parquet(self.folder.path)
        )

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(MESSAGES_SCHEMA)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, idempotency_key: str) -> None:
        if not self.folder.exists(idempotency_key):
            position_cols = [F.col(name).cast("bigint") for name in POSITION_COLUMNS]
            publish_files(
                messages.select(*position_cols, "arrived_at", "value"),
                self.folder,
                idempotency_key,
            )


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using offset and then partition as the ordering key."""
    return records.select(
        F.col("offset").alias("seq"),
        F.col("partition").cast("bigint").alias("slot"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string"),
    )


def publish_files(df: DataFrame, folder: Folder, name: str, min_files: int = 0) -> None:
    """Write ``df`` atomically, so a file stream sees all its files at once and before later writes.

    The output is padded to ``min_files`` with empty files, for streams that must read one write per
    batch. Each attempt has its own hidden staging folder, so it never deletes a crashed run's files.
    """
    staging_dir = f"_incoming/{name}-{uuid4().hex}"
    df.write.parquet(folder / staging_dir)
    if min_files:
        for _ in range(min_files - len(folder.names(f"{staging_dir}/part-*"))):
            df.limit(0).write.mode("append").parquet(folder / staging_dir)
    folder.rename(staging_dir, name)
    folder.await_later_clock()
