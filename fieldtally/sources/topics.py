"""Message topics backed by Kafka or by a folder of Parquet files with the same records."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    localtimestamp,
    spark_partition_id,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from fieldtally.functions.columns import is_true, row_index_in_partition
from fieldtally.schemas import MESSAGE
from fieldtally.sources import files
from fieldtally.sources.tables import table_path
from fieldtally.sources.versions import Versions


class DataLossError(RuntimeError):
    """Raised when messages were removed from a topic before they were consumed."""


class Topic(Protocol):
    """The interface that jobs use to read and write a topic. Records follow ``schemas.MESSAGE``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""

    def read_stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Read the topic as a stream for the consumer that tracks its progress in ``checkpoint``."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the ``value`` of every row, without a message key."""

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the ``value`` of every record."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    By default, a new consumer starts at the latest offset, and a consumer whose checkpointed offset has
    expired resumes from the earliest available one. Writes are at-least-once.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        max_offsets = self.max_messages_per_batch
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **({"maxOffsetsPerTrigger": str(max_offsets)} if max_offsets else {}),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the ``MESSAGE`` schema."""
        return kafka_df.select(
            col("partition").cast("long").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            col("timestamp").cast("timestamp_ntz").alias("received_at"),
            "value",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        batch_topic = replace(
            self, starting_offsets="earliest", max_messages_per_batch=None
        )
        return self.as_messages(
            spark.read.format("kafka").options(**batch_topic.reader_options()).load()
        )

    def read_stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self.as_messages(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.select("value").write.format("kafka").options(
            **self.writer_options()
        ).save()

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            messages_df.select("value")
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replaying an archive or running without a broker.

    ``starting_offsets`` is ``latest`` or ``earliest`` and applies only to a consumer's first start.
    ``latest`` skips the files that exist at that point. All later files are read, even if their offsets reset.

    Files that expire before they are read are skipped. With ``fail_on_data_loss`` they raise an error instead, as
    does a gap on restart between a partition's last consumed offset and its next available one. Disable
    ``expires`` to skip the gap check for archives whose files are never deleted.
    """

    path: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    max_files_per_batch: int | None = None
    expires: bool = True

    def __post_init__(self) -> None:
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                f"starting_offsets is 'earliest' or 'latest', not {self.starting_offsets!r}."
            )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(self.path)

    def read_stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        df = files.stream_files(
            spark,
            self.path,
            MESSAGE,
            ignoreMissingFiles=not self.fail_on_data_loss,
            **rate_limit,
        )
        # Store state per topic, since one consumer may subscribe to several.
        state_dir = f"{checkpoint}/topic-{hashlib.sha256(self.path.rstrip('/').encode()).hexdigest()[:16]}"
        backlog_df = self._backlog(
            Versions(spark, f"{state_dir}/first_start"), checkpoint
        )
        if self.fail_on_data_loss and self.expires:
            self._check_for_loss(Versions(spark, f"{state_dir}/positions"), checkpoint)
        if backlog_df is None:
            return df
        return (
            df.select("*", "_metadata.file_name")
            .join(backlog_df, "file_name", "left_anti")
            .select(MESSAGE.names)
        )

    def publish(self, messages_df: DataFrame) -> None:
        spark = messages_df.sparkSession
        if files.exists(spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"A stream writes to {self.path}; readers would not see files added to it."
            )
        next_offset = 0
        if files.exists(spark, self.path):
            next_offset = self.read(spark).agg(F.max("msg_offset") + 1).first()[0] or 0
        messages_df.select(
            spark_partition_id().cast("long").alias("msg_partition"),
            (row_index_in_partition() + next_offset).alias("msg_offset"),
            localtimestamp().alias("received_at"),
            "value",
        ).write.mode("append").parquet(self.path)

    def stream_writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that preserves each source record's partition, offset and timestamp."""
        return (
            messages_df.select(MESSAGE.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _backlog(self, backlog_store: Versions, checkpoint: str) -> DataFrame | None:
        """Return the names of the files skipped on the consumer's first start, if any."""
        spark = backlog_store.spark
        if backlog_store.newest() is None:
            tables = {}
            if self.starting_offsets == "latest" and not files.has_data_files(
                spark, f"{checkpoint}/offsets"
            ):
                tables["backlog"] = (
                    self.read(spark).select("_metadata.file_name").distinct()
                )
            backlog_store.write(tables)
        return backlog_store.read("backlog") if backlog_store.find("backlog") else None

    def _check_for_loss(self, offset_store: Versions, checkpoint: str) -> None:
        """Raise ``DataLossError`` if a partition has a gap between its last consumed and next available offsets.

        Spark's checkpoint lists the consumed files. Their offset ranges are saved on every start because the
        files may expire before the next one.
        """
        spark = offset_store.spark
        partition_window = Window.partitionBy("msg_partition")
        ranges_df = self.read(spark).groupBy(
            col("_metadata.file_name").alias("file_name"), "msg_partition"
        )
        ranges_df = ranges_df.agg(
            F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
        )
        if files.has_data_files(spark, f"{checkpoint}/sources/*"):
            log_df = spark.read.schema("path string").json(f"{checkpoint}/sources/*/*")
            seen_df = log_df.select(
                substring_index("path", "/", -1).alias("file_name"),
                lit(True).alias("taken"),
            )
            all_ranges_df = ranges_df.withColumn("present", lit(True))
            if offset_store.find("spans"):
                all_ranges_df = all_ranges_df.unionByName(
                    offset_store.read("spans"), allowMissingColumns=True
                )
            all_ranges_df = all_ranges_df.join(
                seen_df.distinct(), "file_name", "left"
            ).withColumn(
                "position",
                F.max(when(col("taken"), col("last"))).over(partition_window),
            )
            next_offset = F.min(when(col("present"), col("first"))).alias("next")
            pending_df = (
                all_ranges_df.filter("last > position")
                .groupBy("msg_partition", "position")
                .agg(next_offset)
            )
            if gap := pending_df.filter(
                ~is_true(col("next") <= col("position") + 1)
            ).first():
                raise DataLossError(
                    f"{self.path} lost messages of partition {gap.msg_partition} after {gap.position}."
                )
            ranges_df = (
                all_ranges_df.filter("present OR last = position")
                .select(ranges_df.columns)
                .distinct()
            )
        offset_store.write({"spans": ranges_df})


def archived_topic(data_dir: str, table: str) -> FolderTopic:
    """Return a topic that replays a message table in ``data_dir`` from the earliest offset."""
    return FolderTopic(
        table_path(data_dir, table),
        starting_offsets="earliest",
        fail_on_data_loss=True,
        expires=False,
    )
