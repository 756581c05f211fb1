"""The post topic: unkeyed messages backed by Kafka or a folder.

Both implementations return rows with `msg_id`, `appended_at` and `payload` columns.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Literal
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.schemas import POST_MESSAGES
from tickertone.session import get_settings_by_prefix
from tickertone.sources.files import Folder
from tickertone.sources.stored import AppendTable, SnapshotTable
from tickertone.sources.tables import read_as

StartingOffsets = Literal["latest", "earliest"]

KAFKA_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per load id.

    Also supports subscribing to a folder of `*.parquet` files written by an external producer.
    """

    folder: Folder
    max_files_per_batch: int = 1000

    @property
    def messages(self) -> AppendTable:
        return AppendTable(self.folder, POST_MESSAGES)

    def publish(self, payloads: DataFrame, load_id: str | None = None) -> None:
        """Append each `payload` as a message with a new id and the current timestamp."""
        timestamped = payloads.withColumn("appended_at", F.current_timestamp())
        self.messages.append_numbered(timestamped, "msg_id", load_id)

    def read(self) -> DataFrame:
        return self.messages.read()

    def subscribe(
        self, checkpoint: Folder, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic. `start` applies only to the first run with this checkpoint.

        With "latest", existing loads are pruned by name and never read. An external producer may
        have written many files, so their names are stored in a table next to the checkpoint.
        """
        if start not in ("latest", "earliest"):
            raise ValueError(f"start is 'latest' or 'earliest', not {start!r}")
        backlog_files = SnapshotTable(checkpoint / "backlog", "file_name string")
        record_backlog = (
            partial(self._note_backlog, backlog_files) if start == "latest" else dict
        )
        backlog = checkpoint.remember("backlog.json", record_backlog)
        stream = self.messages.read_stream(
            backlog.get("last_load"), maxFilesPerTrigger=self.max_files_per_batch
        )
        if backlog.get("has_files"):
            with_file_name = stream.select("*", "_metadata.file_name")
            return with_file_name.join(
                backlog_files.read(), "file_name", "left_anti"
            ).drop("file_name")
        return stream

    def _note_backlog(self, backlog_files: SnapshotTable) -> dict[str, Any]:
        if last_load := self.messages.loads.latest():
            return {"last_load": last_load.name}
        if not self.folder.last_child("*.parquet"):
            return {}
        files = self.folder.spark.read.format("binaryFile").load(self.folder.path)
        backlog_files.replace(files.select("_metadata.file_name"))
        return {"has_files": True}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed via Spark's Kafka connector, with at-least-once publishing."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_messages_per_batch: int = 10_000_000

    def publish(self, payloads: DataFrame, load_id: str | None = None) -> None:
        """Send each `payload` without a key."""
        values = payloads.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(**self._options(topic=self.name)).save()

    def read(self) -> DataFrame:
        options = self._options(subscribe=self.name)
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def subscribe(
        self, checkpoint: Folder, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic. The connector tracks its own offsets in the checkpoint."""
        options = self._options(
            subscribe=self.name,
            startingOffsets=start,
            maxOffsetsPerTrigger=str(self.max_messages_per_batch),
        )
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving `msg_id` from the partition and offset."""
    msg_id = F.shiftleft(F.col("partition").cast("long"), KAFKA_OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        msg_id.alias("msg_id"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open `kafka://host:port[,host:port]/name` in Kafka, or any other path as a folder topic.

    All `spark.tickertone.topic.<option>` settings and `options` are passed to the connector, e.g.
    `kafka.client.id`, `kafka.sasl.jaas.config` or `minPartitions`.
    """
    url = urlsplit(address)
    if url.scheme == "kafka":
        options = {**get_settings_by_prefix(spark, "topic"), **(options or {})}
        return KafkaTopic(spark, url.netloc, url.path.strip("/"), options)
    return FolderTopic(Folder(spark, address))


def read_messages(spark: SparkSession, address: str) -> DataFrame:
    """Read all messages from a topic, or from files with the `post_messages` schema."""
    topic = open_topic(spark, address)
    if isinstance(topic, KafkaTopic):
        return topic.read()
    return read_as(spark, address, "post_messages")
