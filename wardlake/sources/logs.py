"""Message logs backed by Kafka topics or by Parquet files with the same schema."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    unix_micros,
)
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from wardlake.functions.temporal import from_epoch_micros
from wardlake.runtime import has_rows, create_literal_df
from wardlake.sources.location import Location
from wardlake.sources.store import Batch, FileSwap, TableStore
from wardlake.spec import record

MESSAGE_SCHEMA = record(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    partition_no=IntegerType(),
    offset_no=LongType(),
    msg_time=TimestampNTZType(),
)
MESSAGE_ID = ["topic", "partition_no", "offset_no"]

# ``monotonically_increasing_id`` stores the row number within each Spark partition in the lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1
_MAX_TASKS = 1 << 22
PARTITIONS_PER_TOPIC = 64


@dataclass(frozen=True)
class FileLog:
    """A message log stored in a Parquet file or directory tree. Messages are appended by adding files.

    If set, ``files_per_batch`` limits the files read per micro-batch, and ``tasks_per_batch`` repartitions
    each micro-batch into that many tasks.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    tasks_per_batch: int | None = None

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Batch-read the available messages from the given topics, or from all topics by default."""
        return self._load(self.spark.read, topics)

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream messages from the given topics, starting at the beginning of the log."""
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        messages_df = self._load(
            self.spark.readStream.options(**rate_limit_options), topics
        )
        return (
            messages_df.repartition(self.tasks_per_batch, *MESSAGE_ID)
            if self.tasks_per_batch
            else messages_df
        )

    def has_messages(self, topic: str) -> bool:
        return Location(self.spark, self.path).exists() and has_rows(self.read([topic]))

    def _load(self, reader, topics: Sequence[str] | None) -> DataFrame:
        messages_df = (
            reader.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        return (
            messages_df
            if topics is None
            else messages_df.where(col("topic").isin(*topics))
        )

    def publish(
        self, topic: str, messages_df: DataFrame, delivery_id: str | None = None
    ) -> None:
        """Append ``msg_key`` and ``msg_value`` rows to the topic without shuffling or reading existing messages.

        Partitions are assigned by key hash. Offsets increase across calls but are not consecutive. Retrying
        the most recent call with the same ``delivery_id`` is a no-op.
        """
        store = TableStore(self.spark, self.path, group=topic)
        base_commit = store.latest()
        last_delivery_id, last_offset = base_commit.batch or ("", -1)
        if delivery_id == last_delivery_id:
            return
        row_number = monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
        metadata_columns = {
            "topic": lit(topic),
            "partition_no": pmod(F.hash("msg_key"), lit(PARTITIONS_PER_TOPIC)),
            "offset_no": last_offset
            + 1
            + row_number * _MAX_TASKS
            + spark_partition_id(),
            "msg_time": _to_utc(current_timestamp()),
        }
        staged_write = store.write(
            messages_df.withColumns(metadata_columns).select(
                MESSAGE_SCHEMA.fieldNames()
            )
        )
        if (
            max_offset := store.scan(staged_write).select(F.max("offset_no")).first()[0]
        ) is None:
            store.abandon(staged_write)
        else:
            store.commit(
                {topic: FileSwap(staged_write, retired=())},
                Batch(delivery_id or "", max_offset),
                base_commit,
            )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed message log. Requires Spark's Kafka package; pass security settings in ``options``."""

    spark: SparkSession
    servers: str
    offsets_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self.read_options(topics))
        )

    def stream(self, topics: Sequence[str]) -> DataFrame:
        rate_limit_options = (
            {"maxOffsetsPerTrigger": self.offsets_per_batch}
            if self.offsets_per_batch
            else {}
        )
        return from_kafka(
            self.spark.readStream.load(
                format="kafka", **self.read_options(topics), **rate_limit_options
            )
        )

    def has_messages(self, topic: str) -> bool:
        # Subscribing by name would fail for a topic that the broker has not created yet.
        options = self.read_options(None) | {"subscribePattern": re.escape(topic)}
        return has_rows(self.spark.read.load(format="kafka", **options))

    def publish(
        self, topic: str, messages_df: DataFrame, delivery_id: str | None = None
    ) -> None:
        """Publish with at-least-once semantics. ``delivery_id`` is ignored, so retries produce duplicates."""
        records_df = messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records_df.write.save(
            format="kafka", mode="append", topic=topic, **self._connection
        )

    def read_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {"startingOffsets": "earliest", **subscription, **self._connection}

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


MessageLog = FileLog | KafkaLog


def empty_messages(spark: SparkSession) -> DataFrame:
    """Return an empty message DataFrame. Pass it to an operator to get an empty result with the output schema."""
    return create_literal_df(spark, [], MESSAGE_SCHEMA)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    selected_df = kafka_df.select(
        "key", "value", "topic", "partition", "offset", _to_utc(col("timestamp"))
    )
    return selected_df.toDF(*MESSAGE_SCHEMA.fieldNames())


def _to_utc(timestamp: Column) -> Column:
    return from_epoch_micros(unix_micros(timestamp))
