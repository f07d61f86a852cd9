"""Journal sources: a table of messages, or Kafka.

Both return the columns ``topic``, ``partition_id``, ``log_offset``, ``logged_at``, ``msg_key`` and
``msg_value``.
"""

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from graphlake.journal.bounds import Bounds, get_partition_offset_ranges
from graphlake.model import INPUT_TABLES, OBJECT_TYPES, resolve_types
from graphlake.operators.frames import create_local_df
from graphlake.storage import files

MESSAGE_SCHEMA = INPUT_TABLES["journal_messages"].schema

_CLIENT_SETTINGS = {
    "enable.auto.commit": "false",
    "allow.auto.create.topics": "false",
    "key.deserializer": "org.apache.kafka.common.serialization.ByteArrayDeserializer",
    "value.deserializer": "org.apache.kafka.common.serialization.ByteArrayDeserializer",
}


class Journal(Protocol):
    """Interface that a journal source must implement to be exported."""

    spark: SparkSession

    def extents(self, object_types: Sequence[str]) -> DataFrame:
        """Return the current start (``low``) and end (``hi``) offsets of each topic partition.

        Sources that reject offsets before their start also return that limit as ``earliest``.
        """

    def read(self, bounds: Bounds) -> DataFrame:
        """Read exactly the messages within the offset bounds."""

    def describe(self) -> dict:
        """Return the source metadata to record in the manifest."""


@dataclass(frozen=True)
class TableJournal:
    """A journal backed by a DataFrame of messages."""

    messages: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.messages.sparkSession

    def extents(self, object_types: Sequence[str]) -> DataFrame:
        # A single scan sees a consistent snapshot of all topics, so topic order does not matter.
        return get_partition_offset_ranges(self.messages, object_types)

    def read(self, bounds: Bounds) -> DataFrame:
        return bounds.restrict(self.messages)

    def describe(self) -> dict:
        return {"kind": "table"}


@dataclass(frozen=True)
class FileJournal:
    """A journal backed by a Parquet file, or by a directory that receives new Parquet files."""

    spark: SparkSession
    path: str

    def extents(self, object_types: Sequence[str]) -> DataFrame:
        return self._as_of_now().extents(object_types)

    def read(self, bounds: Bounds) -> DataFrame:
        return self._as_of_now().read(bounds)

    def describe(self) -> dict:
        return {"kind": "table"}

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the files as a stream, in arrival order."""
        parent, _, name = files.qualify_path(self.spark, self.path).rpartition("/")
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a plain path to be a directory, but a glob can match a file too.
        return reader.parquet(f"{parent}/{{{name}}}")

    def _as_of_now(self) -> TableJournal:
        return TableJournal(self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))


@dataclass(frozen=True)
class KafkaJournal:
    """A Kafka journal with JSON values and one ``<prefix>.<object type>`` topic per type.

    Requires Spark's Kafka connector on the classpath. ``options`` are passed to the connector.
    Offsets are fetched with the connector's client, without consuming messages. A read fails if
    messages within its bounds have expired.
    """

    spark: SparkSession
    brokers: str
    prefix: str
    options: Mapping[str, str] = field(default_factory=dict)

    def extents(self, object_types: Sequence[str]) -> DataFrame:
        # Topics keep growing, so capture each topic's end offsets before querying the next topic.
        with self._consumer() as consumer:
            rows = [
                (object_type, partition_id, *offset_range)
                for object_type in resolve_types(object_types)
                for partition_id, offset_range in self._limits(
                    consumer, object_type
                ).items()
            ]
        schema = "topic string, partition_id bigint, low bigint, hi bigint"
        return create_local_df(self.spark, rows, schema).withColumn(
            "earliest", col("low")
        )

    def committed(
        self, group: str, object_types: Sequence[str] = OBJECT_TYPES
    ) -> DataFrame:
        """Return a consumer group's committed offsets, to use as an export's starting offsets."""
        with self._consumer({"group.id": group}) as consumer:
            rows = [
                (group, object_type, partition.partition(), committed_offset.offset())
                for object_type in object_types
                for partition, committed_offset in consumer.committed(
                    set(self._partitions(consumer, object_type))
                ).items()
                if committed_offset is not None
            ]
        return create_local_df(
            self.spark, rows, INPUT_TABLES["consumer_offsets"].schema
        )

    def read(self, bounds: Bounds) -> DataFrame:
        topics = {
            self._topic(name): ranges
            for name, ranges in bounds.ranges.items()
            if ranges
        }
        if not topics:
            return create_local_df(self.spark, [], MESSAGE_SCHEMA)

        def serialize_offsets(bound_index: int) -> str:
            return json.dumps(
                {
                    topic: {
                        partition: offsets[bound_index]
                        for partition, offsets in ranges.items()
                    }
                    for topic, ranges in topics.items()
                }
            )

        return self._load(
            assign=json.dumps(
                {topic: list(ranges) for topic, ranges in topics.items()}
            ),
            startingOffsets=serialize_offsets(0),
            endingOffsets=serialize_offsets(1),
            failOnDataLoss="true",
        )

    def describe(self) -> dict:
        return {
            "kind": "kafka",
            "brokers": self.brokers.split(","),
            "prefix": self.prefix,
        }

    def stream(self, object_types: Sequence[str] = OBJECT_TYPES) -> DataFrame:
        """Read the topics as a stream, starting from the earliest offsets."""
        topics = ",".join(map(self._topic, object_types))
        return self._load(streaming=True, subscribe=topics, startingOffsets="earliest")

    def _topic(self, object_type: str) -> str:
        return f"{self.prefix}.{object_type}"

    def _consumer(self, overrides: Mapping[str, str] | None = None) -> closing:
        """Create a JVM Kafka consumer that is used only for offset lookups."""
        kafka_options = {
            name.removeprefix("kafka."): value
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }
        settings = {
            "bootstrap.servers": self.brokers,
            **_CLIENT_SETTINGS,
            **kafka_options,
            **(overrides or {}),
        }
        return closing(self._client_class("clients.consumer.KafkaConsumer")(settings))

    def _partitions(self, consumer: Any, object_type: str) -> list:
        topic = self._topic(object_type)
        partition_cls = self._client_class("common.TopicPartition")
        return [
            partition_cls(topic, info.partition())
            for info in consumer.partitionsFor(topic)
        ]

    def _limits(self, consumer: Any, object_type: str) -> dict[int, tuple[int, int]]:
        partitions = self._partitions(consumer, object_type)
        starts = consumer.beginningOffsets(partitions)
        ends = consumer.endOffsets(partitions)
        return {tp.partition(): (starts[tp], ends[tp]) for tp in partitions}

    def _client_class(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.kafka.{name}")

    def _load(self, streaming: bool = False, **options: str) -> DataFrame:
        reader = self.spark.readStream if streaming else self.spark.read
        options = {"kafka.bootstrap.servers": self.brokers, **self.options, **options}
        return reader.load(format="kafka", **options).select(
            substring_index("topic", ".", -1).alias("topic"),
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("logged_at"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
        )
