"""Topics: bounded reads of message ranges and publishing whole DataFrames.

``KafkaTopic`` uses Spark's Kafka source and sink (the ``spark-sql-kafka``
package must be on the classpath).  Jobs that publish take any topic with its methods
``publish``, ``read`` and ``read_stream``.

Reads return the envelope ``(value, topic, partition, offset)`` with each
position once, even when a message was delivered twice.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def envelope(messages: DataFrame) -> DataFrame:
    """Messages as the envelope, value as text, each position once."""
    return messages.select(
        F.col("value").cast("string").alias("value"), "topic", F.col("partition").cast("int"), F.col("offset").cast("long")
    ).distinct()


def offset_range(messages: DataFrame, topic: str, start: int, count: int) -> DataFrame:
    """Messages of ``topic`` with ``start <= offset < start + count`` in every partition."""
    if count <= 0:
        return envelope(messages.where(F.lit(False)))
    in_range = (F.col("topic") == topic) & (F.col("offset") >= start) & (F.col("offset") < start + count)
    return envelope(messages.where(in_range))


def at_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """The message at each ``(topic, partition, resume_offset)`` of ``starts``, if it exists.

    ``starts`` has one row per partition, so it is small; a missing offset
    gives no row and no error.
    """
    picked = messages.join(
        starts.select("topic", "partition", F.col("resume_offset").alias("offset")), ["topic", "partition", "offset"]
    )
    return envelope(picked)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic reached through ``bootstrap_servers``."""

    bootstrap_servers: str
    topic: str

    def range_options(self, starts: dict[int, int] | None = None, ends: dict[int, int] | None = None) -> dict[str, str]:
        """Source options for the offsets from ``starts`` to before ``ends``, per partition.

        A range must name every partition of the topic.  Without one, the
        read begins at the earliest or ends at the latest retained message.
        """

        def offsets(per_partition: dict[int, int] | None, otherwise: str) -> str:
            if per_partition is None:
                return otherwise
            return json.dumps({self.topic: {str(partition): offset for partition, offset in sorted(per_partition.items())}})

        return {"startingOffsets": offsets(starts, "earliest"), "endingOffsets": offsets(ends, "latest")}

    def read(self, spark: SparkSession, starts: dict[int, int] | None = None, ends: dict[int, int] | None = None) -> DataFrame:
        """A bounded batch of messages; only the range of ``range_options`` is fetched from the broker."""
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .options(**self.range_options(starts, ends))
            .option("failOnDataLoss", "false")
            .load()
        )

    def read_after(self, spark: SparkSession, resume: DataFrame) -> DataFrame:
        """The messages from each partition's ``resume_offset`` on (see ``offsets.resume_offsets``); one row per partition."""
        starts = {row["partition"]: row["resume_offset"] for row in resume.where(F.col("topic") == self.topic).collect()}
        return self.read(spark, starts or None)

    def read_stream(self, spark: SparkSession, max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()

    def publish(self, values: DataFrame, column: str = "value") -> None:
        """Write each row of ``values`` as one keyless string message."""
        (
            values.select(F.col(column).cast("string").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", self.topic)
            .save()
        )
