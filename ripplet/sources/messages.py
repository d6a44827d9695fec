"""Message sources: Kafka topics and network sockets.

Kafka rows carry binary ``key`` and ``value``; ``decode_messages`` turns them into UTF-8
strings (null stays null, empty stays empty). Reading a topic needs the Kafka connector on the
class path; decoding works on any DataFrame with Kafka's columns.

A socket source reads lines from a host and port. It cannot replay: lines sent while the
query is down are lost, so it suits demonstrations and monitoring, not jobs that must be exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a Kafka source row, in order.
KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def decode_messages(messages: DataFrame) -> DataFrame:
    """``key, value`` of each message decoded from UTF-8 bytes."""
    return messages.select(F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines received on ``host:port`` as a stream of ``value`` rows (not replayable)."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .load())
