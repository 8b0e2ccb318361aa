"""Text-line sources: files, Kafka topics and TCP sockets.

Every reader returns one string column ``value`` (plus source metadata where
the source has it), so the parsers in ``tidemark.functions.parsing`` apply to
any of them, in batch and in streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of text files under ``path``, one row per line, column ``value``."""
    if streaming:
        return spark.readStream.text(path)
    return spark.read.text(path)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of a Kafka subscription that starts at the latest offsets by default."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    opts.update(extra or {})
    return opts


def read_kafka_lines(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "hotitems",
    starting_offsets: str = "latest",
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Stream the string values of a Kafka topic (needs the Kafka connector jar)."""
    raw = (
        spark.readStream.format("kafka")
        .options(**kafka_options(bootstrap_servers, topic, starting_offsets, extra))
        .load()
    )
    return kafka_values(raw)


def kafka_values(raw: DataFrame) -> DataFrame:
    """Decode Kafka records to ``value`` text plus partition, offset and timestamp."""
    return raw.select(
        F.col("value").cast("string").alias("value"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_ts"),
    )


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream text lines from a TCP socket (for demos; not fault tolerant)."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .load()
    )
