"""Readers and writers: Parquet tables, text lines, Kafka, sockets, keyed tables."""
from tidemark.sources.lines import (
    kafka_options,
    kafka_values,
    read_kafka_lines,
    read_lines,
    read_socket_lines,
)
from tidemark.sources.tables import SCHEMAS, read_table, stream_table, table_path

__all__ = [
    "SCHEMAS",
    "kafka_options",
    "kafka_values",
    "read_kafka_lines",
    "read_lines",
    "read_socket_lines",
    "read_table",
    "stream_table",
    "table_path",
]
