"""Parquet tables of the shop and app, read by name from a data folder.

Each table is one Parquet file or folder ``<data_dir>/<name>.parquet``. The
schemas are fixed so that both batch and streaming reads use the same types
without inference (a streaming file source needs an explicit schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

AD_CLICKS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

MARKET_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

ORDER_EVENTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

PAY_RECEIPTS = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": RAW_LINES,
    "login_lines": RAW_LINES,
    "ad_clicks": AD_CLICKS,
    "market_events": MARKET_EVENTS,
    "order_events": ORDER_EVENTS,
    "pay_receipts": PAY_RECEIPTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table folder: new files are picked up as they land."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, name))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``row_index``: where each row sits in the files it was read from.

    For a feed landed as files, (source_file, row_index) is its arrival
    order. Must be applied to a DataFrame read straight from Parquet files.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.row_index").alias("row_index"),
    )
