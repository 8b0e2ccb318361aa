"""Distinct counts per window: exact, bitmap-based and approximate.

* ``window_distinct`` – exact. Spark plans ``count(DISTINCT id)`` as a
  two-level aggregation: first on (window, id), spread over the cluster by
  that pair, then a count per window. No single task ever sees all ids of a
  window.
* ``window_distinct_bitmap`` – ids are hashed to positions of a ``2^bits``
  bitmap (the seed-55 string hash), kept as words of 64 bits: per (window,
  word) the bits are or-ed together, with map-side merging, then bit counts
  are summed per window. Words without a bit take no memory, so a window
  takes no more than its ids or the bitmap's size need; colliding ids count
  once, so the result never exceeds the exact count.
* ``window_distinct_approx`` – HyperLogLog++ (``approx_count_distinct``),
  a few KiB per window whatever the number of ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import BITMAP_BITS, HASH_SEED, id_bit


def window_distinct(
    df: DataFrame, ts: str, size: str, id_col: str, name: str = "uv",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Exact distinct ids per tumbling window: ``window_start, window_end, *keys, name``."""
    grouped = df.groupBy(F.window(F.col(ts), size).alias("w"), *keys).agg(
        F.count_distinct(F.col(id_col)).alias(name)
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, name
    )


def bitmap_bucket_counts(bits: DataFrame, group_by: Sequence[Column | str], bit: str = "bit") -> DataFrame:
    """Per group and 64-bit word of the bitmap: number of set bits; ``bit`` is a 0-based position."""
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.col(bit), F.lit(64)).cast("int"))
    return bits.groupBy(*group_by, F.shiftright(bit, 6).alias("_bucket")).agg(
        F.bit_count(F.bit_or(mask)).alias("_bits")
    )


def window_distinct_bitmap(
    df: DataFrame,
    ts: str,
    size: str,
    id_col: str,
    name: str = "uv",
    seed: int = HASH_SEED,
    size_bits: int = BITMAP_BITS,
) -> DataFrame:
    """Distinct bitmap positions of hashed ids per tumbling window."""
    bits = df.select(
        F.window(F.col(ts), size).alias("w"), id_bit(F.col(id_col), seed, size_bits).alias("bit")
    )
    per_bucket = bitmap_bucket_counts(bits, ["w"])
    return per_bucket.groupBy("w").agg(F.sum("_bits").cast("long").alias(name)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name
    )


def window_distinct_approx(
    df: DataFrame, ts: str, size: str, id_col: str, name: str = "uv_est", rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per tumbling window."""
    grouped = df.groupBy(F.window(F.col(ts), size).alias("w")).agg(
        F.approx_count_distinct(F.col(id_col), rsd).alias(name)
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), name
    )
