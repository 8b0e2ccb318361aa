"""Allowed lateness and late-data side output for sliding windows, in batch.

A stream with bounded disorder keeps a watermark: the largest event time
seen so far minus the disorder delay. A window keeps accepting rows until
the watermark passes its end plus the allowed lateness; a row too late for
*all* of its windows goes to a side output.

In batch the arrival order is a column (``line_no``). For each row,
``wm`` is the largest event time among rows that arrived *before* it, minus
the delay. A row counts in the window ending at ``end`` unless
``end - 1 ms + lateness <= wm``. Because window ends are regular, the windows
a row still counts in form a suffix ``[lo, hi]`` of its window-end range, so
counting reuses the range plan of ``tidemark.operators.windows``.

The running maximum over arrival order uses ``scan_max`` with blocks of
arrival numbers, so it never funnels the whole log through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import number_block, scan_max
from tidemark.operators.windows import duration_us

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"

ARRIVAL_BLOCK = 1 << 20


def with_watermark_at_arrival(
    df: DataFrame,
    ts: str,
    arrival: str,
    delay: str,
    out: str = "wm",
    block_len: int = ARRIVAL_BLOCK,
) -> DataFrame:
    """Add ``out``: max event time of earlier arrivals minus ``delay`` (null for the first)."""
    delay_us = duration_us(delay)
    scanned = scan_max(
        df, [], number_block(arrival, block_len), [arrival], F.unix_micros(ts), "_wm_us"
    )
    return scanned.withColumn(
        out, F.timestamp_micros(F.col("_wm_us") - F.lit(delay_us))
    ).drop("_wm_us")


def window_suffix(
    df: DataFrame,
    ts: str,
    wm: str,
    size: str,
    slide: str,
    lateness: str,
) -> DataFrame:
    """Add ``_lo``, ``_hi`` (window-end indexes a row still counts in),
    ``windows_counted`` and ``lateness``.

    Window-end index ``e`` means the window ``[e*slide - size, e*slide)``.
    """
    size_us, slide_us, late_us = duration_us(size), duration_us(slide), duration_us(lateness)
    k = size_us // slide_us
    pane = F.floor(F.unix_micros(ts) / F.lit(slide_us)).cast("long")
    wm_us = F.unix_micros(wm)
    # Smallest end index with end - 1 ms + lateness > wm.
    e_min = F.floor((wm_us - F.lit(late_us) + F.lit(1000)) / F.lit(slide_us)).cast("long") + 1
    lo = F.when(F.col(wm).isNull(), pane + 1).otherwise(F.greatest(pane + 1, e_min))
    hi = pane + k
    counted = F.greatest(hi - lo + 1, F.lit(0)).cast("int")
    first_end_us = (pane + 1) * F.lit(slide_us)
    status = (
        F.when(F.col(wm).isNull() | (first_end_us - 1000 > wm_us), F.lit(ON_TIME))
        .when(counted == 0, F.lit(TOO_LATE))
        .otherwise(F.lit(LATE))
    )
    return df.select(
        "*",
        lo.alias("_lo"),
        hi.alias("_hi"),
        counted.alias("windows_counted"),
        status.alias("lateness"),
    )


def classify_lateness(
    df: DataFrame,
    ts: str,
    arrival: str,
    size: str,
    slide: str,
    delay: str,
    lateness: str,
    block_len: int = ARRIVAL_BLOCK,
) -> DataFrame:
    """Every row with ``wm``, ``_lo``, ``_hi``, ``windows_counted`` and ``lateness``."""
    with_wm = with_watermark_at_arrival(df, ts, arrival, delay, "wm", block_len)
    return window_suffix(with_wm, ts, "wm", size, slide, lateness)
