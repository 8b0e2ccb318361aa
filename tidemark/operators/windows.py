"""Event-time window aggregation: tumbling and sliding, batch and streaming.

Windows are half-open ``[start, end)``, aligned to 1970-01-01 00:00 UTC, and
emit nothing when empty. Sliding windows need ``size`` to be a multiple of
``slide``.

Plans for sliding windows (batch)
---------------------------------
Spark's ``window(ts, size, slide)`` copies every row into ``size / slide``
windows before aggregating. At one hour sliding by five seconds that is 720
copies per event, which does not finish at volume. Instead:

1. **Panes.** Aggregate per key and *pane*, a tumbling window one slide long
   (map-side partial aggregation, so this shrinks the data before any
   shuffle). A pane ``p`` (start ``p * slide``) feeds the window ends with
   index ``p + 1 .. p + size/slide``, a contiguous range.
2. **Ranges to windows.** Each input row is now "add these measures to the
   window-end range ``[lo, hi]``".

   * The ranges become deltas: ``+m`` at ``lo`` and ``-m`` after ``hi``. A
     running sum over window ends gives every window's value, and each run of
     equal values is expanded once, at the very end, so that no task holds all
     windows of its keys. The running sum is partitioned by key *and* by a
     bucket of window ends (a day by default), with ranges that cross a bucket
     boundary split in two, so no task ever holds more than one bucket of one
     key, whatever the key's volume.
   * Running sums of fractions don't return to zero exactly. At low overlap
     their ranges are exploded and summed instead: the cost is at most
     ``size/slide`` rows per pane, not per event.

What follows may have to sort the single windows, for example to rank them. Where
there are many keys, ``rows`` tells how many rows are counted, and the work is dealt
over as many tasks as that takes.

The same range machinery serves lateness rules, where a late event counts
only in a suffix of its windows (``tidemark.operators.lateness``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}
DAY_US = MICROS["day"]

# Expand ranges of fractions row by row up to this many windows per range; above it use deltas.
EXPAND_LIMIT = 16
# Single windows that a task makes of its rows, if each row has a key and time of its own.
WINDOWS_PER_TASK = 6_000_000
# Windows that are searched together for keys that can't be among the best.
TILE = 12


def duration_us(text: str | int) -> int:
    """Parse ``'5 seconds'``, ``'1 hour'``, ``'10 minutes'`` (or microseconds) to microseconds."""
    if isinstance(text, int):
        return text
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    if unit in ("millisecond", "milli", "ms"):
        return int(float(amount) * 1000)
    if unit not in MICROS:
        raise ValueError(f"unsupported duration unit in {text!r}")
    return int(float(amount) * MICROS[unit])


def ts_micros(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(col)


def micros_ts(us: Column) -> Column:
    return F.timestamp_micros(us)


def _keys(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def tumbling_agg(
    df: DataFrame,
    ts: str,
    size: str,
    keys: Sequence[str] | str | None = None,
    aggs: Sequence[Column] | None = None,
) -> DataFrame:
    """Aggregate per key and tumbling window; works on batch and streaming frames.

    Returns ``window_start, window_end, *keys, *aggs`` (``cnt`` by default).
    """
    keys = _keys(keys)
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("cnt")]
    grouped = df.groupBy(F.window(F.col(ts), size).alias("w"), *keys).agg(*aggs)
    names = [c for c in grouped.columns if c not in ("w", *keys)]
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *keys,
        *names,
    )


def _pane_ranges(
    df: DataFrame,
    ts: str,
    size_us: int,
    slide_us: int,
    keys: list[str],
    measures: dict[str, Column],
) -> DataFrame:
    """Per key and pane: the window-end range ``[lo, hi]`` it feeds and its measures."""
    k = size_us // slide_us
    pane = F.floor(ts_micros(ts) / F.lit(slide_us)).cast("long")
    aggs = [F.count(F.lit(1)).alias("cnt")] + [
        F.sum(expr).alias(name) for name, expr in measures.items()
    ]
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(*aggs)
    return panes.select(
        *keys,
        (F.col("_pane") + 1).alias("_lo"),
        (F.col("_pane") + k).alias("_hi"),
        "cnt",
        *measures.keys(),
    )


def range_windows(
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    slide_us: int,
    size_us: int,
    max_range: int,
    bucket_ends: int | None = None,
    combine: bool = True,
    best: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Sum additive measures over window-end ranges.

    ``ranges`` holds ``*keys, _lo, _hi, cnt, *measures``: add the measures to
    every window whose end index (end / slide) lies in ``[_lo, _hi]``.
    ``max_range`` bounds ``_hi - _lo + 1`` and picks the plan. Returns one
    row per key and window with ``cnt > 0``: ``window_start, window_end,
    *keys, cnt, *measures``.

    With ``best`` only the ``best`` keys with the largest counts are needed per window (ties
    by key), and most others are left out before they are expanded to single windows. With
    ``rows``, the most ranges there can be, the number of tasks grows with them.
    """
    keys = list(keys)
    measures = list(measures)
    values = ["cnt", *measures]
    if combine:
        # Identical ranges merge before any expansion (map-side combine).
        ranges = ranges.groupBy(*keys, "_lo", "_hi").agg(*[F.sum(v).alias(v) for v in values])

    whole = all(isinstance(ranges.schema[v].dataType, T.IntegralType) for v in values)
    if max_range <= EXPAND_LIMIT and not whole:
        exploded = ranges.select(
            *keys, F.explode(F.sequence("_lo", "_hi")).alias("_e"), *values
        )
        summed = exploded.groupBy(*keys, "_e").agg(*[F.sum(v).alias(v) for v in values])
        runs = summed.select(*keys, "_e", *values)
    else:
        runs = _delta_runs(ranges, keys, values, slide_us, max_range, bucket_ends, rows)
        if best:
            runs = _may_be_best(runs, keys, values, best)
        runs = runs.select(*keys, F.explode(F.sequence(F.col("_e"), F.col("_next") - 1)).alias("_e"), *values)

    end_us = F.col("_e") * F.lit(slide_us)
    return runs.select(
        micros_ts(end_us - F.lit(size_us)).alias("window_start"),
        micros_ts(end_us).alias("window_end"),
        *keys,
        *values,
    )


def _delta_runs(
    ranges: DataFrame,
    keys: list[str],
    values: list[str],
    slide_us: int,
    max_range: int,
    bucket_ends: int | None,
    rows: int | None,
) -> DataFrame:
    """Deltas and a running sum per (key, bucket of window ends): runs ``[_e, _next)`` of equal sums."""
    b_len = bucket_ends or max(max_range, DAY_US // slide_us)
    if b_len < max_range:
        raise ValueError("a bucket must hold at least one full range")
    lo, hi = F.col("_lo"), F.col("_hi")
    first_b = F.floor(lo / F.lit(b_len)).cast("long")
    last_b = F.floor(hi / F.lit(b_len)).cast("long")
    # A range spans at most two buckets; give each bucket its own piece.
    pieces = ranges.select(
        *keys,
        "_lo",
        "_hi",
        *values,
        F.explode(F.sequence(first_b, last_b)).alias("_b"),
    )
    b_start = F.col("_b") * F.lit(b_len)
    b_end = b_start + F.lit(b_len)  # exclusive
    plus = F.struct(F.greatest(lo, b_start).alias("_e"), F.lit(1).alias("_sign"))
    minus = F.struct((hi + 1).alias("_e"), F.lit(-1).alias("_sign"))
    deltas = pieces.select(
        *keys,
        "_b",
        *values,
        F.explode(
            F.when(hi + 1 < b_end, F.array(plus, minus)).otherwise(F.array(plus))
        ).alias("_d"),
    ).select(
        *keys,
        "_b",
        F.col("_d._e").alias("_e"),
        *[(F.col(v) * F.col("_d._sign")).alias(v) for v in values],
    )
    # One shuffle on (key, bucket) serves both the per-end sum and the running sum.
    tasks = [] if rows is None else [rows * max_range // WINDOWS_PER_TASK + 1]
    per_end = deltas.repartition(*tasks, *keys, "_b").groupBy(*keys, "_b", "_e").agg(*[F.sum(v).alias(v) for v in values])
    w = Window.partitionBy(*keys, "_b").orderBy("_e")
    running = per_end.select(
        *keys,
        "_b",
        "_e",
        F.lead("_e").over(w).alias("_next"),
        *[
            F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(v)
            for v in values
        ],
    )
    next_e = F.coalesce(F.col("_next"), (F.col("_b") + 1) * F.lit(b_len))
    return running.where(F.col("cnt") > 0).select(*keys, "_e", next_e.alias("_next"), *values)


def _may_be_best(runs: DataFrame, keys: list[str], values: list[str], best: int) -> DataFrame:
    """Runs without the parts that can't be among the ``best`` of any window.

    Time is cut into tiles of ``TILE`` windows. If ``best`` keys keep at least some count all
    through a tile, a key with less can't be among the best of any window in it.
    """
    start, end = F.col("_tile") * TILE, (F.col("_tile") + 1) * TILE
    tiles = F.sequence(F.floor(F.col("_e") / TILE), F.floor((F.col("_next") - 1) / TILE))
    parts = runs.select(*keys, *values, "_e", "_next", F.explode(tiles).alias("_tile")).select(
        *keys, *values, "_tile", F.greatest("_e", start).alias("_e"), F.least("_next", end).alias("_next")
    )
    whole = parts.where(F.col("_next") - F.col("_e") == TILE)
    order = Window.partitionBy("_tile").orderBy(F.desc("cnt"))
    least = whole.withColumn("_place", F.row_number().over(order)).where(F.col("_place") == best)
    least = least.select("_tile", F.col("cnt").alias("_least"))
    return parts.join(least, "_tile", "left").where(F.col("_least").isNull() | (F.col("cnt") >= F.col("_least")))


def sliding_agg(
    df: DataFrame,
    ts: str,
    size: str | int,
    slide: str | int,
    keys: Sequence[str] | str | None = None,
    measures: dict[str, Column] | None = None,
    bucket_ends: int | None = None,
    best: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Count (and sum ``measures``) per key in sliding windows, batch plan.

    Returns ``window_start, window_end, *keys, cnt, *measures`` for every
    window and key with at least one row; see ``range_windows`` for ``best`` and ``rows``.
    """
    keys = _keys(keys)
    measures = dict(measures or {})
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    k = size_us // slide_us
    ranges = _pane_ranges(df, ts, size_us, slide_us, keys, measures)
    return range_windows(
        ranges, keys, list(measures), slide_us, size_us, k, bucket_ends, combine=False, best=best, rows=rows
    )


def sliding_count(
    df: DataFrame,
    ts: str,
    size: str | int,
    slide: str | int,
    keys: Sequence[str] | str | None = None,
    bucket_ends: int | None = None,
    best: int | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Rows per key in each sliding window (batch): ``window_start, window_end, *keys, cnt``."""
    return sliding_agg(df, ts, size, slide, keys, None, bucket_ends, best, rows)


def window_avg(
    df: DataFrame,
    ts: str,
    value: Column,
    size: str,
    slide: str,
    keys: Sequence[str] | str | None = None,
    name: str = "avg",
) -> DataFrame:
    """Mean of ``value`` per key in sliding windows, nulls left out; null if all are null."""
    out = sliding_agg(df, ts, size, slide, keys, {"_sum": F.coalesce(value.cast("double"), F.lit(0.0)), "_n": value.isNotNull().cast("double")})
    return out.withColumn(name, F.col("_sum") / F.nullif(F.col("_n"), F.lit(0.0))).drop("_sum", "_n")


def native_sliding_count(
    df: DataFrame,
    ts: str,
    size: str,
    slide: str,
    keys: Sequence[str] | str | None = None,
) -> DataFrame:
    """Spark's own sliding ``window`` count; used by streams and as a cross-check."""
    keys = _keys(keys)
    grouped = df.groupBy(F.window(F.col(ts), size, slide).alias("w"), *keys).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "cnt"
    )
