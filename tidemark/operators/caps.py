"""Per-key daily caps: pass the first N rows of each key and period, warn on row N + 1.

A click-fraud cap keeps the first ``cap`` rows of each (key, UTC day) in a
total order and drops the rest; the row just past the cap raises one warning
for that key and day. Both come from one numbering,
``row_number() <= cap + 1``.

Spark plans a filter on ``row_number`` with a small limit as a
``WindowGroupLimit``: every map task keeps at most ``cap + 1`` rows of each
group *before* the shuffle, so even a key holding a third of all rows sends
only ``cap + 1`` rows per task to the final numbering. The work per group
after the shuffle is bounded by the cap, not by the group's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PASSED, WARNED = "passed", "warned"


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant (the session zone must be UTC)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def numbered_within_cap(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    cap: int,
    period: Column | None,
    period_name: str = "period",
    rank_col: str = "_rn",
) -> DataFrame:
    """Rows numbered 1 .. cap + 1 within (keys, period); later rows are gone.

    ``period`` is a column such as the UTC day of the row; ``None`` gives a
    lifetime cap.
    """
    parts = [F.col(k) for k in keys]
    frame = df
    if period is not None:
        frame = df.withColumn(period_name, period)
        parts.append(F.col(period_name))
    w = Window.partitionBy(*parts).orderBy(*order_by)
    return frame.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= cap + 1)


def daily_cap(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    order_by: Sequence[Column],
    cap: int,
    period: Column | None = None,
) -> DataFrame:
    """The first ``cap`` rows per (keys, UTC day of ``ts``), all columns unchanged."""
    cols = df.columns
    day = utc_day(ts) if period is None else period
    numbered = numbered_within_cap(df, keys, order_by, cap, day, "_period")
    return numbered.where(F.col("_rn") <= cap).select(*cols)


def cap_warnings(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    order_by: Sequence[Column],
    cap: int,
    period_name: str = "period",
    period: Column | None = None,
) -> DataFrame:
    """One row per (keys, day) over the cap: the keys, the day and the ``ts`` of row ``cap + 1``."""
    day = utc_day(ts) if period is None else period
    numbered = numbered_within_cap(df, keys, order_by, cap, day, period_name)
    return numbered.where(F.col("_rn") == cap + 1).select(*keys, period_name, ts)
