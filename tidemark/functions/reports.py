"""Text rendering of rankings for monitoring output.

A ranking block is::

    Time: 2025-06-02 01:00:00.0
    Top1: item_id = 17 count = 42
    ...
    ===========================
    <blank line>

``window_time_text`` writes an instant as ``yyyy-MM-dd HH:mm:ss.S`` in the
session zone (UTC in every job), which for whole seconds ends in ``.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE = "=" * 27


def window_time_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.S")


def ranking_line(rank: Column, label: str, key: Column, cnt: Column) -> Column:
    """``Top<rank>: <label> = <key> count = <cnt>``."""
    return F.format_string(f"Top%d: {label} = %s count = %d", rank, key.cast("string"), cnt)
