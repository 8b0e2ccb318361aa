"""Jobs over the app marketing events (``market_events``).

Sliding-hour counts (one hour, sliding by five seconds: 720 windows per
event) per channel and behavior, and in total, leave out behavior exactly
``'UNINSTALL'``; any other value, ``'uninstall'`` and null included, counts.
The daily report keeps every row and also counts distinct users.

At 720 windows per event the sliding counts use the pane / running-sum plan
of ``tidemark.operators.windows``: events are first counted per five-second
pane (partial aggregation before the shuffle), and each run of equal window
values is expanded once, so the work grows with the number of panes and
output rows, not with 720 times the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import sliding_count
from tidemark.session import use_utc
from tidemark.sources.tables import read_table

UNINSTALL = "UNINSTALL"
TOTAL = "total"
MARKET_WINDOW = "1 hour"
MARKET_SLIDE = "5 seconds"

COUNT_COLUMNS = ["window_start", "window_end", "channel", "behavior", "cnt"]


def counted_events(df: DataFrame) -> DataFrame:
    """Events other than exactly 'UNINSTALL' (null behavior is kept)."""
    return df.where(~F.col("behavior").eqNullSafe(F.lit(UNINSTALL)))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "market_events")


def channel_counts(events: DataFrame, size: str = MARKET_WINDOW, slide: str = MARKET_SLIDE) -> DataFrame:
    """Counted events per channel and behavior in sliding windows."""
    counted = counted_events(events).select("channel", "behavior", "ts")
    return sliding_count(counted, "ts", size, slide, ["channel", "behavior"]).select(*COUNT_COLUMNS)


def total_counts(events: DataFrame, size: str = MARKET_WINDOW, slide: str = MARKET_SLIDE) -> DataFrame:
    """Counted events in sliding windows, labelled 'total' for channel and behavior."""
    counted = counted_events(events).select("ts")
    counts = sliding_count(counted, "ts", size, slide)
    return counts.select(
        "window_start", "window_end", F.lit(TOTAL).alias("channel"), F.lit(TOTAL).alias("behavior"), "cnt"
    )


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per channel and behavior in 1 h windows sliding by 5 s, uninstalls excluded."""
    return channel_counts(_events(spark, data_dir))


_PANES = """
p AS (SELECT channel, behavior, epoch_us(ts) // 5000000 AS pane, count(*) AS c
      FROM market_events WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY 1, 2, 3)
"""

CHANNEL_SLIDING_COUNTS_SQL = (
    "WITH "
    + _PANES
    + """,
x AS (SELECT channel, behavior, pane + k AS e, c FROM p, range(1, 721) t(k))
SELECT to_timestamp(e * 5 - 3600) AS window_start, to_timestamp(e * 5) AS window_end,
       channel, behavior, CAST(sum(c) AS BIGINT) AS cnt
FROM x GROUP BY e, channel, behavior
"""
)


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events except uninstalls in 1 h windows sliding by 5 s."""
    return total_counts(_events(spark, data_dir))


TOTAL_SLIDING_COUNTS_SQL = (
    "WITH "
    + _PANES
    + """,
x AS (SELECT pane + k AS e, c FROM p, range(1, 721) t(k))
SELECT to_timestamp(e * 5 - 3600) AS window_start, to_timestamp(e * 5) AS window_end,
       'total' AS channel, 'total' AS behavior, CAST(sum(c) AS BIGINT) AS cnt
FROM x GROUP BY e
"""
)


def daily_channel_report(events: DataFrame) -> DataFrame:
    """Events and exact distinct users per UTC day, channel and behavior."""
    return events.groupBy(F.to_date("ts").alias("event_date"), "channel", "behavior").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def marketing_daily_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and distinct users per channel and behavior, every row counted."""
    return daily_channel_report(_events(spark, data_dir))


DAILY_CHANNEL_REPORT_SQL = """
SELECT CAST(ts AS DATE) AS event_date, channel, behavior, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM market_events GROUP BY 1, 2, 3
"""
