"""Jobs over the shop behaviour feed (``user_behavior``).

Trending items and categories over sliding hours, hourly and daily page
views, exact / bitmap / approximate unique visitors, the daily conversion
funnel and browsing sessions, and the text-line form of the feed (publish
and parse). A *page view* is a row whose ``behavior``
is exactly ``'pv'``: case and white space matter, null never counts.
Repeated and late rows count like any other.

Each public function takes ``(spark, data_dir)``, reads
``<data_dir>/user_behavior.parquet`` and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over a table named
``user_behavior``; the test suite runs them in DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import id_bit
from tidemark.functions.parsing import csv_field, epoch_seconds, strict_int, strict_long, token, tokens
from tidemark.operators.distinct import (
    window_distinct,
    window_distinct_approx,
    window_distinct_bitmap,
)
from tidemark.operators.ranking import ranking_report, top_n_by_count
from tidemark.operators.windows import duration_us, sliding_agg, sliding_count, tumbling_agg
from tidemark.session import use_utc
from tidemark.sources.keyed import KeyedTable
from tidemark.operators.ordering import scan_sum
from tidemark.sources.tables import read_table, with_file_order

PAGE_VIEW = "pv"
ARRIVAL_BLOCK_ROWS = 1 << 20


def page_view_rows(df: DataFrame) -> DataFrame:
    """Rows whose behavior is exactly 'pv' (pushed down to the Parquet scan)."""
    return df.where(F.col("behavior") == F.lit(PAGE_VIEW))


def _behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "user_behavior")


# --------------------------------------------------------------------------
# Sliding-hour item and category trends
# --------------------------------------------------------------------------

def item_view_counts(spark: SparkSession, data_dir: str, size: str = "1 hour",
                     slide: str = "5 minutes") -> DataFrame:
    """Page views per item in every sliding window."""
    feed = _behavior(spark, data_dir)
    pv = page_view_rows(feed).select("item_id", "ts")
    return sliding_count(pv, "ts", size, slide, ["item_id"], rows=feed.count()).select(
        "window_start", "window_end", "item_id", "cnt"
    )


ITEM_VIEW_COUNTS_SQL = """
WITH pv AS (SELECT item_id, epoch_us(ts) // 300000000 AS pane
            FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (pane + k) * 300 AS e FROM pv, range(1, 13) t(k))
SELECT to_timestamp(e - 3600) AS window_start, to_timestamp(e) AS window_end,
       item_id, count(*) AS cnt
FROM w GROUP BY e, item_id
"""


def hot_items(spark: SparkSession, data_dir: str, n: int = 5, size: str = "1 hour",
              slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` items by page views per sliding window, ties by smaller item_id."""
    counts = item_view_counts(spark, data_dir, size, slide)
    ranked = top_n_by_count(counts, "window_end", "item_id", n)
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "item_id", "cnt"
    )


TOP_ITEMS_PER_SLIDING_HOUR_SQL = """
WITH pv AS (SELECT item_id, epoch_us(ts) // 300000000 AS pane
            FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (pane + k) * 300 AS e FROM pv, range(1, 13) t(k)),
c AS (SELECT e, item_id, count(*) AS cnt FROM w GROUP BY e, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT to_timestamp(e - 3600) AS window_start, to_timestamp(e) AS window_end,
       CAST(rk AS INTEGER) AS rank, item_id, cnt
FROM r WHERE rk <= 5
"""


def hot_items_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """One monitoring text block per hot_items window."""
    return ranking_report(hot_items(spark, data_dir, n), "window_end", "item_id")


HOT_ITEMS_REPORT_SQL = """
WITH pv AS (SELECT item_id, epoch_us(ts) // 300000000 AS pane
            FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, (pane + k) * 300 AS e FROM pv, range(1, 13) t(k)),
c AS (SELECT e, item_id, count(*) AS cnt FROM w GROUP BY e, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT to_timestamp(e) AS window_end,
       'Time: ' || strftime(to_timestamp(e) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('Top' || rk || ': item_id = ' || item_id || ' count = ' || cnt, chr(10) ORDER BY rk)
       || chr(10) || repeat('=', 27) || chr(10) || chr(10) AS report
FROM r WHERE rk <= 5 GROUP BY e
"""


def hot_categories(spark: SparkSession, data_dir: str, n: int = 5, size: str = "1 hour",
                   slide: str = "5 minutes") -> DataFrame:
    """Top ``n`` categories by page views per sliding window (null categories skipped)."""
    feed = _behavior(spark, data_dir)
    pv = (
        page_view_rows(feed)
        .where(F.col("category_id").isNotNull())
        .select("category_id", "ts")
    )
    counts = sliding_count(pv, "ts", size, slide, ["category_id"], rows=feed.count())
    ranked = top_n_by_count(counts, "window_end", "category_id", n)
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "category_id", "cnt"
    )


TOP_CATEGORIES_PER_SLIDING_HOUR_SQL = """
WITH pv AS (SELECT category_id, epoch_us(ts) // 300000000 AS pane
            FROM user_behavior WHERE behavior = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, (pane + k) * 300 AS e FROM pv, range(1, 13) t(k)),
c AS (SELECT e, category_id, count(*) AS cnt FROM w GROUP BY e, category_id),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, category_id) AS rk FROM c)
SELECT to_timestamp(e - 3600) AS window_start, to_timestamp(e) AS window_end,
       CAST(rk AS INTEGER) AS rank, category_id, cnt
FROM r WHERE rk <= 5
"""


def item_avg_event_time(spark: SparkSession, data_dir: str, size: str = "1 hour",
                        slide: str = "5 minutes") -> DataFrame:
    """Mean event time (epoch seconds) of each item's page views per sliding window."""
    feed = _behavior(spark, data_dir)
    pv = page_view_rows(feed).select("item_id", "ts")
    # Whole numbers add up exactly; seconds and the rest apart, so that sums stay small.
    measures = {"_s": F.unix_seconds("ts"), "_us": F.pmod(F.unix_micros("ts"), F.lit(1_000_000))}
    out = sliding_agg(pv, "ts", size, slide, ["item_id"], measures, rows=feed.count())
    mean: Column = (F.col("_s") + F.col("_us") / F.lit(1e6)) / F.col("cnt")
    return out.select("window_start", "window_end", "item_id", mean.alias("avg_ts"))


ITEM_AVG_EVENT_TIME_SQL = """
WITH pv AS (SELECT item_id, epoch_us(ts) / 1e6 AS s, epoch_us(ts) // 300000000 AS pane
            FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, s, (pane + k) * 300 AS e FROM pv, range(1, 13) t(k))
SELECT to_timestamp(e - 3600) AS window_start, to_timestamp(e) AS window_end,
       item_id, avg(s) AS avg_ts
FROM w GROUP BY e, item_id
"""


# --------------------------------------------------------------------------
# Hourly and daily counts
# --------------------------------------------------------------------------

def behavior_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hour and exact behavior value (null is its own group)."""
    df = _behavior(spark, data_dir).select("behavior", "ts")
    return tumbling_agg(df, "ts", "1 hour", ["behavior"]).select("window_end", "behavior", "cnt")


BEHAVIOR_HOURLY_COUNTS_SQL = """
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end,
       behavior, count(*) AS cnt
FROM user_behavior GROUP BY 1, 2
"""


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per tumbling UTC hour."""
    pv = page_view_rows(_behavior(spark, data_dir)).select("ts")
    return tumbling_agg(pv, "ts", "1 hour", None, [F.count(F.lit(1)).alias("pv")]).select(
        "window_end", "pv"
    )


PAGE_VIEWS_PER_HOUR_SQL = """
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users with a page view per tumbling UTC hour."""
    pv = page_view_rows(_behavior(spark, data_dir)).select("user_id", "ts")
    return window_distinct(pv, "ts", "1 hour", "user_id", "uv").select("window_end", "uv")


UNIQUE_VISITORS_PER_HOUR_SQL = """
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""


def unique_visitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact distinct viewing users per UTC day."""
    pv = page_view_rows(_behavior(spark, data_dir)).select("user_id", "ts")
    return pv.groupBy(F.to_date("ts").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv")
    )


UNIQUE_VISITORS_PER_DAY_SQL = """
SELECT CAST(to_timestamp(epoch_us(ts) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS visit_date,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""


def unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct viewing users per hour (bounded memory)."""
    pv = page_view_rows(_behavior(spark, data_dir)).select("user_id", "ts")
    return window_distinct_approx(pv, "ts", "1 hour", "user_id", "uv_est", rsd).select(
        "window_end", "uv_est"
    )


def hot_items_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` items by page views per UTC day, ties by smaller item_id."""
    pv = page_view_rows(_behavior(spark, data_dir)).select("item_id", "ts")
    daily = pv.groupBy(F.to_date("ts").alias("view_date"), "item_id").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    ranked = top_n_by_count(daily, "view_date", "item_id", n)
    return ranked.select("view_date", F.col("rank").cast("int").alias("rank"), "item_id", "cnt")


TOP_ITEMS_PER_DAY_SQL = """
WITH c AS (SELECT CAST(to_timestamp(epoch_us(ts) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS view_date,
                  item_id, count(*) AS cnt
           FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY view_date ORDER BY cnt DESC, item_id) AS rk FROM c)
SELECT view_date, CAST(rk AS INTEGER) AS rank, item_id, cnt FROM r WHERE rk <= 10
"""


def running_visitors(pv: DataFrame, size: str = "1 hour",
                     block_rows: int = ARRIVAL_BLOCK_ROWS) -> DataFrame:
    """After every page view, in arrival order, the distinct viewers of its hour so far.

    ``pv`` carries ``source_file`` and ``row_index`` (arrival order). A row
    adds one when it is the first arrival of its (hour, user); the revised
    count is the running sum of those flags within the hour, computed in
    blocks of arrivals so that a busy hour is spread over many tasks.
    """
    hour = F.window("ts", size).end.alias("window_end")
    order = F.struct(F.col("source_file"), F.col("row_index"))
    rows = pv.select(hour, "user_id", "source_file", "row_index", order.alias("_arrival"))
    first = rows.groupBy("window_end", "user_id").agg(F.min("_arrival").alias("_first"))
    flagged = rows.join(first, ["window_end", "user_id"]).withColumn(
        "_new", (F.col("_arrival") == F.col("_first")).cast("long")
    )
    block = F.struct(F.col("source_file"), F.floor(F.col("row_index") / F.lit(block_rows)))
    scanned = scan_sum(flagged, ["window_end"], block, ["source_file", "row_index"], F.col("_new"), "uv")
    return scanned.select("window_end", "source_file", "row_index", "user_id", "uv")


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """A revised distinct-viewer count of the current hour after each arriving page view."""
    pv = page_view_rows(with_file_order(_behavior(spark, data_dir)))
    return running_visitors(pv)


# --------------------------------------------------------------------------
# Incremental exact hourly visitors in a keyed table
# --------------------------------------------------------------------------

def _hour_index(ts: str = "ts") -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")



def merge_uv_increment(spark: SparkSession, increment: DataFrame, state_path: str,
                       result_path: str, number: int) -> None:
    """Merge increment ``number`` of the feed into the exact hourly visitor table.

    State is the set of (hour, user) pairs seen so far. New pairs are the increment's pairs
    missing from earlier increments of the same hours; each touched hour's count grows by
    its new pairs. Both tables are cut by hour, so only the hours an increment touches are
    read. Re-running an increment replaces what it wrote, so a retry never double counts.
    """
    pairs = page_view_rows(increment).select(_hour_index().alias("hour"), "user_id").distinct().persist()
    try:
        hours = [r[0] for r in pairs.select("hour").distinct().collect()]  # a row per hour
        seen = _seen_visitors(state_path).read(spark, hours, before=number)
        new_pairs = pairs.join(seen, ["hour", "user_id"], "left_anti").withColumn("views", F.lit(1))
        _seen_visitors(state_path).write(new_pairs, F.col("hour"), number)
    finally:
        pairs.unpersist()
    seen = _seen_visitors(state_path).read(spark, hours, before=number + 1)
    counts = seen.groupBy("hour").agg(F.count(F.lit(1)).alias("uv"))
    updates = counts.select(F.timestamp_micros((F.col("hour") + 1) * F.lit(3_600_000_000)).alias("window_end"), "uv")
    hourly_visitors(result_path).write(updates, _end_hour(), number)


def _seen_visitors(path: str) -> KeyedTable:
    return KeyedTable(path, "hour long, user_id long, views int", ["hour", "user_id"])


def _end_hour() -> Column:
    return F.floor(F.unix_seconds("window_end") / F.lit(3600))


def hourly_visitors(path: str) -> KeyedTable:
    """The keyed table of visitors per hour: ``window_end, uv``."""
    return KeyedTable(path, "window_end timestamp, uv long", ["window_end"])


def hourly_visitor_table(spark: SparkSession, result_path: str) -> DataFrame:
    """Current rows of the keyed hourly visitor table: ``window_end, uv``."""
    return hourly_visitors(result_path).read(spark).select("window_end", "uv")


# --------------------------------------------------------------------------
# Bitmap visitors
# --------------------------------------------------------------------------

def user_bitmap_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bitmap position of every distinct user id under the seed-55 hash."""
    users = _behavior(spark, data_dir).select("user_id").distinct()
    return users.select("user_id", id_bit(F.col("user_id")).alias("bit"))


USER_BIT_POSITIONS_SQL = """
SELECT user_id,
       list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                   lambda h, c: (55 * h + c) % 1073741824, 0::BIGINT) AS bit
FROM (SELECT DISTINCT user_id FROM user_behavior)
"""


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct 2^30-bitmap positions of viewing users per hour."""
    pv = page_view_rows(_behavior(spark, data_dir)).select("user_id", "ts")
    return window_distinct_bitmap(pv, "ts", "1 hour", "user_id", "uv").select("window_end", "uv")


BITMAP_VISITORS_PER_HOUR_SQL = """
WITH u AS (SELECT DISTINCT user_id, epoch_us(ts) // 3600000000 AS h FROM user_behavior WHERE behavior = 'pv'),
b AS (SELECT h, list_reduce(list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: ascii(c)::BIGINT),
                            lambda x, c: (55 * x + c) % 1073741824, 0::BIGINT) AS bit FROM u)
SELECT to_timestamp((h + 1) * 3600) AS window_end, count(DISTINCT bit) AS uv FROM b GROUP BY h
"""


def write_bitmap_visitors(spark: SparkSession, data_dir: str, path: str) -> None:
    """Upsert the hourly bitmap visitor counts into the keyed table at ``path``."""
    table = hourly_visitors(path)
    table.write(unique_visitors_bitmap(spark, data_dir), _end_hour(), table.next_version(spark))


# --------------------------------------------------------------------------
# Text lines of the feed
# --------------------------------------------------------------------------

def behavior_lines(df: DataFrame) -> DataFrame:
    """Render behaviour rows as ``user,item,category,behavior,epoch_seconds`` lines.

    Nulls become empty fields; behavior is written exactly as stored.
    """
    value = F.concat_ws(
        ",",
        csv_field(F.col("user_id")),
        csv_field(F.col("item_id")),
        csv_field(F.col("category_id")),
        F.coalesce(F.col("behavior"), F.lit("")),
        csv_field(F.unix_seconds("ts")),
    )
    return df.select(value.alias("value"))


def publish_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed as text lines, one per row, ready to publish to the feed topic."""
    return behavior_lines(_behavior(spark, data_dir))


BEHAVIOR_LINES_SQL = """
SELECT concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''),
                 coalesce(CAST(epoch(ts) AS BIGINT)::VARCHAR, '')) AS value
FROM user_behavior
"""


def read_behavior(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line with its typed fields, and the first rule it breaks as ``reason`` (null if none).

    Returns ``line, user_id, item_id, category_id, behavior, ts, reason``.
    """
    parts = F.col("parts")
    fields = lines.select(F.col(value).alias("line"), tokens(F.col(value), ",").alias("parts")).select(
        "line",
        F.size(parts).alias("n"),
        strict_long(token(parts, 0)).alias("user_id"),
        strict_long(token(parts, 1)).alias("item_id"),
        strict_int(token(parts, 2)).alias("category_id"),
        token(parts, 2).alias("category"),
        token(parts, 3).alias("behavior"),
        epoch_seconds(token(parts, 4)).alias("secs"),
    )
    reason = (
        F.when(F.col("n").isNull() | (F.col("n") < 5), "too_few_fields")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("item_id").isNull(), "bad_item")
        .when((F.col("category") != "") & F.col("category_id").isNull(), "bad_category")
        .when(F.col("secs").isNull(), "bad_time")
    )
    # Spark would copy plain columns into a later filter on the reason, and split a line anew for
    # every field and rule in it. It doesn't look into the rows that inline makes.
    row = F.struct(
        "user_id", "item_id", "category_id",
        F.when(F.col("behavior") != "", F.col("behavior")).alias("behavior"),
        F.timestamp_seconds("secs").alias("ts"),
        reason.alias("reason"),
    )
    return fields.select("line", F.inline(F.array(row)))


def parse_behavior(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed behaviour rows from valid comma-separated lines (invalid lines dropped)."""
    return read_behavior(lines, value).where(F.col("reason").isNull()).drop("line", "reason")


def reject_behavior(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that do not parse, with the first failing rule as ``reason``."""
    return read_behavior(lines, value).where(F.col("reason").isNotNull()).select("line", "reason")


def parse_behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: the published lines of the feed parsed back to typed rows."""
    return parse_behavior(publish_behavior_lines(spark, data_dir))


PARSED_BEHAVIOR_LINES_SQL = """
SELECT user_id, item_id, category_id, behavior, ts FROM user_behavior
"""


# --------------------------------------------------------------------------
# Shopper journeys: daily conversion funnel and browsing sessions
# --------------------------------------------------------------------------

FUNNEL_STEPS = {"pv": "viewers", "cart": "carters", "fav": "favouriters", "buy": "buyers"}


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per UTC day and category who viewed, carted, favourited and bought.

    Behaviors count only as exactly ``pv``, ``cart``, ``fav`` and ``buy``;
    a null category is a group of its own. ``view_to_buy`` is buyers over
    viewers (null without viewers). One ``distinct`` on (day, category,
    behavior, user) serves all four counts, so there is a single distinct
    aggregation instead of four, and a hot category spreads over its users.
    """
    steps = (
        _behavior(spark, data_dir)
        .where(F.col("behavior").isin(*FUNNEL_STEPS))
        .select(F.to_date("ts").alias("event_date"), "category_id", "behavior", "user_id")
        .distinct()
    )
    counts = [
        F.count(F.when(F.col("behavior") == F.lit(step), F.lit(1))).alias(name)
        for step, name in FUNNEL_STEPS.items()
    ]
    funnel = steps.groupBy("event_date", "category_id").agg(*counts)
    rate = F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers"))
    return funnel.select("event_date", "category_id", *FUNNEL_STEPS.values(), rate.alias("view_to_buy"))


CONVERSION_FUNNEL_DAILY_SQL = """
WITH s AS (SELECT DISTINCT CAST(to_timestamp(epoch_us(ts) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE)
                           AS event_date, category_id, behavior, user_id
           FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
f AS (SELECT event_date, category_id,
             count(*) FILTER (WHERE behavior = 'pv') AS viewers,
             count(*) FILTER (WHERE behavior = 'cart') AS carters,
             count(*) FILTER (WHERE behavior = 'fav') AS favouriters,
             count(*) FILTER (WHERE behavior = 'buy') AS buyers
      FROM s GROUP BY 1, 2)
SELECT *, CASE WHEN viewers > 0 THEN buyers / viewers END AS view_to_buy FROM f
"""

SESSION_GAP = "30 minutes"


def item_view_sessions(spark: SparkSession, data_dir: str, gap: str = SESSION_GAP) -> DataFrame:
    """Page-view sessions per user: a pause of ``gap`` or more starts a new session.

    Returns ``user_id, session_start, session_end`` (first and last view),
    ``views`` and ``items`` (distinct items viewed). Repeated rows count as
    views. Two views in one tile of ``gap`` length are less than ``gap``
    apart, so a session can only break between a user's non-empty tiles:
    views are first summarised per (user, tile) with partial aggregation, and
    the ordered gap check runs over those summaries. A user's ordered work is
    one row per active tile, bounded by time, not by the user's volume; the
    distinct items are counted per (user, tile, item) and joined to the
    sessions on (user, tile).
    """
    gap_us = duration_us(gap)
    pv = page_view_rows(_behavior(spark, data_dir)).select(
        "user_id", "item_id", F.unix_micros("ts").alias("us")
    )
    pv = pv.withColumn("tile", F.floor(F.col("us") / F.lit(gap_us)).cast("long"))
    tiles = pv.groupBy("user_id", "tile").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("views")
    )
    w = Window.partitionBy("user_id").orderBy("tile")
    starts = F.coalesce(F.col("first_us") - F.lag("last_us").over(w) >= F.lit(gap_us), F.lit(True))
    numbered = tiles.withColumn("_new", starts.cast("int")).withColumn(
        "session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("views").alias("views")
    )
    tile_session = numbered.select("user_id", "tile", "session")
    items = (
        pv.select("user_id", "tile", "item_id").distinct()
        .join(tile_session, ["user_id", "tile"])
        .groupBy("user_id", "session").agg(F.count_distinct("item_id").alias("items"))
    )
    return sessions.join(items, ["user_id", "session"]).select(
        "user_id",
        F.timestamp_micros("first_us").alias("session_start"),
        F.timestamp_micros("last_us").alias("session_end"),
        "views",
        "items",
    )


ITEM_VIEW_SESSIONS_SQL = """
WITH pv AS (SELECT user_id, item_id, ts,
                   lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev
            FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT *, CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM pv),
n AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS session
      FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS views, count(DISTINCT item_id) AS items
FROM n GROUP BY user_id, session
"""
