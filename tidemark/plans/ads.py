"""Jobs over the ad click log (``ad_clicks``).

Click bots repeat one (user, ad) pair hundreds of times a day, so every
count starts from a *daily cap*: per user, ad and UTC day the first 100
clicks in order of (ts, province, city with null first) pass, the rest are
dropped, and each (user, ad, day) over the cap gets one blacklist warning
carrying the time of its 101st click. A capped user keeps every click on
other ads and starts afresh the next day.

On the capped clicks: counts per province in one-hour windows sliding by five
seconds (720 windows per click, planned with the pane / running-sum plan of
``tidemark.operators.windows``), hourly counts per province and city, and the
top 3 ads per province and day. Province and city are compared exactly as
stored, so a trailing space makes a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import csv_field, epoch_seconds, strict_long, token, tokens
from tidemark.operators.caps import cap_warnings, daily_cap
from tidemark.operators.ranking import top_n_by_count
from tidemark.operators.windows import sliding_count, tumbling_agg
from tidemark.session import use_utc
from tidemark.sources.tables import read_table

DAILY_CAP = 100
PROVINCE_WINDOW = "1 hour"
PROVINCE_SLIDE = "5 seconds"

CLICK_COLUMNS = ["user_id", "ad_id", "province", "city", "ts"]
CAP_KEYS = ["user_id", "ad_id"]


def click_order() -> list[Column]:
    """Order of clicks within a (user, ad, day): time, then province, then city (null first)."""
    return [F.col("ts").asc(), F.col("province").asc(), F.col("city").asc_nulls_first()]


def blacklist_message(cap: int = DAILY_CAP) -> str:
    """The warning text; there is no space between the number and 'times'."""
    return f"click over {cap}times today"


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ad_clicks")


def cap_clicks(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Clicks that pass the daily cap, all columns unchanged."""
    return daily_cap(clicks, CAP_KEYS, "ts", click_order(), cap)


def blacklist_warnings(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """One warning per (user, ad, UTC day) over the cap, at the time of click ``cap + 1``."""
    warned = cap_warnings(clicks, CAP_KEYS, "ts", click_order(), cap, "click_date")
    return warned.select(*CAP_KEYS, "click_date", "ts", F.lit(blacklist_message(cap)).alias("msg"))


def ad_click_daily_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks passing the cap of 100 per user, ad and UTC day."""
    return cap_clicks(_clicks(spark, data_dir)).select(*CLICK_COLUMNS)


_NUMBERED_CTE = """
n AS (SELECT *, CAST(ts AS DATE) AS click_date,
             row_number() OVER (PARTITION BY user_id, ad_id, CAST(ts AS DATE)
                                ORDER BY ts, province, city NULLS FIRST) AS rn
      FROM ad_clicks)
"""

CAPPED_CLICKS_SQL = (
    "WITH " + _NUMBERED_CTE + "SELECT user_id, ad_id, province, city, ts FROM n WHERE rn <= 100"
)


def ad_click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist warnings: ``user_id, ad_id, click_date, ts, msg``."""
    return blacklist_warnings(_clicks(spark, data_dir))


CLICK_BLACKLIST_SQL = (
    "WITH "
    + _NUMBERED_CTE
    + "SELECT user_id, ad_id, click_date, ts, 'click over 100times today' AS msg FROM n WHERE rn = 101"
)


def ad_clicks_by_province(spark: SparkSession, data_dir: str, size: str = PROVINCE_WINDOW,
                          slide: str = PROVINCE_SLIDE) -> DataFrame:
    """Capped clicks per province in every sliding window."""
    passed = cap_clicks(_clicks(spark, data_dir)).select("province", "ts")
    return sliding_count(passed, "ts", size, slide, ["province"]).select(
        "window_start", "window_end", "province", "cnt"
    )


PROVINCE_SLIDING_COUNTS_SQL = (
    "WITH "
    + _NUMBERED_CTE
    + """,
p AS (SELECT province, epoch_us(ts) // 5000000 AS pane, count(*) AS c
      FROM n WHERE rn <= 100 GROUP BY 1, 2),
x AS (SELECT province, pane + k AS e, c FROM p, range(1, 721) t(k))
SELECT to_timestamp(e * 5 - 3600) AS window_start, to_timestamp(e * 5) AS window_end,
       province, CAST(sum(c) AS BIGINT) AS cnt
FROM x GROUP BY e, province
"""
)


def ad_clicks_by_city_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped clicks per province and city per UTC hour."""
    passed = cap_clicks(_clicks(spark, data_dir)).select("province", "city", "ts")
    counts = tumbling_agg(passed, "ts", "1 hour", ["province", "city"],
                          [F.count(F.lit(1)).alias("clicks")])
    return counts.select("window_end", "province", "city", "clicks")


CITY_HOURLY_CLICKS_SQL = (
    "WITH "
    + _NUMBERED_CTE
    + """
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, province, city,
       count(*) AS clicks
FROM n WHERE rn <= 100 GROUP BY 1, 2, 3
"""
)


def top_ads_by_province(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` ads by capped clicks per province and UTC day, ties by smaller ad_id."""
    passed = cap_clicks(_clicks(spark, data_dir)).select("ad_id", "province", "ts")
    daily = passed.groupBy(F.to_date("ts").alias("click_date"), "province", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    ranked = top_n_by_count(daily, ["click_date", "province"], "ad_id", n, cnt="clicks")
    return ranked.select(
        "click_date", "province", F.col("rank").cast("int").alias("rank"), "ad_id", "clicks"
    )


TOP_ADS_PER_PROVINCE_DAY_SQL = (
    "WITH "
    + _NUMBERED_CTE
    + """,
c AS (SELECT click_date, province, ad_id, count(*) AS clicks FROM n WHERE rn <= 100 GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY click_date, province ORDER BY clicks DESC, ad_id) AS rk
      FROM c)
SELECT click_date, province, CAST(rk AS INTEGER) AS rank, ad_id, clicks FROM r WHERE rk <= 3
"""
)


# --------------------------------------------------------------------------
# Text lines of the click log
# --------------------------------------------------------------------------

def click_lines(df: DataFrame) -> DataFrame:
    """Render clicks as ``user_id,ad_id,province,city,epoch_seconds``; null as an empty field."""
    value = F.concat_ws(
        ",",
        csv_field(F.col("user_id")),
        csv_field(F.col("ad_id")),
        F.coalesce(F.col("province"), F.lit("")),
        F.coalesce(F.col("city"), F.lit("")),
        csv_field(F.unix_seconds("ts")),
    )
    return df.select(value.alias("value"))


def _click_fields(lines: DataFrame, value: str) -> DataFrame:
    parts = tokens(F.col(value), ",")
    return lines.select(
        "*",
        F.size(parts).alias("_n"),
        strict_long(token(parts, 0)).alias("_user"),
        strict_long(token(parts, 1)).alias("_ad"),
        token(parts, 2).alias("_province"),
        token(parts, 3).alias("_city"),
        epoch_seconds(token(parts, 4)).alias("_secs"),
    )


def _click_reason() -> Column:
    return (
        F.when(F.col("_n") < 5, F.lit("too_few_fields"))
        .when(F.col("_user").isNull(), F.lit("bad_user"))
        .when(F.col("_ad").isNull(), F.lit("bad_ad"))
        .when(F.col("_secs").isNull(), F.lit("bad_time"))
    )


def parse_clicks(lines: DataFrame, value: str = "value") -> DataFrame:
    """Typed clicks from valid lines; fields after the fifth are ignored."""
    return _click_fields(lines, value).where(_click_reason().isNull()).select(
        F.col("_user").alias("user_id"),
        F.col("_ad").alias("ad_id"),
        F.col("_province").alias("province"),
        F.when(F.col("_city") != "", F.col("_city")).alias("city"),
        F.timestamp_seconds("_secs").alias("ts"),
    )


def reject_clicks(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that do not parse, with the first failing rule as ``reason``."""
    reason = _click_reason()
    return _click_fields(lines, value).where(reason.isNotNull()).select(
        F.col(value).alias("line"), reason.alias("reason")
    )


def parse_ad_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log rendered as text lines and parsed back to typed clicks."""
    return parse_clicks(click_lines(_clicks(spark, data_dir)))


PARSED_CLICK_LINES_SQL = "SELECT user_id, ad_id, province, city, ts FROM ad_clicks"
