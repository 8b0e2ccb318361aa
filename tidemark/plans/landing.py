"""Jobs that write their results and side outputs as Parquet tables and return the main result.

Each takes ``(spark, data_dir, out)``. Without ``out`` the tables go to a new folder below
the shared checkpoint folder. The result is read back from what was written, so it is
computed once, however often it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lateness import TOO_LATE
from tidemark.plans import access, ads, behavior, logins, market, orders
from tidemark.session import use_utc, work_dir
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import read_table


def _landed(spark: SparkSession, name: str, out: str | None, main: DataFrame, **side: DataFrame) -> DataFrame:
    """Write ``main`` to the table ``name`` and the others to tables of their own; read ``main`` back."""
    out = out or work_dir(spark, name)
    for table, rows in {name: main, **side}.items():
        write_table(rows, f"{out}/{table}")
    return spark.read.schema(main.schema).parquet(f"{out}/{name}")


def _by_status(spark: SparkSession, name: str, out: str | None, rows: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Write the rows of each status to a table of its own; read all of them back."""
    out = out or work_dir(spark, name)
    kept = rows.persist()
    try:
        for status, table in tables.items():
            write_table(kept.where(F.col("status") == status), f"{out}/{table}")
    finally:
        kept.unpersist()
    return spark.read.schema(rows.schema).parquet(*[f"{out}/{table}" for table in tables.values()])


def hot_items(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Top 5 items by page views per sliding hour, in ``hot_items``."""
    return _landed(spark, "hot_items", out, behavior.hot_items(spark, data_dir))


def hot_pages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Top 3 URLs per page window in ``hot_pages``, hits that came too late for any in ``too_late``."""
    use_utc(spark)
    judged = access.judged_hits(spark, data_dir).persist()
    try:
        late = judged.where(F.col("lateness") == TOO_LATE).select(*access.HIT_COLUMNS)
        return _landed(spark, "hot_pages", out, access.top_pages(judged), too_late=late)
    finally:
        judged.unpersist()


def unique_visitors_bitmap(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Visitors per hour by bitmap, upserted in the keyed table ``unique_visitors_bitmap``."""
    path = f"{out or work_dir(spark, 'unique_visitors_bitmap')}/unique_visitors_bitmap"
    behavior.write_bitmap_visitors(spark, data_dir, path)
    return behavior.hourly_visitor_table(spark, path)


def parse_behavior_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The feed's text lines as typed rows, lines that can't be read in ``quarantine``."""
    use_utc(spark)
    lines = behavior.behavior_lines(read_table(spark, data_dir, "user_behavior"))
    return _landed(spark, "parsed_behavior", out, behavior.parse_behavior(lines), quarantine=behavior.reject_behavior(lines))


def parse_access_log(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed hits in ``hits``, lines that can't be read in ``quarantine``."""
    return _landed(spark, "hits", out, access.parse_access_log(spark, data_dir), quarantine=access.rejected_log_lines(spark, data_dir))


def parse_login_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed login events in ``logins``, lines that can't be read in ``quarantine``."""
    return _landed(spark, "logins", out, logins.parse_login_lines(spark, data_dir), quarantine=logins.rejected_login_lines(spark, data_dir))


def parse_ad_click_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The click log's text lines as typed clicks, lines that can't be read in ``quarantine``."""
    use_utc(spark)
    lines = ads.click_lines(read_table(spark, data_dir, "ad_clicks"))
    return _landed(spark, "clicks", out, ads.parse_clicks(lines), quarantine=ads.reject_clicks(lines))


def login_fail_alerts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Alerts for bursts of failed logins, in ``login_fail_alerts``."""
    return _landed(spark, "login_fail_alerts", out, logins.login_fail_alerts(spark, data_dir))


def ad_click_daily_cap(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clicks within the daily cap in ``passed_clicks``, a warning per capped user, ad and day in ``warnings``."""
    return _landed(spark, "passed_clicks", out, ads.ad_click_daily_cap(spark, data_dir), warnings=ads.ad_click_blacklist(spark, data_dir))


def ad_clicks_by_province(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clicks within the daily cap per province and sliding hour, the cap's warnings in ``warnings``."""
    return _landed(spark, "province_counts", out, ads.ad_clicks_by_province(spark, data_dir), warnings=ads.ad_click_blacklist(spark, data_dir))


def marketing_by_channel(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """App events per channel, behavior and sliding hour, in ``marketing_by_channel``."""
    return _landed(spark, "marketing_by_channel", out, market.marketing_by_channel(spark, data_dir))


def order_timeouts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Orders paid in time in ``paid_orders``, the others in ``timed_out_orders``."""
    tables = {orders.PAID: "paid_orders", orders.TIMEOUT: "timed_out_orders"}
    return _by_status(spark, "order_timeouts", out, orders.order_timeouts(spark, data_dir), tables)


def payment_reconciliation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Payments with their receipts in ``matched``, what is left in ``unmatched_payments`` and ``unmatched_receipts``."""
    tables = {orders.MATCHED: "matched", orders.PAY_ONLY: "unmatched_payments", orders.RECEIPT_ONLY: "unmatched_receipts"}
    return _by_status(spark, "payment_reconciliation", out, orders.payment_reconciliation(spark, data_dir), tables)
