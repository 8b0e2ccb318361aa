"""Rules of the operators on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidemark.operators.caps import cap_warnings, daily_cap
from tidemark.operators.lateness import classify_lateness
from tidemark.operators.windows import native_sliding_count, sliding_count
from tidemark.plans import access, ads, behavior, orders

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)

EVENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def _events(spark, spec, user=1):
    """``spec``: list of (second, 'F' or 'S')."""
    rows = [
        (user, i, "fail" if kind == "F" else "success", T0 + dt.timedelta(seconds=sec))
        for i, (sec, kind) in enumerate(spec)
    ]
    return spark.createDataFrame(rows, EVENTS)


CLICKS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def test_daily_cap_passes_first_rows_and_warns_once(spark):
    rows = [(1, 9, "P", None if i % 7 == 0 else "c", T0 + dt.timedelta(seconds=i // 3)) for i in range(105)]
    rows += [(1, 8, "P", "c", T0)]  # another ad of the same user is not capped
    rows += [(1, 9, "P", "c", T0 + dt.timedelta(days=1))]  # the next day starts afresh
    df = spark.createDataFrame(rows, CLICKS)
    passed = ads.cap_clicks(df, cap=100)
    by_key = {(r.ad_id, r.d): r.n for r in passed.groupBy("ad_id", F.to_date("ts").alias("d")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert by_key == {(9, T0.date()): 100, (8, T0.date()): 1, (9, (T0 + dt.timedelta(days=1)).date()): 1}
    warnings = ads.blacklist_warnings(df, cap=100).collect()
    assert len(warnings) == 1
    ordered = sorted(rows[:105], key=lambda r: (r[4], r[2], r[3] is not None, r[3] or ""))
    assert warnings[0].ts == ordered[100][4]
    assert warnings[0].msg == "click over 100times today"


def test_cap_plan_limits_rows_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, 9, "P", "c", T0)], CLICKS)
    plan = daily_cap(df, ["user_id", "ad_id"], "ts", ads.click_order(), 100)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Exchange"):]
    warn = cap_warnings(df, ["user_id", "ad_id"], "ts", ads.click_order(), 100, "d")
    assert "WindowGroupLimit" in below
    assert warn.count() == 0


def test_sliding_count_equals_native_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), T0 + dt.timedelta(seconds=rng.randrange(0, 7200)))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    for size, slide in [("10 minutes", "5 minutes"), ("1 hour", "5 seconds"), ("1 hour", "5 minutes")]:
        mine = sliding_count(df, "ts", size, slide, ["k"])
        native = native_sliding_count(df, "ts", size, slide, ["k"])
        a = sorted(mine.collect(), key=lambda r: (r.window_end, str(r.k)))
        b = sorted(native.collect(), key=lambda r: (r.window_end, str(r.k)))
        assert a == b, (size, slide)


def test_sliding_counts_sum_to_rows_times_overlap(spark):
    rows = [(T0 + dt.timedelta(seconds=s),) for s in range(0, 3600, 7)]
    df = spark.createDataFrame(rows, "ts timestamp")
    total = sliding_count(df, "ts", "1 hour", "5 seconds").agg(F.sum("cnt")).first()[0]
    assert total == len(rows) * 720


def test_lateness_classes(spark):
    # Window 10 min / 5 s, disorder 1 s, lateness 1 min. Arrival order is line_no.
    base = dt.datetime(2025, 6, 2, 0, 30, 0)
    rows = [
        (0, base),
        (1, base + dt.timedelta(minutes=20)),
        # The watermark is now 00:49:59 (00:50:00 less the 1 s disorder).
        (2, base + dt.timedelta(minutes=19, seconds=55)),  # first window ends 00:50:00: on time
        (3, base + dt.timedelta(minutes=19, seconds=50)),  # first window closed, all still open to lateness
        (4, base + dt.timedelta(minutes=10, seconds=30)),  # 19 windows end after 00:48:59
        (5, base + dt.timedelta(minutes=5)),  # every window closed over a minute ago
    ]
    df = spark.createDataFrame(rows, "line_no long, ts timestamp")
    out = {r.line_no: (r.lateness, r.windows_counted) for r in classify_lateness(
        df, "ts", "line_no", "10 minutes", "5 seconds", "1 second", "1 minute").collect()}
    assert out[0] == ("on_time", 120)
    assert out[1] == ("on_time", 120)
    assert out[2] == ("on_time", 120)
    assert out[3] == ("late", 120)
    assert out[4] == ("late", 19)
    assert out[5] == ("too_late", 0)


def test_access_log_quarantine_reasons(spark):
    # Made-up log lines, good and broken, for the test.
    lines = [
        (1, "10.0.4.17 - - 03/06/2025:14:05:09 +0000 GET /blog/amber-kelp-10"),
        (2, "10.0.4.17 - - 03/06/2025:14:05:09 +0000 GET /a HTTP/1.1"),
        (3, ""),
        (4, "10.0.4.17 - -"),
        (5, "10.0.4.17 - - 32/06/2025:14:05:09 +0000 GET /x"),
        (6, "10.0.4.17 - - 03/13/2025:14:05:09 +0000 GET /x"),
        (7, "10.0.4.17 -  - 03/06/2025:14:05:09 +0000 GET /x"),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    good = {r.line_no: r for r in access.parse_hits(df).collect()}
    bad = {r.line_no: r.reason for r in access.reject_hits(df).collect()}
    assert set(good) == {1, 2}
    assert good[1].ts == dt.datetime(2025, 6, 3, 14, 5, 9) and good[2].url == "/a"
    assert bad == {3: "too_few_tokens", 4: "too_few_tokens", 5: "bad_time", 6: "bad_time", 7: "bad_time"}


BEHAVIOR_LINES = {
    # made up for the test
    "1,2,3,pv,10": (1, 2, 3, "pv", 10, None),
    "-1,2,,,-10,more,": (-1, 2, None, None, -10, None),
    "1,2,3, PV ,9223372036854": (1, 2, 3, " PV ", 9223372036854, None),
    None: (None, None, None, None, None, "too_few_fields"),
    "": (None, None, None, None, None, "too_few_fields"),
    "x,2,3,pv": (None, 2, 3, "pv", None, "too_few_fields"),
    " 1,x,3,pv,10": (None, None, 3, "pv", 10, "bad_user"),
    "9223372036854775808,2,3,pv,10": (None, 2, 3, "pv", 10, "bad_user"),
    "1,+2,x,pv,10": (1, None, None, "pv", 10, "bad_item"),
    "1,2,2147483648,pv,10": (1, 2, None, "pv", 10, "bad_category"),
    "1,2,3,pv,": (1, 2, 3, "pv", None, "bad_time"),
    "1,2,3,pv,9223372036855": (1, 2, 3, "pv", None, "bad_time"),
}


def test_behavior_lines_with_their_reasons(spark):
    lines = spark.createDataFrame([(line,) for line in [*BEHAVIOR_LINES, "1,2,3,pv,10"]], "value string")
    read = behavior.read_behavior(lines).withColumn("ts", F.unix_seconds("ts"))
    assert read.columns == ["line", "user_id", "item_id", "category_id", "behavior", "ts", "reason"]
    expected = [(line, *row) for line, row in BEHAVIOR_LINES.items()] + [("1,2,3,pv,10", 1, 2, 3, "pv", 10, None)]
    assert [tuple(r) for r in read.collect()] == expected
    assert behavior.parse_behavior(lines).count() == 4 and behavior.reject_behavior(lines).count() == 9


@pytest.mark.parametrize("job", [behavior.parse_behavior, behavior.reject_behavior])
def test_a_behavior_line_is_split_once_by_compiled_code(spark, sf0001, job):
    lines = behavior.publish_behavior_lines(spark, sf0001)
    plan = job(lines)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("split(") == 1 and "lambda" not in plan


ORDER_EVENTS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)


def test_order_labels_at_the_bounds(spark):
    m = dt.timedelta(minutes=1)
    rows = [
        (1, "create", None, T0), (1, "pay", "txb", T0 + 15 * m), (1, "pay", "txa", T0 + 15 * m),
        (2, "create", None, T0), (2, "pay", "txc", T0 + 15 * m + dt.timedelta(seconds=1)),
        (3, "pay", "txd", T0),  # no create: no row
        (4, "create", None, T0 + m), (4, "create", None, T0), (4, "pay", "txe", T0 - m),
        (4, "modify", None, T0 + m),
    ]
    out = {r.order_id: r for r in orders.label_orders(spark.createDataFrame(rows, ORDER_EVENTS)).collect()}
    assert set(out) == {1, 2, 4}
    assert (out[1].status, out[1].tx_id) == ("paid", "txa")
    assert out[2].status == "timeout" and out[2].pay_ts is None
    assert out[4].create_ts == T0 and out[4].status == "timeout"


def test_reconciliation_tolerance(spark):
    s = dt.timedelta(seconds=1)
    pays = [(1, "pay", "t1", T0), (2, "pay", "t2", T0), (3, "pay", "t3", T0), (3, "pay", "t3", T0)]
    receipts = [("t1", "card", T0 + 300 * s), ("t2", "card", T0 + 301 * s), ("t4", "wallet", T0)]
    p = orders.first_payments(spark.createDataFrame(pays, ORDER_EVENTS))
    r = orders.first_receipts(spark.createDataFrame(receipts, "tx_id string, pay_channel string, ts timestamp"))
    got = sorted((x.tx_id, x.status) for x in orders.reconcile(p, r).collect())
    assert got == [("t1", "matched"), ("t2", "pay_only"), ("t2", "receipt_only"),
                   ("t3", "pay_only"), ("t4", "receipt_only")]


@pytest.mark.parametrize("value", ["1,2,P,,1748822494", "1,2,P ,c,1748822494,extra"])
def test_click_lines_round_trip(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    row = ads.parse_clicks(df).first()
    fields = value.split(",")
    assert row.province == fields[2]
    assert row.city == (fields[3] or None)
