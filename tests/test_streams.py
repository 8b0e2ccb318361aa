"""Continuous jobs over feeds that arrive in several micro-batches, with restarts in between.

All log lines, clicks and behaviour lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from tidemark.plans import behavior
from tidemark.sources.lines import read_lines
from tidemark.sources.tables import SCHEMAS, stream_table, table_path
from tidemark.streaming import jobs


def _time(second: int) -> dt.datetime:
    return dt.datetime(2025, 6, 2, 10) + dt.timedelta(seconds=second)


@pytest.fixture(scope="module")
def log() -> list[tuple[int, str]]:
    """An hour of hits; some are minutes late, some too late for every window, some lines are broken."""
    rng, lines = random.Random(2), []
    for n in range(600):
        late = rng.choices((0, 1, 70, 400, 680, 1500), (80, 8, 4, 4, 2, 2))[0]
        at = _time(n * 6 - late).strftime("%d/%m/%Y:%H:%M:%S")
        lines.append((n, f"10.0.0.{n % 9} - - {at} +0000 GET /{rng.choice('aaabbcdefgh')}"))
    return lines + [(600, "broken"), (601, "")]


def test_revise_rankings_keeps_unchanged_leaders(spark):
    cols = ["window_start", "window_end", "url", "cnt"]
    s, e = _time(0), _time(600)
    previous = spark.createDataFrame([(s, e, "/x", 5), (s, e, "/y", 4), (s, e, "/z", 4)], cols)
    changed = spark.createDataFrame([(s, e, "/w", 4), (s, e, "/z", 6)], cols)
    got = [tuple(r) for r in jobs.revise_rankings(changed, previous, 3).orderBy("rank").collect()]
    assert got == [(s, e, 1, "/z", 6), (s, e, 2, "/x", 5), (s, e, 3, "/w", 4)]


def test_item_reports_from_text_lines(spark, scratch_dir):
    rng, rows = random.Random(6), []
    for n in range(900):
        at = _time(n * 20 - rng.choice((0, 0, 0, 600, 1780)))
        rows.append((n, rng.randrange(12), None, rng.choice(("pv", "pv", "PV", "buy", None)), at))
    feed = spark.createDataFrame(rows, SCHEMAS["user_behavior"])
    lines = [r.value for r in behavior.behavior_lines(feed).collect()]
    bad = ["", "1,2,3", "x,2,3,pv,1748858400", "1,2,3,pv,soon", "1,2,many,pv,1748858400", "1,99999999999999999999,3,pv,1748858400"]
    lines = [*lines[:300], *bad[:3], *lines[300:305], *lines[305:], *bad[3:], "-1,-1,,end,4102444800"]
    for start, end in ((0, 302), (302, 310), (310, len(lines))):
        spark.createDataFrame([(x,) for x in lines[start:end]], "value string").write.mode("append").text(f"{scratch_dir}/lines")
        stream = read_lines(spark, f"{scratch_dir}/lines", streaming=True)
        jobs.await_all(jobs.hot_items_report(stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt"))
    feed.write.parquet(table_path(scratch_dir, "user_behavior"))
    expected = behavior.hot_items_report(spark, scratch_dir).collect()
    assert sorted(jobs.read_item_reports(spark, f"{scratch_dir}/out").collect()) == sorted(expected)
    quarantine = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    reasons = {r.line: r.reason for r in quarantine.collect()}
    assert quarantine.count() == len(bad)
    assert reasons == dict(zip(bad, ("too_few_fields", "too_few_fields", "bad_user", "bad_time", "bad_category", "bad_item")))


def test_streamed_item_views_are_stored_once_and_not_per_window(spark, scratch_dir):
    views = [(n, n % 40, None, "pv", _time(n * 20 - n % 3 * 590)) for n in range(600)]  # made up
    end = [(-1, -1, None, "pv", _time(10_000_000))]
    for part in (views[:250], views[250:], end):
        spark.createDataFrame(part, SCHEMAS["user_behavior"]).write.mode("append").parquet(table_path(f"{scratch_dir}/in", "user_behavior"))
        jobs.await_all(jobs.hot_items(stream_table(spark, f"{scratch_dir}/in", "user_behavior"), f"{scratch_dir}/out", f"{scratch_dir}/ckpt"))
    spark.createDataFrame(views, SCHEMAS["user_behavior"]).write.parquet(table_path(scratch_dir, "user_behavior"))
    assert sorted(jobs.read_batches(spark, f"{scratch_dir}/out").collect()) == sorted(behavior.hot_items(spark, scratch_dir).collect())
    assert spark.read.parquet(f"{scratch_dir}/ckpt/hot_items/item_counts/changes").count() <= len(views) + 1


# Clicks made up for the test: one (user, ad, day) goes over a cap of 3 with
# ties, a repeated row, a null city and a late arrival after a restart.
CAP_FIRST = [
    (1, 7, "P", "c", "2025-06-02T10:00:05"),
    (1, 7, "P", None, "2025-06-02T10:00:05"),
    (1, 7, "P", "c", "2025-06-02T10:00:05"),
    (2, 7, "Q", "x", "2025-06-02T10:01:00"),
    (1, 8, "P", "c", "2025-06-02T10:02:00"),
]
CAP_SECOND = [
    # Late but within the disorder bound: sorts first on its province.
    (1, 7, "O", "z", "2025-06-02T10:00:05"),
    (1, 7, "P", "d", "2025-06-02T10:00:06"),
    (1, 7, "P", "c", "2025-06-02T10:03:00"),
    # The next UTC day counts afresh.
    (1, 7, "P", "a", "2025-06-03T00:00:01"),
]
# Far-future markers move the watermark past every click above.
CAP_MARKERS = [
    (-1, -1, "marker", None, "2100-01-01T00:00:00"),
    (-1, -1, "marker", None, "2100-01-03T00:00:00"),
]


def _clicks(spark, rows):
    typed = [(u, a, p, c, dt.datetime.fromisoformat(t)) for u, a, p, c, t in rows]
    return spark.createDataFrame(typed, SCHEMAS["ad_clicks"])


def _many_orders(spark, folder):
    """Orders paid in time, late, twice at once or not at all; transactions with and without receipts."""
    events = [(i, "create", None, _time(i % 50)) for i in range(1000)]
    events += [(i, "pay", f"t{i}-{k}", _time(i % 50 + (60 if i % 3 else 1000))) for i in range(0, 1000, 2) for k in (1, 0)]
    receipts = [(f"t{i}-0", "card", _time(i % 50 + (70 if i % 5 else 900))) for i in range(0, 1200, 4)]
    marker = _time(50_000)
    for name, rows, last in (("order_events", events, (-1, "pay", "end", marker)), ("pay_receipts", sorted(receipts, key=lambda r: r[2]), ("end", "card", marker))):
        spark.createDataFrame([*rows, last], SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return spark.createDataFrame(events, SCHEMAS["order_events"]), spark.createDataFrame(receipts, SCHEMAS["pay_receipts"])


def _written(spark, out, columns):
    return sorted((tuple(r) for name in os.listdir(out) for r in spark.read.parquet(f"{out}/{name}").select(*columns).collect()), key=repr)


def _drain_logins(spark, folder, job):
    """Made-up logins of many users in three parts, up to 3 s out of order, with a restart after each part.

    Some come twice, some lines are broken, and one user fails without a pause. Returns the rows
    written and the number of state groups held after each part.
    """
    rng, lines, held = random.Random(5), [], []
    for n in range(6000):
        second = 1748858400 + n // 400 - rng.randrange(4)
        kind = rng.choice(["fail", "fail", "fail", "success", "FAIL", ""])
        user = 7 if n % 5 == 0 else rng.randrange(900)
        lines.append((n, "broken,line" if n % 97 == 0 else f"{user},10.0.0.1,{'fail' if user == 7 and n % 400 else kind},{second}"))
    parts = [lines[:2000], lines[2000:4000] + lines[3990:4000], lines[4000:], [(9000, "-1,10.0.0.1,marker,1748900000")]]
    for part in parts:
        spark.createDataFrame(part, SCHEMAS["login_lines"]).write.mode("append").parquet(table_path(folder, "login_lines"))
        query = job(stream_table(spark, folder, "login_lines"), f"{folder}/out", f"{folder}/checkpoint")
        jobs.await_all(query)
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    return sorted(map(tuple, spark.read.parquet(f"{folder}/out").collect())), held
