"""Attribution, related items, retention and page transitions on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

from tidemark.plans import access

NOON = dt.datetime(2025, 6, 2, 12)


def test_next_pages_follow_a_plain_walk(spark):
    rng = random.Random(4)
    hits = [(n, f"10.0.0.{min(3, int(rng.expovariate(1)))}", f"/{rng.choice('abc')}", NOON + dt.timedelta(seconds=rng.randrange(0, 90_000, 100))) for n in range(900)]
    hits += [(901, "x", "/a", NOON), (902, "x", "/b", NOON), (903, "x", "/c", NOON + dt.timedelta(minutes=30)), (904, "x", "/d", NOON + dt.timedelta(minutes=60, seconds=-1))]
    expected, last = [], {}
    for _, ip, url, ts in sorted(hits, key=lambda h: (h[3], h[0])):
        if ip in last and ts - last[ip][1] < dt.timedelta(minutes=30):
            expected.append((last[ip][0], url))
        last[ip] = (url, ts)
    found = access.next_pages(spark.createDataFrame(hits, "line_no long, ip string, url string, ts timestamp"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
