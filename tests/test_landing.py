"""Every table that a landing job promises is written and holds what it should."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import  behavior, landing, orders
SPLIT = {
    landing.order_timeouts: (orders.order_timeouts, {"paid_orders": orders.PAID, "timed_out_orders": orders.TIMEOUT}),
    landing.payment_reconciliation: (
        orders.payment_reconciliation, {"matched": orders.MATCHED, "unmatched_payments": orders.PAY_ONLY, "unmatched_receipts": orders.RECEIPT_ONLY},
    ),
}


def _same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("job", SPLIT, ids=lambda j: j.__name__)
def test_a_table_per_status(spark, sf0001, scratch_dir, job):
    plain, tables = SPLIT[job]
    assert _same(job(spark, sf0001, scratch_dir), plain(spark, sf0001))
    for table, status in tables.items():
        assert [r.status for r in spark.read.parquet(f"{scratch_dir}/{table}").select("status").distinct().collect()] == [status]


def test_bitmap_visitors_are_kept_by_hour(spark, sf0001, scratch_dir):
    for _ in range(2):  # a second run replaces the counts
        found = landing.unique_visitors_bitmap(spark, sf0001, scratch_dir)
    assert _same(found, behavior.unique_visitors_bitmap(spark, sf0001))
