"""Jobs over the order life cycle (``order_events``) and payment receipts (``pay_receipts``).

Order timeouts
--------------
An order is an ``order_id`` with a ``create`` row; ``create_ts`` is its
earliest create. It is ``paid`` when a ``pay`` row of the same order lies in
``[create_ts, create_ts + 15 min]`` (the earliest such payment, smallest
``tx_id`` on equal times, gives ``pay_ts`` and ``tx_id``), else ``timeout``.

Plan: creates are reduced to one row per order before anything else. Payments
join that table on ``order_id`` and are filtered to the interval, then the
earliest one per order is a ``min(struct(ts, tx_id))`` aggregate, which Spark
combines map-side. A payment-heavy order therefore never gathers its rows in
one task before the reduction; adaptive execution splits a skewed join
partition if one appears.

Payment reconciliation
----------------------
Payments and receipts are each reduced to one row per ``tx_id`` (earliest
time, with the order or channel of a row at that time, smallest on ties) and
joined with a full outer join on ``tx_id``: matched within five minutes gives
one ``matched`` row, otherwise each side present gives its own ``pay_only``
or ``receipt_only`` row. Both inputs of the join hold one row per key, so
neither side can be skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.windows import duration_us, tumbling_agg
from tidemark.session import use_utc
from tidemark.sources.tables import read_table

CREATE, PAY = "create", "pay"
PAID, TIMEOUT = "paid", "timeout"
PAY_WITHIN = "15 minutes"
MATCH_WITHIN = "5 minutes"
MATCHED, PAY_ONLY, RECEIPT_ONLY = "matched", "pay_only", "receipt_only"

TIMEOUT_COLUMNS = ["order_id", "create_ts", "status", "pay_ts", "tx_id"]
RECONCILE_COLUMNS = ["tx_id", "status", "order_id", "pay_ts", "receipt_ts", "pay_channel"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "order_events")


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "pay_receipts")


def label_orders(events: DataFrame, within: str = PAY_WITHIN) -> DataFrame:
    """One row per created order: ``order_id, create_ts, status, pay_ts, tx_id``."""
    within_us = duration_us(within)
    creates = (
        events.where(F.col("event_type") == F.lit(CREATE))
        .groupBy("order_id")
        .agg(F.min("ts").alias("create_ts"))
    )
    pays = events.where(F.col("event_type") == F.lit(PAY)).select(
        "order_id", F.col("ts").alias("pay_ts"), "tx_id"
    )
    in_time = pays.join(creates, "order_id").where(
        (F.col("pay_ts") >= F.col("create_ts"))
        & (F.unix_micros("pay_ts") <= F.unix_micros("create_ts") + F.lit(within_us))
    )
    first_pay = in_time.groupBy("order_id").agg(
        F.min(F.struct(F.col("pay_ts").alias("pay_ts"), F.col("tx_id").alias("tx_id"))).alias("_p")
    )
    labelled = creates.join(first_pay, "order_id", "left")
    return labelled.select(
        "order_id",
        "create_ts",
        F.when(F.col("_p").isNotNull(), F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("status"),
        F.col("_p.pay_ts").alias("pay_ts"),
        F.col("_p.tx_id").alias("tx_id"),
    )


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each created order labelled paid or timeout."""
    return label_orders(_orders(spark, data_dir))


_TIMEOUT_CTE = """
c AS (SELECT order_id, min(ts) AS create_ts FROM order_events WHERE event_type = 'create' GROUP BY 1),
p AS (SELECT c.order_id, min({'t': o.ts, 'x': o.tx_id}) AS first_pay
      FROM c JOIN order_events o ON o.order_id = c.order_id AND o.event_type = 'pay'
       AND o.ts >= c.create_ts AND o.ts <= c.create_ts + INTERVAL 15 MINUTE
      GROUP BY 1),
l AS (SELECT c.order_id, c.create_ts,
             CASE WHEN p.first_pay IS NULL THEN 'timeout' ELSE 'paid' END AS status,
             p.first_pay.t AS pay_ts, p.first_pay.x AS tx_id
      FROM c LEFT JOIN p USING (order_id))
"""

ORDER_LABELS_SQL = "WITH " + _TIMEOUT_CTE + "SELECT order_id, create_ts, status, pay_ts, tx_id FROM l"


def hourly_pay_delay(labels: DataFrame) -> DataFrame:
    """Per creation hour: orders, paid, timeouts and mean minutes from create to pay."""
    minutes = (F.unix_micros("pay_ts") - F.unix_micros("create_ts")).cast("double") / F.lit(60e6)
    aggs = [
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == PAID, 1)).alias("paid"),
        F.count(F.when(F.col("status") == TIMEOUT, 1)).alias("timeouts"),
        F.avg(F.when(F.col("status") == PAID, minutes)).alias("avg_pay_minutes"),
    ]
    out = tumbling_agg(labels, "create_ts", "1 hour", None, aggs)
    return out.select("window_end", "orders", "paid", "timeouts", "avg_pay_minutes")


def order_pay_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, paid orders, timeouts and mean minutes to pay per hour of creation."""
    return hourly_pay_delay(order_timeouts(spark, data_dir))


HOURLY_PAY_DELAY_SQL = (
    "WITH "
    + _TIMEOUT_CTE
    + """
SELECT to_timestamp((epoch_us(create_ts) // 3600000000 + 1) * 3600) AS window_end,
       count(*) AS orders, count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'timeout') AS timeouts,
       avg((epoch_us(pay_ts) - epoch_us(create_ts)) / 60e6) FILTER (WHERE status = 'paid') AS avg_pay_minutes
FROM l GROUP BY 1
"""
)


def first_payments(events: DataFrame) -> DataFrame:
    """Per tx_id: earliest pay time and the order of a row at that time (smallest on ties)."""
    pays = events.where((F.col("event_type") == F.lit(PAY)) & F.col("tx_id").isNotNull())
    first = pays.groupBy("tx_id").agg(
        F.min(F.struct(F.col("ts").alias("t"), F.col("order_id").alias("o"))).alias("_p")
    )
    return first.select("tx_id", F.col("_p.o").alias("order_id"), F.col("_p.t").alias("pay_ts"))


def first_receipts(receipts: DataFrame) -> DataFrame:
    """Per tx_id: earliest receipt time and the channel of a row at that time (smallest on ties)."""
    first = receipts.groupBy("tx_id").agg(
        F.min(F.struct(F.col("ts").alias("t"), F.col("pay_channel").alias("c"))).alias("_r")
    )
    return first.select("tx_id", F.col("_r.t").alias("receipt_ts"), F.col("_r.c").alias("pay_channel"))


def reconcile(payments: DataFrame, receipts: DataFrame, within: str = MATCH_WITHIN) -> DataFrame:
    """Matched, pay-only and receipt-only rows from one-row-per-tx_id sides."""
    within_us = duration_us(within)
    both = payments.join(receipts, "tx_id", "full_outer")
    has_pay, has_receipt = F.col("pay_ts").isNotNull(), F.col("receipt_ts").isNotNull()
    close = has_pay & has_receipt & (
        F.abs(F.unix_micros("pay_ts") - F.unix_micros("receipt_ts")) <= F.lit(within_us)
    )
    null_l, null_ts, null_s = F.lit(None).cast("long"), F.lit(None).cast("timestamp"), F.lit(None).cast("string")
    matched = F.struct(F.lit(MATCHED).alias("status"), F.col("order_id"), F.col("pay_ts"),
                       F.col("receipt_ts"), F.col("pay_channel"))
    pay_only = F.struct(F.lit(PAY_ONLY).alias("status"), F.col("order_id"), F.col("pay_ts"),
                        null_ts.alias("receipt_ts"), null_s.alias("pay_channel"))
    receipt_only = F.struct(F.lit(RECEIPT_ONLY).alias("status"), null_l.alias("order_id"),
                            null_ts.alias("pay_ts"), F.col("receipt_ts"), F.col("pay_channel"))
    rows = (
        F.when(close, F.array(matched))
        .when(has_pay & has_receipt, F.array(pay_only, receipt_only))
        .when(has_pay, F.array(pay_only))
        .otherwise(F.array(receipt_only))
    )
    out = both.select("tx_id", F.explode(rows).alias("_r"))
    return out.select("tx_id", *[F.col(f"_r.{c}").alias(c) for c in RECONCILE_COLUMNS[1:]])


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments matched to receipts within 5 minutes; unmatched sides reported."""
    pays = first_payments(_orders(spark, data_dir))
    receipts = first_receipts(_receipts(spark, data_dir))
    return reconcile(pays, receipts)


RECONCILIATION_SQL = """
WITH p AS (SELECT tx_id, min({'t': ts, 'o': order_id}) AS f FROM order_events
           WHERE event_type = 'pay' AND tx_id IS NOT NULL GROUP BY 1),
r AS (SELECT tx_id, min({'t': ts, 'c': pay_channel}) AS f FROM pay_receipts GROUP BY 1),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.f.o AS order_id, p.f.t AS pay_ts,
             r.f.t AS receipt_ts, r.f.c AS pay_channel
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, 'matched' AS status, order_id, pay_ts, receipt_ts, pay_channel FROM j
WHERE pay_ts IS NOT NULL AND receipt_ts IS NOT NULL
  AND abs(epoch_us(receipt_ts) - epoch_us(pay_ts)) <= 300000000
UNION ALL
SELECT tx_id, 'pay_only', order_id, pay_ts, NULL, NULL FROM j
WHERE pay_ts IS NOT NULL AND (receipt_ts IS NULL OR abs(epoch_us(receipt_ts) - epoch_us(pay_ts)) > 300000000)
UNION ALL
SELECT tx_id, 'receipt_only', NULL, NULL, receipt_ts, pay_channel FROM j
WHERE receipt_ts IS NOT NULL AND (pay_ts IS NULL OR abs(epoch_us(receipt_ts) - epoch_us(pay_ts)) > 300000000)
"""
