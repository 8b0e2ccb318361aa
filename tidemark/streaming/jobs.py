"""Continuous versions of the jobs, on Structured Streaming.

Every job takes its feed as a streaming DataFrame (new files of a table, see
``stream_table``, or lines from text files, a socket or Kafka, parsed), keeps
its progress and state in a checkpoint folder, and writes to a result folder. Results are exactly once
across restarts:

* append-only outputs use Spark's Parquet file sink, whose commit log makes
  each micro-batch visible once;
* outputs computed per micro-batch with ``foreachBatch`` (rankings, keyed
  upserts) overwrite the ``batch_id=<n>`` partition of their table, so a
  micro-batch replayed after a failure replaces its own earlier attempt.

Windows are final once the watermark, the largest event time seen minus the
allowed disorder, passes their end; append-mode aggregations then emit them
once and drop their state. The default trigger drains what has landed and
stops, which is how a scheduled run or a test uses these jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.hashing import id_bit
from tidemark.operators.lateness import window_suffix, with_watermark_at_arrival
from tidemark.operators.ranking import ranking_report, top_n_by_count
from tidemark.operators.windows import duration_us, range_windows
from tidemark.plans import access
from tidemark.plans.behavior import PAGE_VIEW, page_view_rows, read_behavior
from tidemark.plans.market import TOTAL, counted_events
from tidemark.session import use_utc
from tidemark.sources.keyed import KeyedTable, read_or_empty

BATCH_COL = "batch_id"
DRAIN = {"availableNow": True}
"""Take what has arrived and stop; ``{"processingTime": "10 seconds"}`` keeps a job running."""
FEED_DISORDER = "31 minutes"
MARKET_DISORDER = "6 minutes"

LANDED_BEHAVIOR_SQL = """
SELECT user_id, item_id, category_id, behavior, ts, CAST(ts AS DATE) AS event_date FROM user_behavior
"""


# --------------------------------------------------------------------------
# Sinks
# --------------------------------------------------------------------------

def append_to_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    trigger: dict = DRAIN,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table, exactly once per micro-batch."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the ``batch_id`` partition of ``path``, replacing a retry."""
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def for_each_batch(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict = DRAIN,
) -> StreamingQuery:
    """Run a batch plan on every micro-batch and land its result idempotently."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), path, batch_id)

    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(run)
    )
    return writer.trigger(**trigger).start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by ``for_each_batch``, without the batch column.

    With ``schema`` (the table's columns, without ``batch_id``) a table that
    got no rows yet reads as empty instead of failing.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())]))
    return reader.parquet(path).drop(BATCH_COL)


def read_keyed(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Latest row per key of a table revised by micro-batches (largest batch id wins)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------
# Landing the feeds
# --------------------------------------------------------------------------

def ingest_behavior(feed: DataFrame, out: str, checkpoint: str,
                    trigger: dict = DRAIN) -> StreamingQuery:
    """Land every delivery of the behaviour feed, unchanged, partitioned by UTC event date."""
    use_utc(feed.sparkSession)
    landed = feed.withColumn("event_date", F.to_date("ts"))
    return append_to_table(landed, out, checkpoint, ["event_date"], trigger)


def ingest_lines(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    reject: Callable[[DataFrame], DataFrame],
    parsed_columns: Sequence[str],
    out: str,
    quarantine: str,
    checkpoint: str,
    trigger: dict = DRAIN,
) -> list[StreamingQuery]:
    """Parse raw lines as they arrive: typed rows to ``out``, bad lines to ``quarantine``.

    Two queries over the same source, each with its own checkpoint; every
    line goes to exactly one of them because the parse and reject rules are
    complements of each other.
    """
    use_utc(lines.sparkSession)
    good = parse(lines).select(*parsed_columns)
    bad = reject(lines).select("line_no", "line", "reason")
    return [
        append_to_table(good, out, f"{checkpoint}/parsed", trigger=trigger),
        append_to_table(bad, quarantine, f"{checkpoint}/rejected", trigger=trigger),
    ]


# --------------------------------------------------------------------------
# Windowed counts of the behaviour feed
# --------------------------------------------------------------------------

def _page_views(feed: DataFrame, disorder: str) -> DataFrame:
    use_utc(feed.sparkSession)
    return page_view_rows(feed).withWatermark("ts", disorder)


def page_views(feed: DataFrame, out: str, checkpoint: str,
               disorder: str = FEED_DISORDER, trigger: dict = DRAIN) -> StreamingQuery:
    """Final page views per UTC hour, each hour appended once."""
    pv = _page_views(feed, disorder)
    counts = pv.groupBy(F.window("ts", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("pv"))
    return append_to_table(counts.select(F.col("w.end").alias("window_end"), "pv"), out, checkpoint,
                           trigger=trigger)


def unique_visitors(feed: DataFrame, out: str, checkpoint: str,
                    disorder: str = FEED_DISORDER, trigger: dict = DRAIN) -> StreamingQuery:
    """Final exact distinct viewers per UTC hour, each hour appended once.

    Two chained aggregations: one row per (hour, user), then a count per
    hour, so the distinct set is spread over the cluster by user.
    """
    pv = _page_views(feed, disorder)
    per_user = pv.groupBy(F.window("ts", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_hour = per_user.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
    return append_to_table(per_hour.select(F.col("w.end").alias("window_end"), "uv"), out, checkpoint,
                           trigger=trigger)


ITEM_PANE_US = duration_us("5 minutes")
ITEM_PANES = duration_us("1 hour") // ITEM_PANE_US
"""Panes of 5 minutes in a window of hot items."""


def count_final_windows(rows: DataFrame, batch_id: int, tables: str, disorder: str, write: Callable[[DataFrame], None]) -> None:
    """Count a micro-batch's page views per item, and ``write`` the counts of windows that are now final.

    Views are counted per item and 5 minutes in a keyed table below ``tables``, so each is
    stored once and not once per window. A window is final once a row came that is at least
    ``disorder`` newer than its end, as no row may be older than an earlier one by more.
    """
    session = rows.sparkSession
    counts = KeyedTable(f"{tables}/item_counts", "pane long, item_id long, cnt long", ["pane", "item_id"], additive=True)
    progress, state = f"{tables}/progress", "newest_us long, last_pane long"
    earlier = read_or_empty(session, f"{progress}/{BATCH_COL}={batch_id - 1}", state).first()
    before, last_pane = earlier or (None, None)
    pane = F.floor(F.unix_micros("ts") / ITEM_PANE_US)
    views = page_view_rows(rows)
    counts.write(views.groupBy(pane.alias("pane"), "item_id").agg(F.count(F.lit(1)).alias("cnt")), F.floor(F.col("pane") / ITEM_PANES), batch_id)
    times = rows.agg(F.max(F.unix_micros("ts")), F.max(F.when(F.col("behavior") == PAGE_VIEW, pane)), F.min(pane), F.count(F.lit(1))).first()
    newest, last_pane = (max((t for t in pair if t is not None), default=None) for pair in ((before, times[0]), (last_pane, times[1])))
    if newest is not None and last_pane is not None:
        final = (newest - duration_us(disorder)) // ITEM_PANE_US
        first = (before - duration_us(disorder)) // ITEM_PANE_US + 1 if before is not None else times[2]
        held = counts.read(session, range((first - ITEM_PANES) // ITEM_PANES, min(final, last_pane) // ITEM_PANES + 1), before=batch_id + 1)
        ranges = held.select("item_id", (F.col("pane") + 1).alias("_lo"), (F.col("pane") + ITEM_PANES).alias("_hi"), "cnt")
        windows = range_windows(ranges, ["item_id"], [], ITEM_PANE_US, ITEM_PANE_US * ITEM_PANES, ITEM_PANES, rows=times[3])
        write(windows.where(F.floor(F.unix_micros("window_end") / ITEM_PANE_US).between(first, final)))
    # Written last: the next micro-batch finds it only if this one is complete.
    session.createDataFrame([(newest, last_pane)], state).write.mode("overwrite").parquet(f"{progress}/{BATCH_COL}={batch_id}")


def hot_items(feed: DataFrame, out: str, checkpoint: str, n: int = 5,
              disorder: str = FEED_DISORDER, trigger: dict = DRAIN) -> StreamingQuery:
    """Final top ``n`` items per sliding hour (5 minute slide), each window once.

    The counts of windows that aren't final yet are kept in the checkpoint folder.
    """

    def rank(batch: DataFrame, batch_id: int) -> None:
        def write(closed: DataFrame) -> None:
            ranked = top_n_by_count(closed, "window_end", "item_id", n)
            write_batch(ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"),
                                      "item_id", "cnt"), out, batch_id)

        count_final_windows(batch, batch_id, f"{checkpoint}/hot_items", disorder, write)

    views = _page_views(feed, disorder)
    return views.writeStream.option("checkpointLocation", checkpoint).foreachBatch(rank).trigger(**trigger).start()


def hot_items_report(lines: DataFrame, out: str, checkpoint: str, n: int = 5, disorder: str = "30 minutes",
                     trigger: dict = DRAIN) -> StreamingQuery:
    """Final top ``n`` items per sliding hour as text blocks, from raw lines in ``value``.

    Each micro-batch is parsed once. Lines that can't be read go to ``out/quarantine`` with
    the reason; a window's text is appended to ``out/reports`` once it is final.
    """
    use_utc(lines.sparkSession)

    def report(batch: DataFrame, batch_id: int) -> None:
        def write(closed: DataFrame) -> None:
            write_batch(ranking_report(top_n_by_count(closed, "window_end", "item_id", n), "window_end", "item_id"), f"{out}/reports", batch_id)

        rows = read_behavior(batch).persist()
        try:
            write_batch(rows.where(F.col("reason").isNotNull()).select("line", "reason"), f"{out}/quarantine", batch_id)
            count_final_windows(rows.where(F.col("reason").isNull()), batch_id, out, disorder, write)
        finally:
            rows.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(report).trigger(**trigger).start()


def read_item_reports(spark: SparkSession, out: str) -> DataFrame:
    """The text blocks written by ``hot_items_report``."""
    return read_or_empty(spark, f"{out}/reports", "window_end timestamp, report string").select("window_end", "report")


def bitmap_visitors(feed: DataFrame, out: str, checkpoint: str,
                    disorder: str = FEED_DISORDER, trigger: dict = DRAIN) -> StreamingQuery:
    """Running count of distinct 2^30-bitmap positions per hour, upserted per micro-batch.

    Each (hour, bit) is kept once (deduplicated in the state store until
    the watermark passes the hour), and the per-hour count of kept bits is
    emitted in update mode whenever it grows; the keyed table holds the
    latest count per hour.
    """
    pv = _page_views(feed, disorder)
    bits = pv.select(F.window("ts", "1 hour").alias("w"), id_bit(F.col("user_id")).alias("bit"))
    distinct_bits = bits.dropDuplicates(["w", "bit"])
    counts = distinct_bits.groupBy("w").agg(F.count(F.lit(1)).alias("uv"))
    flat = counts.select(F.col("w.end").alias("window_end"), F.col("uv").cast("long").alias("uv"))
    return for_each_batch(flat, lambda b: b, out, checkpoint, output_mode="update",
                          trigger=trigger)


# --------------------------------------------------------------------------
# Sliding marketing counts
# --------------------------------------------------------------------------

def _market(feed: DataFrame, disorder: str) -> DataFrame:
    use_utc(feed.sparkSession)
    return counted_events(feed).withWatermark("ts", disorder)


def chained_sliding_count(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per key in 1 hour windows sliding by 5 s, for streams.

    Spark's own 1 h / 5 s window copies every event into 720 windows. Here
    events are first counted in 1 minute windows sliding by 5 s (12 copies).
    The minute windows whose end has the same offset within the minute
    (``phase``) tile the time line, so summing them in 1 hour windows
    sliding by a minute (60 copies of each minute count) gives the count of
    the hour ending ``phase`` seconds before that window's end. Both steps
    are append-mode aggregations with partial aggregation before the shuffle.
    """
    keys = list(keys)
    minute = events.groupBy(F.window("ts", "1 minute", "5 seconds").alias("m"), *keys).agg(
        F.count(F.lit(1)).alias("_c")
    )
    phase = F.pmod(-F.unix_seconds(F.col("m.end")), F.lit(60)).alias("_phase")
    hour = minute.groupBy(
        F.window(F.window_time("m"), "1 hour", "1 minute").alias("h"), phase, *keys
    ).agg(F.sum("_c").alias("cnt"))
    end = F.timestamp_seconds(F.unix_seconds(F.col("h.end")) - F.col("_phase"))
    return hour.select(
        (end - F.expr("INTERVAL 1 HOUR")).alias("window_start"), end.alias("window_end"), *keys,
        F.col("cnt").cast("long").alias("cnt"),
    )


def marketing_by_channel(feed: DataFrame, out: str, checkpoint: str,
                         disorder: str = MARKET_DISORDER, trigger: dict = DRAIN) -> StreamingQuery:
    """Final counts per channel and behavior in 1 h windows sliding by 5 s."""
    counts = chained_sliding_count(_market(feed, disorder), ["channel", "behavior"])
    return append_to_table(counts, out, checkpoint, trigger=trigger)


def marketing_total(feed: DataFrame, out: str, checkpoint: str,
                    disorder: str = MARKET_DISORDER, trigger: dict = DRAIN) -> StreamingQuery:
    """Final counts of all counted events in 1 h windows sliding by 5 s."""
    counts = chained_sliding_count(_market(feed, disorder), [])
    labelled = counts.select("window_start", "window_end", F.lit(TOTAL).alias("channel"),
                             F.lit(TOTAL).alias("behavior"), "cnt")
    return append_to_table(labelled, out, checkpoint, trigger=trigger)


# --------------------------------------------------------------------------
# Hot pages with revisions for late hits
# --------------------------------------------------------------------------

PAGE_BUCKET = duration_us(access.PAGE_WINDOW) // duration_us(access.PAGE_SLIDE)
"""Window ends in a bucket of the page tables: as many as one hit counts in."""


def page_counts(out: str) -> KeyedTable:
    """Hits per URL and range of windows, from which any window can be counted again."""
    return KeyedTable(f"{out}/page_counts", "url string, _lo long, _hi long, cnt long", ["url", "_lo", "_hi"], additive=True)


def page_rankings(out: str) -> KeyedTable:
    return KeyedTable(f"{out}/rankings", "window_start timestamp, window_end timestamp, rank int, url string, cnt long", ["window_end", "rank"])


def _end_index(ts: str) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(duration_us(access.PAGE_SLIDE)))


def revise_rankings(batch: DataFrame, previous: DataFrame, n: int) -> DataFrame:
    """New top ``n`` per window from its previous top ``n`` and the counts that changed.

    Counts only grow. A URL that did not change and was outside the
    previous top ``n`` still has ``n`` URLs ahead of it (their counts can
    only have risen), so the previous top ``n`` plus the changed URLs, at
    their new counts, hold the new top ``n``. Only windows present in
    ``batch`` are ranked.
    """
    windows = batch.select("window_end").distinct()
    candidates = (
        previous.select("window_start", "window_end", "url", "cnt")
        .join(windows, "window_end", "left_semi")
        .unionByName(batch.select("window_start", "window_end", "url", "cnt"))
        .groupBy("window_start", "window_end", "url")
        .agg(F.max("cnt").alias("cnt"))
    )
    ranked = top_n_by_count(candidates, "window_end", "url", n)
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "url", "cnt"
    )


def hot_pages(lines: DataFrame, out: str, checkpoint: str, n: int = 3, trigger: dict = DRAIN,
              compact_every: int = 20) -> StreamingQuery:
    """Top ``n`` URLs per 10 minute window sliding by 5 s, revised as late hits arrive.

    ``lines`` are raw log lines with their arrival number ``line_no``. A hit counts in each
    of its windows that the largest event time of all earlier hits hasn't passed by 61 s.
    That time is found hit by hit in arrival order and carried from one micro-batch to the
    next, so how the log is cut into micro-batches changes nothing, as long as later ones
    hold later lines. Three tables are kept below ``out``:

    * ``page_counts``: hits per URL and range of windows. A micro-batch reads its own URLs
      in the time it touches, counts them again, and ranks them with the ``n`` best so far.
    * ``rankings``: the last ranking of each window, see ``read_rankings``.
    * ``too_late``: hits that count in no window, each once, see ``read_too_late``.

    Every ``compact_every`` micro-batches, the tables are compacted in the time touched.
    """
    use_utc(lines.sparkSession)
    counts, rankings, progress = page_counts(out), page_rankings(out), f"{out}/progress"

    def revise(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = read_or_empty(session, f"{progress}/{BATCH_COL}={batch_id - 1}", "newest_us long").first()
        newest = earlier[0] if earlier else None
        hits = access.parse_hits(batch).select(*access.HIT_COLUMNS)
        hits = with_watermark_at_arrival(hits, "ts", "line_no", access.DISORDER)
        if newest is not None:
            carried = F.timestamp_micros(F.lit(newest - duration_us(access.DISORDER)))
            hits = hits.withColumn("wm", F.greatest("wm", carried))
        hits = window_suffix(hits, "ts", "wm", access.PAGE_WINDOW, access.PAGE_SLIDE, access.ALLOWED_LATENESS).persist()
        try:
            write_batch(hits.where(F.col("windows_counted") == 0).select(*access.HIT_COLUMNS), f"{out}/too_late", batch_id)
            counts.write(access.counted_ranges(hits), F.floor(F.col("_hi") / PAGE_BUCKET), batch_id)
            last = hits.agg(F.max(F.unix_micros("ts"))).first()[0]
            ranges = hits.where(F.col("windows_counted") > 0).select("url", "_lo", "_hi").distinct()
            first_end, last_end = ranges.agg(F.min("_lo"), F.max("_hi")).first()
            if first_end is not None:
                # Ranges that hold one of these windows end in it or in the bucket behind it.
                touched = range(first_end // PAGE_BUCKET, last_end // PAGE_BUCKET + 2)
                held = counts.read(session, touched, before=batch_id + 1).join(ranges.select("url").distinct(), "url", "left_semi")
                changed = ranges.select("_lo", "_hi").distinct().select(F.explode(F.sequence("_lo", "_hi")).alias("_end")).distinct()
                counted = access.page_windows(held, best=n).withColumn("_end", _end_index("window_end")).join(changed, "_end", "left_semi")
                revised = revise_rankings(counted, rankings.read(session, touched, before=batch_id), n)
                rankings.write(revised, F.floor(_end_index("window_end") / PAGE_BUCKET), batch_id)
                if batch_id and batch_id % compact_every == 0:
                    for table in (counts, rankings):
                        table.compact(session, touched, batch_id - 1)
        finally:
            hits.unpersist()
        newest = max((t for t in (newest, last) if t is not None), default=None)
        # Written last: the next micro-batch finds it only if this one is complete.
        session.createDataFrame([(newest,)], "newest_us long").write.mode("overwrite").parquet(f"{progress}/{BATCH_COL}={batch_id}")

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(revise).trigger(**trigger).start()


def read_rankings(spark: SparkSession, out: str) -> DataFrame:
    """Latest ranking of every window written by ``hot_pages``."""
    return page_rankings(out).read(spark).select("window_start", "window_end", "rank", "url", "cnt")


def read_too_late(spark: SparkSession, out: str) -> DataFrame:
    """Hits split off by ``hot_pages`` because they count in no window."""
    hits = "line_no long, ip string, user_id string, ts timestamp, method string, url string"
    return read_or_empty(spark, f"{out}/too_late", hits).select(*access.HIT_COLUMNS)


def await_all(queries: StreamingQuery | Sequence[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for draining queries to stop, re-raising a failure."""
    qs = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    for q in qs:
        q.awaitTermination(timeout)
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
