"""Jobs over the raw web access log (``access_log``: ``line_no``, ``line``).

Lines are ``IP IDENT USER DD/MM/YYYY:HH:MM:SS ZONE METHOD URL [more]``,
split at every single space (a doubled space yields an empty token and
shifts the rest). A line is valid with at least 7 tokens and a real
``dd/MM/yyyy:HH:mm:ss`` time in token 3, read as UTC; the zone token is not
trusted. Invalid lines go to a quarantine with a reason.

Page windows are 10 minutes sliding by 5 seconds, with 1 second of disorder
and 1 minute of allowed lateness judged in arrival (``line_no``) order; see
``tidemark.operators.lateness``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import access_log_time, token, tokens
from tidemark.operators.lateness import TOO_LATE, classify_lateness
from tidemark.operators.ordering import time_block, with_previous
from tidemark.operators.ranking import ranking_report, top_n_by_count
from tidemark.operators.windows import duration_us, range_windows, sliding_count, tumbling_agg
from tidemark.session import use_utc
from tidemark.sources.tables import read_table

PAGE_WINDOW = "10 minutes"
PAGE_SLIDE = "5 seconds"
DISORDER = "1 second"
ALLOWED_LATENESS = "1 minute"

HIT_COLUMNS = ["line_no", "ip", "user_id", "ts", "method", "url"]


def _fields(lines: DataFrame, line: str = "line") -> DataFrame:
    parts = tokens(F.col(line), " ")
    return lines.select(
        "*",
        F.size(parts).alias("_n"),
        token(parts, 0).alias("_ip"),
        token(parts, 1).alias("_user"),
        access_log_time(token(parts, 3)).alias("_ts"),
        token(parts, 5).alias("_method"),
        token(parts, 6).alias("_url"),
    )


def _reason():
    return F.when(F.col("_n") < 7, F.lit("too_few_tokens")).when(
        F.col("_ts").isNull(), F.lit("bad_time")
    )


def parse_hits(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed hits of the valid lines; keeps every other input column."""
    extra = [c for c in lines.columns if c != line]
    fields = _fields(lines, line)
    return fields.where(_reason().isNull()).select(
        *extra,
        F.col("_ip").alias("ip"),
        F.col("_user").alias("user_id"),
        F.col("_ts").alias("ts"),
        F.col("_method").alias("method"),
        F.col("_url").alias("url"),
    )


def reject_hits(lines: DataFrame, line: str = "line") -> DataFrame:
    """Invalid lines, unchanged, with ``reason`` ``too_few_tokens`` or ``bad_time``."""
    extra = [c for c in lines.columns if c != line]
    fields = _fields(lines, line)
    reason = _reason()
    return fields.where(reason.isNotNull()).select(*extra, F.col(line), reason.alias("reason"))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "access_log")


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hits: ``line_no, ip, user_id, ts, method, url``."""
    return parse_hits(_log(spark, data_dir)).select(*HIT_COLUMNS)


_PARSE_CTE = """
t AS (SELECT line_no, line, string_split(line, ' ') AS p FROM access_log),
v AS (SELECT line_no, line, p, len(p) AS n,
             CASE WHEN len(p) >= 7 AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(p[4] || ' +0000', '%d/%m/%Y:%H:%M:%S %z') END AS ts
      FROM t)
"""

PARSED_HITS_SQL = (
    "WITH "
    + _PARSE_CTE
    + """
SELECT line_no, p[1] AS ip, p[2] AS user_id, ts, p[6] AS method, p[7] AS url
FROM v WHERE n >= 7 AND ts IS NOT NULL
"""
)


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: ``line_no, line, reason`` of lines that do not parse."""
    return reject_hits(_log(spark, data_dir)).select("line_no", "line", "reason")


REJECTED_LOG_LINES_SQL = (
    "WITH "
    + _PARSE_CTE
    + """
SELECT line_no, line, CASE WHEN n < 7 THEN 'too_few_tokens' ELSE 'bad_time' END AS reason
FROM v WHERE n < 7 OR ts IS NULL
"""
)


def judged_hits(spark: SparkSession, data_dir: str, block_len: int | None = None) -> DataFrame:
    """Hits with their lateness and the range of page windows they count in."""
    hits = parse_access_log(spark, data_dir)
    kwargs = {"block_len": block_len} if block_len else {}
    return classify_lateness(
        hits, "ts", "line_no", PAGE_WINDOW, PAGE_SLIDE, DISORDER, ALLOWED_LATENESS, **kwargs
    )


def page_hit_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's lateness class and the number of page windows it still counts in."""
    return judged_hits(spark, data_dir).select("line_no", "ts", "url", "lateness", "windows_counted")


_LATENESS_CTE = (
    _PARSE_CTE
    + """,
h AS (SELECT line_no, p[1] AS ip, p[2] AS user_id, ts, p[6] AS method, p[7] AS url
      FROM v WHERE n >= 7 AND ts IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 5000000 AS pane,
             max(epoch_us(ts)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000000 AS wm
      FROM h),
r AS (SELECT *, pane + 1 AS first_e, pane + 120 AS hi,
             CASE WHEN wm IS NULL THEN pane + 1
                  ELSE greatest(pane + 1, floor((wm - 60000000 + 1000) / 5000000)::BIGINT + 1) END AS lo
      FROM w),
c AS (SELECT *, CAST(greatest(hi - lo + 1, 0) AS INTEGER) AS windows_counted,
             CASE WHEN wm IS NULL OR first_e * 5000000 - 1000 > wm THEN 'on_time'
                  WHEN hi < lo THEN 'too_late' ELSE 'late' END AS lateness
      FROM r)
"""
)

PAGE_HIT_LATENESS_SQL = (
    "WITH " + _LATENESS_CTE + "SELECT line_no, ts, url, lateness, windows_counted FROM c"
)


def late_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output: hits too late for every page window they fall in."""
    return judged_hits(spark, data_dir).where(F.col("lateness") == TOO_LATE).select(*HIT_COLUMNS)


LATE_PAGE_HITS_SQL = (
    "WITH "
    + _LATENESS_CTE
    + "SELECT line_no, ip, user_id, ts, method, url FROM c WHERE lateness = 'too_late'"
)


def counted_ranges(classified: DataFrame) -> DataFrame:
    """Hits per URL and range of page windows: ``url, _lo, _hi, cnt``."""
    counted = classified.where(F.col("windows_counted") > 0)
    return counted.groupBy("url", "_lo", "_hi").agg(F.count(F.lit(1)).alias("cnt"))


def page_windows(ranges: DataFrame, best: int | None = None) -> DataFrame:
    """Hits per URL and page window; with ``best`` only URLs that may be among the window's best."""
    size_us, slide_us = duration_us(PAGE_WINDOW), duration_us(PAGE_SLIDE)
    counts = range_windows(
        ranges, ["url"], [], slide_us, size_us, size_us // slide_us, combine=False, best=best
    )
    return counts.select("window_start", "window_end", "url", "cnt")


def page_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per URL and sliding page window, late hits included while allowed."""
    return page_windows(counted_ranges(judged_hits(spark, data_dir)))


PAGE_HIT_COUNTS_SQL = (
    "WITH "
    + _LATENESS_CTE
    + """,
x AS (SELECT url, e FROM c, LATERAL (SELECT unnest(range(lo, hi + 1)) AS e) WHERE hi >= lo)
SELECT to_timestamp(e * 5 - 600) AS window_start, to_timestamp(e * 5) AS window_end, url, count(*) AS cnt
FROM x GROUP BY e, url
"""
)


def top_pages(judged: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` URLs per sliding page window, ties by URL in code-point order."""
    counts = page_windows(counted_ranges(judged), best=n)
    ranked = top_n_by_count(counts, "window_end", "url", n)
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "url", "cnt"
    )


def hot_pages(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` URLs per sliding page window, hits up to one minute late included."""
    return top_pages(judged_hits(spark, data_dir), n)


TOP_PAGES_SQL = (
    "WITH "
    + _LATENESS_CTE
    + """,
x AS (SELECT url, e FROM c, LATERAL (SELECT unnest(range(lo, hi + 1)) AS e) WHERE hi >= lo),
k AS (SELECT e, url, count(*) AS cnt FROM x GROUP BY e, url),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url) AS rk FROM k)
SELECT to_timestamp(e * 5 - 600) AS window_start, to_timestamp(e * 5) AS window_end,
       CAST(rk AS INTEGER) AS rank, url, cnt
FROM ranked WHERE rk <= 3
"""
)


def hot_pages_report(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """One monitoring text block per hot_pages window."""
    return ranking_report(hot_pages(spark, data_dir, n), "window_end", "url")


HOT_PAGES_REPORT_SQL = (
    "WITH "
    + _LATENESS_CTE
    + """,
x AS (SELECT url, e FROM c, LATERAL (SELECT unnest(range(lo, hi + 1)) AS e) WHERE hi >= lo),
k AS (SELECT e, url, count(*) AS cnt FROM x GROUP BY e, url),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url) AS rk FROM k)
SELECT to_timestamp(e * 5) AS window_end,
       'Time: ' || strftime(to_timestamp(e * 5) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('Top' || rk || ': url = ' || url || ' count = ' || cnt, chr(10) ORDER BY rk)
       || chr(10) || repeat('=', 27) || chr(10) || chr(10) AS report
FROM ranked WHERE rk <= 3 GROUP BY e
"""
)


def hot_client_ips(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` client IPs per sliding page window (every hit counts), to spot crawlers."""
    hits = parse_access_log(spark, data_dir).select("ip", "ts")
    counts = sliding_count(hits, "ts", PAGE_WINDOW, PAGE_SLIDE, ["ip"], best=n, rows=read_table(spark, data_dir, "access_log").count())
    ranked = top_n_by_count(counts, "window_end", "ip", n)
    return ranked.select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "ip", "cnt"
    )


TOP_CLIENT_IPS_SQL = (
    "WITH "
    + _PARSE_CTE
    + """,
h AS (SELECT p[1] AS ip, epoch_us(ts) // 5000000 AS pane FROM v WHERE n >= 7 AND ts IS NOT NULL),
x AS (SELECT ip, pane + k AS e FROM h, range(1, 121) t(k)),
k AS (SELECT e, ip, count(*) AS cnt FROM x GROUP BY e, ip),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, ip) AS rk FROM k)
SELECT to_timestamp(e * 5 - 600) AS window_start, to_timestamp(e * 5) AS window_end,
       CAST(rk AS INTEGER) AS rank, ip, cnt
FROM r WHERE rk <= 3
"""
)


def page_hits_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct client IPs per URL per hour."""
    hits = parse_access_log(spark, data_dir).select("url", "ip", "ts")
    out = tumbling_agg(
        hits, "ts", "1 hour", ["url"],
        [F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("ips")],
    )
    return out.select("window_end", "url", "hits", "ips")


PAGE_HITS_HOURLY_SQL = (
    "WITH "
    + _PARSE_CTE
    + """
SELECT to_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600) AS window_end, p[7] AS url,
       count(*) AS hits, count(DISTINCT p[1]) AS ips
FROM v WHERE n >= 7 AND ts IS NOT NULL GROUP BY 1, 2
"""
)


VISIT_PAUSE = "30 minutes"


def next_pages(hits: DataFrame, pause: str = VISIT_PAUSE) -> DataFrame:
    """``from_url, to_url`` of hits that follow each other in one visit of a client.

    A client's hits are ordered by time, then ``line_no``, and looked through in hours, so
    no task gets all hits of a crawler.
    """
    ordered = with_previous(hits.select("ip", "ts", "line_no", "url"), ["ip"], ["ts", "line_no"], ["url"], time_block("ts", 3600))
    soon = F.unix_micros("ts") - F.unix_micros("prev.ts") < duration_us(pause)
    return ordered.where(soon).select(F.col("prev.url").alias("from_url"), F.col("url").alias("to_url"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each page is followed by each other page, and at what rate of its hits."""
    hits = parse_access_log(spark, data_dir)
    steps = next_pages(hits).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("transitions"))
    totals = hits.groupBy(F.col("url").alias("from_url")).agg(F.count(F.lit(1)).alias("hits"))
    return steps.join(totals, "from_url").select("from_url", "to_url", "transitions", (F.col("transitions") / F.col("hits")).alias("rate"))


PAGE_TRANSITIONS_SQL = (
    "WITH "
    + _PARSE_CTE
    + """,
h AS (SELECT p[1] AS ip, p[7] AS url, ts, line_no FROM v WHERE n >= 7 AND ts IS NOT NULL),
s AS (SELECT url AS from_url, ts, lead(url) OVER w AS to_url, lead(ts) OVER w AS next_ts
      FROM h WINDOW w AS (PARTITION BY ip ORDER BY ts, line_no)),
a AS (SELECT url AS from_url, count(*) AS hits FROM h GROUP BY url)
SELECT from_url, to_url, count(*) AS transitions, count(*) / any_value(hits) AS rate
FROM s JOIN a USING (from_url) WHERE next_ts < ts + INTERVAL 30 MINUTE GROUP BY from_url, to_url
"""
)
