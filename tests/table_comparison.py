"""Comparison of job results with SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

TABLES = [
    "user_behavior",
    "access_log",
    "login_lines",
    "ad_clicks",
    "market_events",
    "order_events",
    "pay_receipts",
]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    import datetime as dt
    import decimal

    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    import datetime as dt

    rows = []
    for r in df.collect():
        out = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # Spark returns session-zone (UTC) naive datetimes in tests.
                pass
            out.append(v)
        rows.append(tuple(out))
    return df.columns, rows


def assert_same_rows(df, data_dir: str, sql: str, float_tol: float = 1e-6):
    """The Spark result equals the SQL result as a multiset of rows."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(data_dir, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    s = Counter(tuple(_norm(v) for v in r) for r in srows)
    d = Counter(tuple(_norm(v) for v in r) for r in drows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(s.values())} vs sql {sum(d.values())}; "
            f"only in spark {only_s}; only in sql {only_d}"
        )
    assert sum(s.values()) > 0, "no rows"


def assert_same_table(df, data_dir: str, sql: str, digits: int = 6):
    """Like ``assert_same_rows`` for large results: Spark writes Parquet, DuckDB diffs it.

    Both sides are compared as multisets with ``EXCEPT ALL``; doubles are
    rounded to ``digits`` places first.
    """
    import duckdb

    out = os.path.join(tempfile.mkdtemp(prefix="tidemark-cmp-"), "result")
    df.write.parquet(out)
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cols = ", ".join(
        f"round({c}, {digits}) AS {c}" if c in doubles else c for c in df.columns
    )
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE VIEW spark_out AS SELECT {cols} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW sql_out AS SELECT {cols} FROM ({sql})")
    sql_cols = [d[0] for d in con.execute("SELECT * FROM sql_out LIMIT 0").description]
    assert sql_cols == df.columns, f"columns differ: {df.columns} vs {sql_cols}"
    only_spark = con.execute("SELECT * FROM (SELECT * FROM spark_out EXCEPT ALL SELECT * FROM sql_out) LIMIT 5").fetchall()
    only_sql = con.execute("SELECT * FROM (SELECT * FROM sql_out EXCEPT ALL SELECT * FROM spark_out) LIMIT 5").fetchall()
    n = con.execute("SELECT count(*) FROM spark_out").fetchone()[0]
    assert not only_spark and not only_sql, f"rows differ; only in spark {only_spark}; only in sql {only_sql}"
    return n
