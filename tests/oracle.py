"""Comparison of a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "loan_staging",
    "loan_deliveries",
    "loan",
    "property",
    "borrower",
    "comparable_sales",
    "market_rate",
    "mapping_file",
    "foreclosure_costs",
    "refinance_documents",
    "loan_status",
    "loan_modification",
    "valuation_method_lookup",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)) and not isinstance(v, bool):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(spark_df, sql: str, tables_dir: str, places: int = 6) -> tuple[int, Counter, Counter]:
    """Return (rows, only in Spark, only in DuckDB) for the multiset of rows."""
    cols, drows = duck_rows(sql, tables_dir)
    srows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    s, d = normalise(srows, places), normalise(drows, places)
    return sum(s.values()), s - d, d - s
