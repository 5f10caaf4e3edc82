"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "invoiceflow" / "sql"
TABLES = ["bo_headers", "pos_register", "doc_lines", "parties", "companies", "products", "gtu_rules",
          "product_mappings", "payment_forms", "doc_notes", "messages", "receipts",
          "settings", "export_log"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("d", str(decimal.Decimal(v).normalize()))
    return ("s", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(df, name: str, folder: str) -> list[str]:
    """Differences between a DataFrame and the SQL of ``name``; empty when they agree."""
    cols, expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), folder)
    got = df.select(*cols).collect()
    a, b = normalized(got), normalized(expected)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    out = [f"{name}: spark {len(a)} rows, sql {len(b)} rows"]
    out += [f"  only spark: {r}" for r in list(sa - sb)[:3]]
    out += [f"  only sql:   {r}" for r in list(sb - sa)[:3]]
    return out
