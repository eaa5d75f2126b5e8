"""Run a reference SQL file of the library in DuckDB over the Parquet tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb

import linkrank.plans as plans

SQL_DIR = Path(plans.__file__).parent
TABLES = ["edge_lines", "rank_lines", "link_feed", "lineitem"]


def run_sql(name: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute((SQL_DIR / name).read_text()).fetchall()
