"""Helpers shared by the tests: DuckDB views over a tables folder and an
order-free comparison of two results with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["users", "ratings", "movies", "movie_lines", "rating_archives", "search_terms",
               "search_pages", "article_pages", "article_labels", "sentiment_scores"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        if os.path.exists(f"{tables_dir}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS "
                        f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return round(v, 9 - int(math.floor(math.log10(abs(v)))) if v else 0)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalised_rows(rows, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


def spark_rows(df, columns):
    return normalised_rows([r.asDict() for r in df.select(*columns).collect()], columns)


def duckdb_rows(con, sql: str, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    return normalised_rows(records, columns)


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    if left == right:
        return True, ""
    extra = [r for r in left if r not in set(right)][:3]
    missing = [r for r in right if r not in set(left)][:3]
    return False, f"{len(left)} vs {len(right)} rows; only left {extra}; only right {missing}"
