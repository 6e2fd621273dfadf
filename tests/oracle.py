"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

from conftest import TABLES


def duck(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, columns: list[str]) -> collections.Counter:
    return collections.Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def assert_same(spark_df, base_dir: str, sql: str, columns: list[str] | None = None,
                show: int = 5) -> None:
    cols, rows = duck(base_dir, sql)
    columns = columns or [c for c in spark_df.columns if c in cols]
    idx = [cols.index(c) for c in columns]
    expected = collections.Counter(tuple(_norm(r[i]) for i in idx) for r in rows)
    got = rows_of(spark_df, columns)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; columns {columns}\n"
        f"missing e.g. {list(missing)[:show]}\nextra e.g. {list(extra)[:show]}")
