"""Compare Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb
import pandas as pd

PROJECT_TABLES = ["hosts", "listings", "reviews", "review_csv_lines", "full_moon_dates"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duck_connection(data_dir)
    try:
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    """Multiset equality of rows, floats compared after rounding to ``digits``."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, f"columns differ: {list(expected.columns)} vs {columns}"
    a, b = rows_of(got, columns, digits), rows_of(expected, columns, digits)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"rows differ ({sum(a.values())} vs {sum(b.values())}); "
                             f"missing {missing}; unexpected {extra}")
