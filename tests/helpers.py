"""Shared test helpers: building raw rows and comparing results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_COLUMNS = {
    "customers": ["customer_id", "customer_name", "city", "state", "signup_date"],
    "products": ["product_id", "product_name", "category", "price"],
    "stores": ["store_id", "store_name", "city", "state", "region"],
    "orders": ["order_id", "customer_id", "store_id", "order_date", "status"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
}


def raw_frame(spark, dataset: str, rows: list[tuple], load_date: str = "2026-01-01", source_file: str | None = None):
    """Raw rows of ``dataset``: header fields, then load_date, source_file, line_no (from 2).

    A row may carry its own (load_date, source_file, line_no) after the fields.
    """
    cols = RAW_COLUMNS[dataset]
    out = []
    for i, r in enumerate(rows):
        fields = list(r[: len(cols)])
        if len(r) > len(cols):
            ld, sf, ln = r[len(cols):]
        else:
            ld, sf, ln = load_date, source_file or f"raw/{dataset}/load_date={load_date}/f.csv", i + 2
        out.append(tuple(fields) + (dt.date.fromisoformat(ld), sf, ln))
    schema = ", ".join(f"{c} string" for c in cols) + ", load_date date, source_file string, line_no bigint"
    return spark.createDataFrame(out, schema)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def as_rows(pdf: pd.DataFrame, columns, exact=()) -> list[tuple]:
    rows = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        t = []
        for c, v in zip(columns, rec):
            if c in exact and isinstance(v, float) and math.isnan(v):
                v = None
            t.append(_norm(v))
        rows.append(tuple(t))
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def exact_columns(df) -> tuple[str, ...]:
    kinds = ("int", "bigint", "smallint", "tinyint", "decimal")
    return tuple(n for n, t in df.dtypes if t.startswith(kinds))


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per Parquet table of ``tables_dir``."""
    import os

    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def assert_same(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    cols = list(expected.columns)
    exact = exact_columns(spark_df)
    assert sorted(got.columns) == sorted(cols), (list(got.columns), cols)
    assert as_rows(got, cols, exact) == as_rows(expected, cols, exact)
