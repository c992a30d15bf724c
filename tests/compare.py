"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pandas as pd
from pyspark.sql import functions as F

TABLES = ("access_lines", "edge_lines", "log_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _rows(df: pd.DataFrame) -> list:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]").astype("int64")
        elif str(df[c].dtype).startswith("float"):
            df[c] = df[c].round(9)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if v is not None and not isinstance(v, str) and hasattr(v, "__len__") else v)
    df = df.astype(object).where(pd.notna(df), None)
    return sorted(map(tuple, df.values.tolist()), key=repr)


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    # Instants are compared in UTC, whatever the session's time zone.
    instants = [c for c, kind in spark_df.dtypes if kind == "timestamp"]
    got = spark_df.withColumns({c: F.unix_micros(c) for c in instants}).toPandas()
    found = con.sql(sql)
    exp = found.df()
    for c, kind in zip(found.columns, found.types):
        if str(kind) == "DATE":
            exp[c] = exp[c].dt.date
    if list(got.columns) != list(exp.columns):
        return False, f"columns {list(got.columns)} != {list(exp.columns)}"
    g, e = _rows(got), _rows(exp)
    if g != e:
        sg, se = set(g), set(e)
        return False, f"{len(g)} vs {len(e)} rows; only spark {list(sg - se)[:3]}; only sql {list(se - sg)[:3]}"
    return True, ""
