"""Comparison of Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.plans import jobs

TABLES = ["campaign_landing", "brand_registry", "calendar_events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


_CAMPAIGNS: dict[str, tuple] = {}


def duck_with_campaigns(spark, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Also offers the staged and enriched campaigns, whose own tests use worked rows."""
    con = duck(data_dir)
    if data_dir not in _CAMPAIGNS:
        _CAMPAIGNS[data_dir] = jobs.staged_frame(spark, data_dir).toArrow(), jobs.enriched_frame(spark, data_dir).toArrow()
    for view, rows in zip(["staged_campaigns", "enriched_campaigns"], _CAMPAIGNS[data_dir]):
        con.register(view, rows)
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) if abs(v) < 1e6 else float(f"{v:.{places + 6}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def spark_rows(df: DataFrame, places: int = 8) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(_norm(v, places) for v in r) for r in df.select(*cols).collect()]
    return sorted(rows, key=repr)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, places: int = 8) -> list[tuple]:
    rows = []
    for r in con.execute(sql).fetchall():
        out = []
        for v in r:
            if isinstance(v, dt.datetime):
                if v.tzinfo is not None:
                    v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                out.append(v.strftime("%Y-%m-%dT%H:%M:%S.%f"))
            else:
                out.append(_norm(v, places))
        rows.append(tuple(out))
    return sorted(rows, key=repr)


def assert_same(df: DataFrame, con, sql: str, places: int = 8) -> None:
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names, f"columns differ: spark {df.columns} vs duckdb {names}"
    got, want = spark_rows(df, places), duck_rows(con, sql, places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=10 ** -places), (g, w)
            else:
                assert a == b, (g, w)
