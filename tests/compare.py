"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["mine_site", "equipment", "crew", "public_holidays", "extraction_event", "lab_sample",
          "extraction_request", "event_change", "alert_request", "anomaly_log", "production_daily",
          "forecast_7day"]


def duck(folder: Path, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple]) -> None:
    a = Counter(tuple(norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(norm(v) for v in r) for r in duck_rows)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    assert not only_a and not only_b, f"spark only: {only_a}\nduckdb only: {only_b}\n({len(spark_rows)} vs {len(duck_rows)} rows)"
