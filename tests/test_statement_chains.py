"""Long chains of change statements on shared ids, applied one by one and all at once. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oreline.operators import control
from oreline.schemas import EXTRACTION_EVENT

SATURDAY = dt.datetime(2025, 11, 15)
CHANGE = "statement_id bigint, submitted_at timestamp_ntz, username string, op string, event_id bigint, site_id bigint"


@pytest.fixture(scope="module")
def frames(spark):
    ids = {name: spark.createDataFrame([(1,)], f"{key} bigint") for name, key in
           [("sites", "site_id"), ("equipment", "equip_id"), ("crew", "crew_id")]}
    events = spark.createDataFrame([(i, 1, 1, 1, None, None, None, None, None) for i in range(5)], EXTRACTION_EVENT)
    samples = spark.createDataFrame([(1, 2), (2, 3), (3, 7)], "sample_id bigint, event_id bigint")
    holidays = spark.createDataFrame([], "holiday_date date")
    return events, samples, *ids.values(), holidays


def resolve(spark, frames, statements):
    rows = [(s, SATURDAY + dt.timedelta(seconds=s // 2), "u", op, e, site) for s, (op, targets) in enumerate(statements) for e, site in targets]
    changes = spark.createDataFrame(rows, CHANGE).select(
        "*", F.lit(1).cast("bigint").alias("equip_id"), F.lit(1).cast("bigint").alias("crew_id"), F.lit(None).cast("timestamp_ntz").alias("event_time"),
        F.lit(None).cast("decimal(12,3)").alias("quantity_tonnes"), F.lit(None).cast("string").alias("material_type"),
        F.lit(None).cast("bigint").alias("sample_id"), F.lit(None).cast("string").alias("recorded_by"))
    found, _ = control.resolve_statements(changes, *frames)
    return {r.statement_id: r.accepted for r in found.collect()}


def one_by_one(statements):
    table, sampled, out = set(range(5)), {2, 3, 7}, {}
    for s, (op, targets) in enumerate(statements):
        ids = {e for e, _ in targets}
        bad = {e for e, site in targets if site != 1}
        refused = (bad or ids & table) if op == "INSERT" else (bad & table) if op == "UPDATE" else (ids & table & sampled)
        out[s] = not refused
        if not refused and op != "UPDATE":
            table = table | ids if op == "INSERT" else table - ids
    return out


@pytest.fixture
def rounds(monkeypatch):
    seen = []
    cut = control.cut_lineage
    monkeypatch.setattr(control, "cut_lineage", lambda df: (seen.append(1), cut(df))[1])
    return seen


def test_thousand_statements_on_one_id_take_few_rounds(spark, frames, rounds):
    rng = random.Random(1)
    chain = [(rng.choice(["INSERT", "DELETE", "UPDATE"]), [(10, rng.choice([1, 1, 9])), (100 + i, 1)]) for i in range(1000)]
    chain = [(op, [(e, 1) for e, _ in rows] if op == "INSERT" else rows) for op, rows in chain]
    assert resolve(spark, frames, chain) == one_by_one(chain)
    assert len(rounds) <= 10


def test_statements_that_share_several_ids(spark, frames):
    rng = random.Random(4)
    mixed = [(rng.choice(["INSERT", "INSERT", "DELETE", "UPDATE"]), [(e, rng.choice([1] * 9 + [9])) for e in rng.sample(range(12), rng.randrange(1, 4))])
             for _ in range(150)]
    assert resolve(spark, frames, mixed) == one_by_one(mixed)


def test_only_ids_that_statements_name_are_shuffled(spark, frames, monkeypatch):
    shuffled = []
    spread = control.spread_keys
    monkeypatch.setattr(control, "spread_keys", lambda name, df, keys: (shuffled.append(df.count()), spread(name, df, keys))[1])
    events = spark.range(20_000).select(F.col("id").alias("event_id"))
    found = resolve(spark, (events, *frames[1:]), [("INSERT", [(5, 1)]), ("INSERT", [(30_000, 1)]), ("DELETE", [(7, 1)])])
    assert found == {0: False, 1: True, 2: False}
    assert shuffled and max(shuffled) < 100
