"""Plan shape: built-in expressions only, no pair-producing joins, pushed-down scans."""

import inspect

import pytest
from pyspark.sql import functions as F

from oreline.operators import control, quality
from oreline.plans import queries

BATCH_JOBS = [name for name, fn in inspect.getmembers(queries, inspect.isfunction)
              if fn.__module__ == queries.__name__ and not name.startswith(("_", "stream_"))]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_plan_has_no_python_or_pair_joins(spark, data_dir, name):
    job = getattr(queries, name)
    kwargs = {"write": False} if "write" in inspect.signature(job).parameters else {}
    text = plan_text(job(spark, str(data_dir / "sf0.001"), **kwargs))
    assert not [op for op in FORBIDDEN if op in text], text


def test_look_back_filter_and_columns_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = queries.top_crews(spark, str(data_dir / "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time,2025-11-01T00:00)" in text
    scan = [line for line in text.splitlines() if "extraction_event" in line and "ReadSchema" in line][0]
    assert "material_type" not in scan and "recorded_by" not in scan


def test_daily_summary_prunes_to_the_day(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = queries.daily_production(spark, str(data_dir / "sf0.001"), write=False)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_time,2025-11-14T00:00)" in text
    assert "LessThan(event_time,2025-11-15T00:00)" in text


def test_ids_of_all_events_are_not_sorted_for_change_statements(spark):
    ids = spark.range(9).select(*[F.col("id").alias(c) for c in ("event_id", "site_id", "equip_id", "crew_id", "sample_id", "statement_id")])
    changes = ids.selectExpr("*", "'UPDATE' AS op", "timestamp_ntz'2025-11-01 00:00:00' AS event_time", "1.5 AS quantity_tonnes",
                             "'ore' AS material_type", "'ann' AS recorded_by")
    rows = control._change_rows(changes, ids, ids, ids, ids, ids)
    assert plan_text(rows).count("ShuffledHashJoin") == 2  # with events and with samples
    assert rows.where("base_exists AND has_samples").count() == 9


def test_keys_of_large_tables_use_all_shuffle_partitions(spark):
    tables = {"extraction_event": spark.range(9).selectExpr("id AS event_id"), "lab_sample": spark.range(12).selectExpr("id AS event_id", "id % 11 AS sample_id")}
    for check, problems in ((quality.check_primary_keys, 1), (quality.check_foreign_keys, 3)):
        assert "REPARTITION_BY_NUM" in plan_text(check(tables))
        assert check(tables).count() == problems


def test_stored_facts_are_joined_to_change_rows_once(spark):
    ids = spark.range(9).select(*[F.col("id").alias(c) for c in ("event_id", "site_id", "equip_id", "crew_id", "sample_id", "statement_id")])
    changes = ids.selectExpr("*", "'UPDATE' AS op", "timestamp_ntz'2025-11-01 00:00:00' AS event_time", "1.5 AS quantity_tonnes",
                             "'ore' AS material_type", "'ann' AS recorded_by")
    rows = control._change_rows(changes, ids.where("event_id < 6"), ids.where("event_id > 3"), ids, ids, ids)
    assert len([line for line in plan_text(rows).splitlines() if "Join [event_id" in line and "LeftOuter" in line]) == 1
    facts = {r.event_id: (r.base_exists, r.has_samples) for r in rows.collect()}
    assert facts == {i: (i < 6, i > 3) for i in range(9)}


@pytest.mark.parametrize("job", [control.applied_events, control.event_versions])
def test_events_that_no_statement_changed_are_not_shuffled(spark, job):
    columns = ["CAST(id AS BIGINT) AS event_id", "1L AS site_id", "1L AS equip_id", "1L AS crew_id", "timestamp_ntz'2025-11-01 00:00:00' AS event_time",
               "CAST(1.5 AS DECIMAL(12,3)) AS quantity_tonnes", "'ore' AS material_type", "CAST(NULL AS BIGINT) AS sample_id", "'ann' AS recorded_by"]
    stored = spark.range(0, 900, 1, 3).selectExpr(*columns).unionByName(spark.range(5, 6, 1, 1).selectExpr(*columns))  # event 5 comes twice
    rows = spark.range(7, 8).selectExpr(*columns, "'DELETE' AS op", "true AS accepted", "true AS exists_before", "1L AS statement_id",
                                        "timestamp_ntz'2025-11-02 00:00:00' AS submitted_at")
    found = job(stored, rows).select("event_id", F.spark_partition_id().alias("part")).collect()
    assert sorted(r.event_id for r in found) == [i for i in range(900) if i != 7 or job is control.event_versions]
    parts = {r.event_id: r.part for r in found if r.event_id not in (5, 7)}
    assert len({parts[i] for i in range(300, 600)}) == 1  # as they were stored
