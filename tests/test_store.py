"""Named tables that jobs change in place: versions, slices by day and untouched files."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oreline.sources.store import Store
from oreline.sources.tables import Tables

D = [dt.date(2025, 11, d) for d in range(1, 6)]


@pytest.fixture
def source(spark, tmp_path):
    rows = [(i, d) for i, d in enumerate([D[0], D[0], D[1], D[2], None])]
    spark.createDataFrame(rows, "k bigint, day date").coalesce(1).write.parquet(str(tmp_path / "in" / "t.parquet"))
    return str(tmp_path / "in")


def rows(tables, name="t"):
    return sorted((r.k, r.day) for r in tables.read(name).collect())


def files(root, day):
    return {p for p in Path(root).glob(f"t/*/*={day}/*.parquet")}


def test_days_are_replaced_and_others_keep_their_files(spark, source, tmp_path):
    root = str(tmp_path / "store")
    store = Store(spark, root, source)
    new = spark.createDataFrame([(10, D[1]), (11, D[3])], "k bigint, day date")
    store.replace_days("t", new, "day", [D[1], D[3]])
    assert rows(Tables(spark, source)) == [(0, D[0]), (1, D[0]), (2, D[1]), (3, D[2])] + [(4, None)]
    store.publish()
    assert [r[0] for r in rows(Store(spark, root, source))] == [0, 1, 3, 4, 10, 11]
    kept = files(root, D[0])
    reader = Tables(spark, root).read("t")  # of the version before the next change
    again = Store(spark, root, source)
    again.replace_days("t", new.where("k = 10"), "day", [D[1], D[2], D[3], None])
    again.append("t", new.where("k = 11").withColumn("k", F.lit(12).cast("bigint")))
    assert sorted(r.k for r in Tables(spark, root).read("t").collect()) == [0, 1, 3, 4, 10, 11]
    again.publish()
    assert sorted(r.k for r in reader.collect()) == [0, 1, 3, 4, 10, 11]
    assert [r[0] for r in rows(Tables(spark, root))] == [0, 1, 10, 12]
    assert files(root, D[0]) == kept
    assert sorted(r.k for r in Tables(spark, root).read("t", [D[0]]).where(F.col("day") == D[0]).collect()) == [0, 1]


def test_second_writer_fails_and_changes_nothing(spark, source, tmp_path):
    root = str(tmp_path / "store")
    first, second = Store(spark, root, source), Store(spark, root, source)
    more = spark.createDataFrame([(20, D[4])], "k bigint, day date")
    first.append("t", more)
    second.append("t", more)
    first.publish()
    with pytest.raises(RuntimeError):
        second.publish()
    assert [r[0] for r in rows(Tables(spark, root))].count(20) == 1


def test_update_writes_only_days_that_differ(spark, source, tmp_path):
    root = str(tmp_path / "store")
    store = Store(spark, root, source)
    table = store.read("t")
    assert store.update("t", table, "day") == []
    store.publish()
    assert store.version == 0
    assert store.update("t", table.where("k != 3").withColumn("k", F.when(F.col("k") == 2, 9).otherwise(F.col("k"))), "day") in ([D[1], D[2]], [D[2], D[1]])
    store.publish()
    assert [r[0] for r in rows(Tables(spark, root))] == [0, 1, 4, 9]
    copy = Store(spark, str(tmp_path / "other"), root)  # a store set up from another
    copy.append("t", table.where("k = 0"))
    copy.publish()
    assert [r[0] for r in rows(Tables(spark, str(tmp_path / "other")))] == [0, 0, 1, 4, 9]
    assert copy.read_or_empty("new", "a int").count() == 0
