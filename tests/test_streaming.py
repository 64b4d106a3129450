"""Streams over several micro-batches, stopped and restarted, equal their batch jobs."""

import shutil
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from oreline.plans import expected_sql, queries
from oreline.streaming import jobs
from tests.compare import assert_same, duck, rows_of


def split_into(path, folder, parts: int, first: int | None = None) -> list:
    """Write the table as ``parts`` files in file order; only the first ``first`` now."""
    table = pq.read_table(path)
    step = -(-table.num_rows // parts)
    pieces = [table.slice(i * step, step) for i in range(parts)]
    folder.mkdir(parents=True, exist_ok=True)
    pending = []
    for i, piece in enumerate(pieces):
        target = folder / f"part-{i:04d}.parquet"
        if first is None or i < first:
            pq.write_table(piece, target)
            time.sleep(0.05)
        else:
            pending.append((piece, target))
    return pending


def finish(pending):
    for piece, target in pending:
        pq.write_table(piece, target)
        time.sleep(0.05)


@pytest.fixture
def sf(data_dir):
    return data_dir / "sf0.01"


def test_site_alerts_stream_restart(spark, sf, tmp_path):
    src = tmp_path / "alerts"
    pending = split_into(sf / "alert_request.parquet", src, 4, first=2)
    state = str(tmp_path / "state")
    jobs.run_site_alerts(spark, str(src), str(sf), state, max_files=1)
    finish(pending)
    got = jobs.run_site_alerts(spark, str(src), str(sf), state, max_files=1)
    assert_same(rows_of(got), rows_of(queries.site_alerts(spark, str(sf), write=False)))


def test_streams_without_new_files_return_the_same_rows(spark, sf, tmp_path):
    split_into(sf / "extraction_event.parquet", tmp_path / "events", 1)
    args = (spark, str(tmp_path / "events"), str(tmp_path / "state"))
    assert_same(rows_of(jobs.run_volume_anomalies(*args)), rows_of(jobs.run_volume_anomalies(*args)))


def test_ids_go_on_after_another_writer_added_rows(spark, sf, tmp_path):
    tables = tmp_path / "tables"
    shutil.copytree(sf, tables)
    pending = split_into(sf / "alert_request.parquet", tmp_path / "alerts", 2, first=1)
    args = (spark, str(tmp_path / "alerts"), str(tables), str(tmp_path / "state"))
    jobs.run_site_alerts(*args)
    log = pq.read_table(tables / "anomaly_log.parquet")
    ids = pc.add(log.column("log_id"), 100_000)
    other = log.set_column(log.schema.get_field_index("log_id"), "log_id", ids)  # made-up rows of another job
    (tables / "anomaly_log.parquet").chmod(0o644)
    pq.write_table(pa.concat_tables([log, other]), tables / "anomaly_log.parquet")
    finish(pending)
    found = sorted(r.log_id for r in jobs.run_site_alerts(*args).collect())
    assert found == list(range(found[0], found[0] + len(found)))


def test_extractions_stream_restart(spark, sf, tmp_path):
    src = tmp_path / "requests"
    pending = split_into(sf / "extraction_request.parquet", src, 3, first=1)
    state = str(tmp_path / "state")
    jobs.run_extractions(spark, str(src), str(sf), state, max_files=1)
    finish(pending)
    got = jobs.run_extractions(spark, str(src), str(sf), state, max_files=1)
    assert_same(rows_of(got), rows_of(queries.record_extractions(spark, str(sf), write=False)))


def test_grade_refresh_stream_batches(spark, sf, tmp_path):
    src = tmp_path / "samples"
    split_into(sf / "lab_sample.parquet", src, 3)
    got = jobs.run_grade_refresh(spark, str(src), str(sf), str(tmp_path / "state"), max_files=1)
    assert_same(rows_of(got), rows_of(queries.refresh_grades(spark, str(sf))))


def test_volume_anomaly_stream_batches(spark, sf, tmp_path):
    src = tmp_path / "events"
    pending = split_into(sf / "extraction_event.parquet", src, 3, first=2)
    state = str(tmp_path / "state")
    jobs.run_volume_anomalies(spark, str(src), state, max_files=1)
    finish(pending)
    got = jobs.run_volume_anomalies(spark, str(src), state, max_files=1)
    assert_same(rows_of(got), rows_of(queries.stream_volume_anomalies(spark, str(sf))))


def test_volume_anomaly_stream_in_any_reading_order(spark, data_dir, tmp_path):
    folder = data_dir / "odd"
    table = pq.read_table(folder / "extraction_event.parquet")
    events = tmp_path / "events"
    events.mkdir()
    order = [3, 0, 4, 2, 1]  # later events first, some batches in between
    for n, part in enumerate(order):
        pq.write_table(table.filter(pc.equal(pc.bit_wise_and(pc.shift_right(table["event_id"], 12), 7), part) if part < 4
                                    else pc.greater_equal(pc.bit_wise_and(pc.shift_right(table["event_id"], 12), 7), 4)),
                       events / f"part-{n}.parquet")
        time.sleep(0.05)
    got = jobs.run_volume_anomalies(spark, str(events), str(tmp_path / "state"), max_files=1)
    assert_same(rows_of(got), duck(folder, expected_sql("stream_volume_anomalies")))


def test_daily_production_streams_equal_rebuild(spark, sf, tmp_path):
    ev, sm = tmp_path / "events", tmp_path / "samples"
    split_into(sf / "extraction_event.parquet", ev, 2)
    split_into(sf / "lab_sample.parquet", sm, 2)
    got = jobs.run_daily_production(spark, str(ev), str(sm), str(tmp_path / "state"), max_files=1)
    cols = ["report_date", "site_id", "total_tonnes", "avg_grade"]
    assert_same(rows_of(got.select(*cols)),
                rows_of(queries.rebuild_production_daily(spark, str(sf)).select(*cols)))


def test_anomaly_summary_stream_restart(spark, sf, tmp_path):
    src = tmp_path / "log"
    pending = split_into(sf / "anomaly_log.parquet", src, 3, first=1)
    state = str(tmp_path / "state")
    jobs.run_anomaly_summary(spark, str(src), state, max_files=1)
    finish(pending)
    got = jobs.run_anomaly_summary(spark, str(src), state, max_files=1)
    from tests.compare import duck
    expected = duck(sf, "SELECT CAST(log_time AS DATE), anomaly_type, count(*) FROM anomaly_log GROUP BY 1, 2")
    assert_same(rows_of(got), expected)


def test_event_change_stream_restart(spark, sf, tmp_path):
    import pyarrow as pa

    import pyarrow.compute as pc

    arrow = pq.read_table(sf / "event_change.parquet")
    table = arrow.select(["statement_id", "submitted_at"]).to_pandas()
    first_time = table.groupby("statement_id")["submitted_at"].min()
    # statements in application order: NULL times first, then by time and id
    order = sorted(first_time.index, key=lambda s: (first_time.notna()[s],
                                                     first_time[s].value if first_time.notna()[s] else 0, s))
    n = len(order)
    thirds = [order[: n // 3], order[n // 3: 2 * n // 3], order[2 * n // 3:]]
    src = tmp_path / "changes"
    src.mkdir()
    pending = []
    for i, ids in enumerate(thirds):
        part = arrow.filter(pc.is_in(arrow["statement_id"], value_set=pa.array(ids, type=pa.int64())))
        target = src / f"part-{i:04d}.parquet"
        if i == 0:
            pq.write_table(part, target)
        else:
            pending.append((part, target))
    state = str(tmp_path / "state")
    jobs.run_event_changes(spark, str(src), str(sf), state, max_files=1)
    finish(pending)
    got = jobs.run_event_changes(spark, str(src), str(sf), state, max_files=1)
    assert_same(rows_of(got), rows_of(queries.apply_event_changes(spark, str(sf), write=False)))
