"""The whole operating cycle against its steps done one by one outside Spark."""

import datetime as dt

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oreline.plans import expected_sql, queries
from oreline.schemas import EVENT_COLUMNS
from oreline.sources.tables import Tables
from tests.compare import TABLES, assert_same, rows_of
from tests.test_sequential_jobs import DAY_SUMMARY, FORECAST, apply_statements
from tests.test_writes import contents

CLOCK = dt.datetime(2025, 11, 15, 12)


def operate(folder, work):
    """Events, summary and forecasts after all requests and statements, as a connection with those tables."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT DISTINCT * FROM read_parquet('{folder / (t + '.parquet')}')")
        (work / f"{t}.parquet").symlink_to(folder / f"{t}.parquet")
    con.execute("CREATE TABLE before AS SELECT * FROM extraction_event")
    con.execute("CREATE TABLE calls AS " + expected_sql("record_extractions").strip().rstrip(";"))
    con.execute("""INSERT INTO extraction_event
        SELECT DISTINCT c.event_id, r.site_id, r.equip_id, r.crew_id, date_trunc('second', r.event_time),
               CAST(r.quantity_tonnes AS DECIMAL(12,3)), nullif(r.material_type, ''), NULL, nullif(r.recorded_by, '')
        FROM calls c JOIN extraction_request r USING (request_seq) WHERE c.status = 'ACCEPTED'""")
    (work / "extraction_event.parquet").unlink()
    con.execute(f"COPY extraction_event TO '{work / 'extraction_event.parquet'}' (FORMAT parquet)")
    schema = pq.read_schema(folder / "extraction_event.parquet")
    after = [dict(zip(EVENT_COLUMNS, row)) for row in apply_statements(work)]
    con.register("applied", pa.Table.from_pylist(after, schema=schema))
    con.execute("CREATE OR REPLACE TABLE extraction_event AS SELECT * FROM before LIMIT 0")
    con.execute("INSERT INTO extraction_event SELECT * FROM applied")
    days = con.execute("""SELECT DISTINCT CAST(event_time AS DATE) FROM (
        (FROM before EXCEPT FROM extraction_event) UNION ALL (FROM extraction_event EXCEPT FROM before)) WHERE event_time IS NOT NULL""").fetchall()
    con.execute("CREATE TABLE summary AS SELECT * FROM production_daily")
    for (day,) in days:
        con.execute(f"DELETE FROM summary WHERE report_date = DATE '{day}'")
        con.execute("INSERT INTO summary " + DAY_SUMMARY.format(day=day, clock=CLOCK))
    con.execute("CREATE TABLE v AS " + FORECAST)
    con.execute("DELETE FROM forecast_7day WHERE site_id IN (SELECT site_id FROM v) AND forecast_date > DATE '2025-11-15'")
    con.execute(f"INSERT INTO forecast_7day SELECT DATE '2025-11-15' + CAST(d.range AS INTEGER), v.site_id, v.v, TIMESTAMP '{CLOCK}' FROM v, range(1, 8) d")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_operations_equal_their_steps_and_run_once(spark, data_dir, tmp_path, folder_name):
    (tmp_path / "work").mkdir()
    folder, store = data_dir / folder_name, str(tmp_path / "store")
    con = operate(folder, tmp_path / "work")
    got = rows_of(queries.run_operations(spark, str(folder), store=store))
    assert_same(got, con.execute("""SELECT coalesce(report_date, forecast_date), coalesce(s.site_id, f.site_id), total_tonnes, avg_grade, predicted_tonnes
        FROM summary s FULL JOIN forecast_7day f ON s.report_date = f.forecast_date AND s.site_id = f.site_id""").fetchall())
    assert_same(rows_of(Tables(spark, store).events), con.execute("FROM extraction_event").fetchall())
    files = contents(store)
    assert_same(rows_of(queries.run_operations(spark, str(folder), store=store)), got)
    assert contents(store) == files
    trend = queries.production_trend(spark, store)  # any job can read the store
    assert trend.count() == con.execute("SELECT count(*) FROM summary WHERE report_date >= DATE '2025-10-16'").fetchone()[0]
