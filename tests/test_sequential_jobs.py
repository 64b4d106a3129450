"""Order-dependent jobs against step-by-step brute-force versions."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oreline.plans import queries
from oreline.schemas import EVENT_COLUMNS
from oreline.sources.tables import Tables
from tests.compare import assert_same, norm, rows_of

DAY_SUMMARY = """
WITH e AS (SELECT DISTINCT * FROM extraction_event WHERE CAST(event_time AS DATE) = DATE '{day}'),
s AS (SELECT DISTINCT * FROM lab_sample WHERE assay_grade IS NULL OR assay_grade BETWEEN 0 AND 100),
p AS (SELECT e.site_id, e.quantity_tonnes, s.assay_grade FROM e LEFT JOIN s ON s.event_id = e.event_id),
g AS (SELECT site_id, coalesce(sum(quantity_tonnes), 0) AS t, CAST(sum(assay_grade) * 10000 AS HUGEINT) AS gs,
             count(assay_grade) AS gn FROM p GROUP BY site_id)
SELECT DATE '{day}', site_id, CAST(t AS DECIMAL(14,3)),
       CASE WHEN gn = 0 THEN CAST(0 AS DECIMAL(6,4))
            ELSE CAST(CAST((2 * gs + gn) // (2 * gn) AS DECIMAL(20,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(6,4)) END,
       TIMESTAMP '{clock}'
FROM g
"""

FORECAST = """
WITH r AS (SELECT site_id, total_tonnes, row_number() OVER (PARTITION BY site_id ORDER BY report_date DESC) AS i
           FROM summary),
k AS (SELECT * FROM r WHERE i <= 14),
n AS (SELECT site_id, count(*) AS n, count(total_tonnes) AS nn FROM k GROUP BY site_id),
w AS (SELECT k.site_id, n.n, n.nn, CAST(sum(k.total_tonnes * (n.n - k.i + 1)) * 1000 AS HUGEINT) AS ws
      FROM k JOIN n USING (site_id) GROUP BY 1, 2, 3)
SELECT site_id, CASE WHEN nn < n THEN NULL ELSE
       CAST(CAST(sign(ws) * ((2 * abs(ws) + n * (n + 1) // 2) // (n * (n + 1))) AS DECIMAL(20,0))
            * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(14,3)) END AS v
FROM w
"""


def replay_nights(folder, first: dt.date, last: dt.date):
    con = duckdb.connect()
    for t in ["extraction_event", "lab_sample", "production_daily", "forecast_7day"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder / (t + '.parquet')}')")
    con.execute("CREATE TABLE summary AS SELECT * FROM production_daily")
    con.execute("CREATE TABLE fc AS SELECT * FROM forecast_7day")
    night = first
    while night <= last:
        clock = dt.datetime.combine(night, dt.time(6))
        day = night - dt.timedelta(days=1)
        con.execute(f"DELETE FROM summary WHERE report_date = DATE '{day}'")
        con.execute("INSERT INTO summary " + DAY_SUMMARY.format(day=day, clock=clock))
        con.execute("CREATE OR REPLACE TABLE v AS " + FORECAST)
        con.execute(f"DELETE FROM fc WHERE site_id IN (SELECT site_id FROM v) AND forecast_date > DATE '{night}'")
        con.execute(f"""INSERT INTO fc SELECT CAST(DATE '{night}' + CAST(d.range AS INTEGER) AS DATE), v.site_id, v.v,
                        TIMESTAMP '{clock}' FROM v, range(1, 8) d""")
        night += dt.timedelta(days=1)
    return con.execute("SELECT * FROM fc").fetchall()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_nightly_cycle_replay_equals_night_by_night(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    got = queries.nightly_cycle_replay(spark, str(folder), write=False)
    assert_same(rows_of(got), replay_nights(folder, dt.date(2025, 11, 1), dt.date(2025, 11, 15)))


def apply_statements(folder, trail: list | None = None, refusals: dict | None = None, versions: list | None = None):
    """Statement-by-statement application, as the change trigger would do it.

    ``trail`` collects (statement_id, status, row_id) audit entries in order;
    ``refusals`` maps refused statement ids to their first reason, and ``versions``
    collects [event_id, version, valid_from, valid_to, statement_id, image].
    """
    trail = [] if trail is None else trail
    refusals = {} if refusals is None else refusals
    events = pd.read_parquet(folder / "extraction_event.parquet").drop_duplicates()
    table = {int(r.event_id): r for r in events.itertuples(index=False)}
    changes = pd.read_parquet(folder / "event_change.parquet").drop_duplicates()
    sampled = set(pd.read_parquet(folder / "lab_sample.parquet")["event_id"].dropna().astype(int))
    sites = set(pd.read_parquet(folder / "mine_site.parquet")["site_id"].dropna().astype(int))
    equip = set(pd.read_parquet(folder / "equipment.parquet")["equip_id"].dropna().astype(int))
    crews = set(pd.read_parquet(folder / "crew.parquet")["crew_id"].dropna().astype(int))
    holidays = set(pd.read_parquet(folder / "public_holidays.parquet")["holiday_date"].dropna())
    cols = ["event_id", "site_id", "equip_id", "crew_id", "event_time", "quantity_tonnes", "material_type",
            "sample_id", "recorded_by"]
    stmts = changes.groupby("statement_id").agg(submitted_at=("submitted_at", "min"), op=("op", "min")).reset_index()
    stmts["nulls_first"] = stmts["submitted_at"].notna()
    stmts = stmts.sort_values(["nulls_first", "submitted_at", "statement_id"])

    def ref(v, known):
        return v is None or pd.isna(v) or int(v) in known

    def bad(r):
        nulls = any(pd.isna(getattr(r, c)) for c in ["site_id", "equip_id", "crew_id"])
        unknown = not (ref(r.site_id, sites) and ref(r.equip_id, equip) and ref(r.crew_id, crews))
        neg = not pd.isna(r.quantity_tonnes) and r.quantity_tonnes < 0
        long = ((isinstance(r.material_type, str) and len(r.material_type.encode()) > 50)
                or (isinstance(r.recorded_by, str) and len(r.recorded_by.encode()) > 100))
        return nulls or unknown or neg or long

    def first_reason(rows):
        checks = []
        for r in rows:
            exists = int(r.event_id) in table
            relevant = r.op == "INSERT" or (r.op == "UPDATE" and exists)
            checks.append({
                "DUPLICATE_KEY": r.op == "INSERT" and exists,
                "NOT_NULL": relevant and any(pd.isna(getattr(r, c)) for c in ["site_id", "equip_id", "crew_id"]),
                "UNKNOWN_REFERENCE": relevant and not (ref(r.site_id, sites) and ref(r.equip_id, equip)
                                                       and ref(r.crew_id, crews)),
                "NEGATIVE_QUANTITY": relevant and not pd.isna(r.quantity_tonnes) and r.quantity_tonnes < 0,
                "TOO_LONG": relevant and ((isinstance(r.material_type, str) and len(r.material_type.encode()) > 50)
                                          or (isinstance(r.recorded_by, str) and len(r.recorded_by.encode()) > 100)),
                "HAS_SAMPLES": r.op == "DELETE" and exists and int(r.event_id) in sampled,
            })
        for reason in ["DUPLICATE_KEY", "NOT_NULL", "UNKNOWN_REFERENCE", "NEGATIVE_QUANTITY", "TOO_LONG",
                       "HAS_SAMPLES"]:
            if any(c[reason] for c in checks):
                return reason
        return None

    newest = {i: [i, 1, None, None, None, r] for i, r in table.items()}
    versions = [] if versions is None else versions
    versions += newest.values()
    for st in stmts.itertuples(index=False):
        rows = list(changes[changes.statement_id == st.statement_id].itertuples(index=False))
        ts = st.submitted_at
        if pd.isna(ts) or ts.weekday() < 5 or ts.date() in holidays:
            trail.append((st.statement_id, "DENIED", None))
            refusals[st.statement_id] = "GATE_CLOSED"
            continue
        if len({r.event_id for r in rows}) < len(rows):
            refusals[st.statement_id] = "REPEATED_ID"
            continue
        reason = first_reason(rows)
        if reason:
            refusals[st.statement_id] = reason
            continue
        touched = sum(1 for r in rows if r.op == "INSERT" or int(r.event_id) in table)
        trail.append((st.statement_id, "ALLOWED", f"rows={touched}"))
        for r in rows:
            exists = int(r.event_id) in table
            if exists:
                newest[int(r.event_id)][3] = st.submitted_at
            if r.op == "INSERT" or (r.op == "UPDATE" and exists):
                number = newest[int(r.event_id)][1] + 1 if int(r.event_id) in newest else 1
                newest[int(r.event_id)] = [int(r.event_id), number, st.submitted_at, None, st.statement_id, r]
                versions.append(newest[int(r.event_id)])
                table[int(r.event_id)] = tuple(getattr(r, c) for c in cols)
            elif r.op == "DELETE" and exists:
                del table[int(r.event_id)]
    out = []
    for v in table.values():
        out.append(tuple(None if (x is None or (not isinstance(x, str) and pd.isna(x))) else
                         (x.to_pydatetime() if isinstance(x, pd.Timestamp) else
                          (int(x) if isinstance(x, float) and x == int(x) else x)) for x in v))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_apply_event_changes_equals_statement_by_statement(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    expected = apply_statements(folder)
    got = rows_of(queries.apply_event_changes(spark, str(folder), write=False))
    assert_same(got, expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_event_versions_equal_statement_by_statement(spark, data_dir, folder_name):
    folder, expected = data_dir / folder_name, []
    apply_statements(folder, versions=expected)
    got = queries.event_versions(spark, str(folder)).collect()
    assert_same([(r.event_id, r.version, r.valid_from, r.valid_to, r.statement_id, r.recorded_by) for r in got],
                [(*v[:5], v[5].recorded_by) for v in expected])
    valid = [tuple(getattr(r, c) for c in EVENT_COLUMNS) for r in got if r.valid_to is None]
    assert_same(valid, rows_of(queries.apply_event_changes(spark, str(folder), write=False)))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_month_end_restatement_equals_brute_force(spark, data_dir, folder_name):
    folder, versions = data_dir / folder_name, []
    apply_statements(folder, versions=versions)
    samples = pd.read_parquet(folder / "lab_sample.parquet").drop_duplicates("sample_id")
    by_event = {int(e): list(g.itertuples(index=False)) for e, g in samples.groupby("event_id")}
    found = {}
    for event, _, start, end, _, image in versions:
        if pd.isna(image.event_time):
            continue
        month = image.event_time.date().replace(day=1)
        closing = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1) + dt.timedelta(days=5), dt.time())
        for kind, valid in enumerate([(start is None or start <= closing) and (end is None or end > closing), end is None]):
            if valid:
                tonnes, grades = found.setdefault((month, int(image.site_id)), ([Decimal(0)] * 2, ([], [])))
                tonnes[kind] += 0 if pd.isna(image.quantity_tonnes) else image.quantity_tonnes
                grades[kind].extend(s.assay_grade for s in by_event.get(event, []) if not pd.isna(s.assay_grade) and 0 <= s.assay_grade <= 100
                                    and (kind or s.received_time <= closing))

    def mean(grades):
        return (sum(grades) / len(grades) if grades else Decimal(0)).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    expected = [(*key, *tonnes, *map(mean, grades)) for key, (tonnes, grades) in found.items()]
    assert_same(rows_of(queries.month_end_restatement(spark, str(folder))), expected)


@pytest.mark.parametrize("folder_name", ["odd"])
def test_backed_out_user_leaves_no_trace(spark, data_dir, tmp_path, folder_name):
    folder, store = data_dir / folder_name, str(tmp_path / "store")
    changes = pd.read_parquet(folder / "event_change.parquet")
    mine = set(changes.statement_id[changes.username.str.lower() == "ops_admin"])
    others = tmp_path / "others"
    others.mkdir()
    for table in folder.glob("*.parquet"):
        (others / table.name).symlink_to(table)
    (others / "event_change.parquet").unlink()
    table = pq.read_table(folder / "event_change.parquet")
    pq.write_table(table.filter([s not in mine for s in table["statement_id"].to_pylist()]), others / "event_change.parquet")
    with_all, without = ({tuple(map(norm, r)) for r in apply_statements(f)} for f in (folder, others))
    got = queries.back_out_user(spark, str(folder), store=store).collect()
    kept = {r[0] for r in without}
    expected = {(*r, None) for r in without - with_all} | {(r[0], "REMOVED") for r in with_all if r[0] not in kept}
    assert {(norm(r.event_id), "REMOVED") if r.outcome == "REMOVED" else (*(norm(r[c]) for c in EVENT_COLUMNS), None) for r in got} == expected
    before = {r[0] for r in with_all}
    assert {norm(r.event_id) for r in got if r.outcome == "RESTORED"} == {r[0] for r in without if r[0] not in before}
    stored = Tables(spark, store)
    assert {tuple(map(norm, r)) for r in rows_of(stored.events)} == without
    days = {d for r in with_all ^ without if r[4] for d in [r[4][1][:10]]}
    fresh = queries.rebuild_production_daily(spark, store, write=False).where(F.to_date("report_date").cast("string").isin(list(days)))
    assert_same(rows_of(stored.production_daily.where(F.col("report_date").cast("string").isin(list(days)))), rows_of(fresh))
    assert queries.back_out_user(spark, str(folder), username="nobody").count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01"])
def test_stream_event_changes_equals_batch(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    batch = rows_of(queries.apply_event_changes(spark, str(folder), write=False))
    assert_same(rows_of(queries.stream_event_changes(spark, str(folder))), batch)


def test_decimal_normalisation_helper():
    from tests.compare import norm

    assert norm(Decimal("1.500")) == norm(Decimal("1.5"))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_audit_trail_and_refusals_equal_statement_by_statement(spark, data_dir, folder_name):
    folder = data_dir / folder_name
    trail, refusals = [], {}
    apply_statements(folder, trail, refusals)
    audit = queries.statement_audit(spark, str(folder), write=False).orderBy("audit_id").collect()
    assert [(r.statement_id, r.status, r.row_id) for r in audit] == trail
    assert [r.audit_id for r in audit] == list(range(4000, 4000 + len(trail)))
    refused = {r.statement_id: r.reason for r in queries.refused_statements(spark, str(folder)).collect()}
    assert refused == refusals
    recent = [r.audit_id for r in queries.recent_audit(spark, str(folder)).collect()]
    newest_first = sorted(audit, key=lambda r: (r.audit_time is None, r.audit_time or dt.datetime.min, r.audit_id),
                          reverse=True)
    assert recent == [r.audit_id for r in newest_first][:50]
