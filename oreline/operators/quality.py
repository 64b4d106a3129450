"""Loading and data quality: conform raw rows to the stored schema, list rule
breaks, find key and reference problems, collapse repeated deliveries.

Rules are evaluated as one array column per row (``array_compact`` of
``when(broken, rule)``), then exploded, so every table is scanned once.
Reference checks join against the id sets of the master tables; those hold
a few rows per site (hundreds to thousands in total, never growing with
events), so Spark broadcasts them by size. Fact-to-fact references (samples to events) are
shuffle joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oreline.functions.columns import blank_to_null, too_long
from oreline.schemas import EVENT_COLUMNS, FOREIGN_KEYS, PRIMARY_KEYS, SAMPLE_COLUMNS, TEXT_LIMITS, TONNES


def ids_of(master: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL ids of a master table."""
    out = master.select(F.col(column).alias(alias or column)).where(F.col(alias or column).isNotNull()).distinct()
    return out


def flag_known(df: DataFrame, column: str, master: DataFrame, master_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-NULL ``column`` value exists in the master table."""
    known = ids_of(master, master_column, column).withColumn(flag, F.lit(True))
    return df.join(known, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def rule_array(*rules: tuple[str, Column]) -> Column:
    """Names of the broken rules, in the order given."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def explode_rules(df: DataFrame, key: str, rules: Column) -> DataFrame:
    return (df.select(F.col(key), F.explode(rules).alias("rule"))
            .distinct())


def key_text(cols: list[str]) -> Column:
    """Primary key as text: parts joined by '|', NULL parts written 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


# ---- extraction requests ------------------------------------------------------

def conform_extraction_requests(requests: DataFrame) -> DataFrame:
    """Raw requests in the stored event shape, with the columns that failed to fit.

    Times are cut to whole seconds, tonnes rounded half away from zero to 3
    places (NULL and reported when they do not fit), empty text becomes NULL.
    """
    qty = F.col("quantity_tonnes").try_cast(TONNES)
    failed = F.col("quantity_tonnes").isNotNull() & qty.isNull()
    return requests.select(
        "request_seq",
        F.date_trunc("second", "submitted_at").cast(T.TimestampNTZType()).alias("submitted_at"),
        "site_id", "equip_id", "crew_id",
        F.date_trunc("second", "event_time").cast(T.TimestampNTZType()).alias("event_time"),
        qty.alias("quantity_tonnes"),
        blank_to_null("material_type").alias("material_type"),
        blank_to_null("recorded_by").alias("recorded_by"),
        F.when(failed, F.array(F.lit("quantity_tonnes"))).otherwise(F.array().cast("array<string>"))
        .alias("conform_errors"))


def request_rules(requests: DataFrame, sites: DataFrame, equipment: DataFrame, crew: DataFrame) -> DataFrame:
    """Requests with an array of the rules each breaks (repeats kept)."""
    df = flag_known(requests, "site_id", sites, "site_id", "site_known")
    df = flag_known(df, "equip_id", equipment, "equip_id", "equip_known")
    df = flag_known(df, "crew_id", crew, "crew_id", "crew_known")
    qty = F.col("quantity_tonnes")
    rules = rule_array(
        ("NEGATIVE_QUANTITY", F.coalesce(qty < 0, F.lit(False))),
        ("OVERFLOW_QUANTITY", qty.isNotNull() & qty.try_cast(TONNES).isNull()),
        ("NULL_SITE", F.col("site_id").isNull()),
        ("NULL_EQUIPMENT", F.col("equip_id").isNull()),
        ("NULL_CREW", F.col("crew_id").isNull()),
        ("UNKNOWN_SITE", F.col("site_id").isNotNull() & ~F.col("site_known")),
        ("UNKNOWN_EQUIPMENT", F.col("equip_id").isNotNull() & ~F.col("equip_known")),
        ("UNKNOWN_CREW", F.col("crew_id").isNotNull() & ~F.col("crew_known")),
        ("LONG_MATERIAL", too_long(blank_to_null("material_type"), 50)),
        ("LONG_RECORDER", too_long(blank_to_null("recorded_by"), 100)),
    )
    return df.withColumn("rules", rules)


def validate_extraction_requests(requests: DataFrame, sites: DataFrame, equipment: DataFrame,
                                 crew: DataFrame) -> DataFrame:
    """One row per (request_seq, broken rule)."""
    return explode_rules(request_rules(requests, sites, equipment, crew), "request_seq", F.col("rules"))


# ---- stored events and samples -----------------------------------------------

def event_rules() -> Column:
    return rule_array(
        ("NULL_SITE", F.col("site_id").isNull()),
        ("NULL_EQUIPMENT", F.col("equip_id").isNull()),
        ("NULL_CREW", F.col("crew_id").isNull()),
        ("NEGATIVE_QUANTITY", F.coalesce(F.col("quantity_tonnes") < 0, F.lit(False))),
        ("LONG_MATERIAL", too_long("material_type", 50)),
        ("LONG_RECORDER", too_long("recorded_by", 100)),
    )


def validate_extraction_events(events: DataFrame) -> DataFrame:
    """One row per (event_id, broken NOT NULL / CHECK / length rule)."""
    return explode_rules(events, "event_id", event_rules())


def sample_rules() -> Column:
    grade = F.col("assay_grade")
    return rule_array(
        ("NULL_EVENT", F.col("event_id").isNull()),
        ("GRADE_RANGE", F.coalesce((grade < 0) | (grade > 100), F.lit(False))),
        ("LONG_TECHNICIAN", too_long("lab_technician", 100)),
    )


def validate_lab_samples(samples: DataFrame) -> DataFrame:
    """One row per (sample_id, broken rule)."""
    return explode_rules(samples, "sample_id", sample_rules())


def dedupe(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key with its values and the number of copies delivered.

    Rows sharing a key are identical copies, so the values of any one row
    stand for all; aggregation is partial (map-side) before the shuffle.
    """
    rest = [c for c in columns if c != key]
    agg = df.groupBy(key).agg(F.first(F.struct(*rest)).alias("v"), F.count(F.lit(1)).alias("copies"))
    return agg.select(key, *[F.col("v").getField(c).alias(c) for c in rest], "copies")


def dedupe_extraction_events(events: DataFrame) -> DataFrame:
    return dedupe(events, "event_id", EVENT_COLUMNS)


def dedupe_lab_samples(samples: DataFrame) -> DataFrame:
    return dedupe(samples, "sample_id", SAMPLE_COLUMNS)


# ---- keys and references ------------------------------------------------------

#: Tables that grow with every event.
FACTS = {"extraction_event", "lab_sample"}


def spread_keys(table_name: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows of a large table dealt out by key over all shuffle partitions.

    Keys are so small that Spark would otherwise merge partitions until a task holds many millions of them.
    """
    if table_name not in FACTS:
        return df
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols)


def primary_key_problems(table_name: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """NULL and repeated keys of one table, with rows and distinct versions per key.

    Keys are counted first (only key columns shuffle); full rows are compared
    only for the repeated or NULL keys, found by a semi join.
    """
    keyed = df.withColumn("key_value", key_text(key_cols)).withColumn(
        "null_key", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols]))
    counts = (spread_keys(table_name, keyed.select("key_value", "null_key"), ["key_value"]).groupBy("key_value")
              .agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("null_key").cast("int")).alias("nk"))
              .where((F.col("rows") > 1) | (F.col("nk") == 1)))
    suspects = keyed.join(counts.select("key_value"), "key_value", "left_semi")
    versions = (suspects.drop("null_key").distinct().groupBy("key_value")
                .agg(F.count(F.lit(1)).alias("versions")))
    return (counts.join(versions, "key_value", "left")
            .select(F.lit(table_name).alias("table_name"), "key_value",
                    F.when(F.col("nk") == 1, F.lit("NULL_KEY")).otherwise(F.lit("DUPLICATE_KEY")).alias("problem"),
                    F.col("rows").cast("bigint"), F.col("versions").cast("bigint")))


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [primary_key_problems(name, tables[name], cols) for name, cols in PRIMARY_KEYS.items()
             if name in tables]
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(tables: dict[str, DataFrame], skip_children: tuple[str, ...] = ()) -> DataFrame:
    """One row per (child table, column, child key, missing id) for every declared reference."""
    parts = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        if child not in tables or parent not in tables or child in skip_children:
            continue
        parent_ids = tables[parent].select(F.col(parent_col).alias(column)).where(F.col(column).isNotNull())
        parent_ids = spread_keys(parent, parent_ids, [column]).distinct()
        orphans = (tables[child].where(F.col(column).isNotNull())
                   .join(parent_ids, column, "left_anti")
                   .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                           key_text(PRIMARY_KEYS[child]).alias("child_key"),
                           F.col(column).cast("bigint").alias("missing_id")))
        parts.append(orphans.distinct())
    return reduce(DataFrame.unionByName, parts)


def blocked_event_deletes(changes: DataFrame, samples: DataFrame) -> DataFrame:
    """Requested deletions of events that still have lab samples."""
    deletes = changes.where(F.col("op") == "DELETE").select("statement_id", "event_id").distinct()
    per_event = (samples.select("event_id", "sample_id")
                 .join(deletes.select("event_id").distinct(), "event_id", "left_semi")
                 .groupBy("event_id").agg(F.countDistinct("sample_id").alias("samples")))
    return deletes.join(per_event, "event_id", "inner").select("statement_id", "event_id", "samples")


# ---- master data and history --------------------------------------------------

def master_rules(sites: DataFrame, equipment: DataFrame, crew: DataFrame, holidays: DataFrame) -> dict[str, DataFrame]:
    """The rows of each master table with ``rules``, the declared rules that each breaks."""
    specs = {
        "mine_site": (sites, ["site_name"]),
        "equipment": (equipment, ["equip_name", "site_id"]),
        "crew": (crew, ["crew_name"]),
        "public_holidays": (holidays, []),
    }
    found = {}
    for name, (df, not_null) in specs.items():
        key = PRIMARY_KEYS[name]
        per_key = count_per_key(df, key)
        checks = [("NOT_NULL", reduce(lambda a, b: a | b,
                                       [(blank_to_null(c) if isinstance(df.schema[c].dataType, T.StringType)
                                         else F.col(c)).isNull() for c in not_null]))] if not_null else []
        checks.append(("PRIMARY_KEY", F.col(key[0]).isNull() | (F.col("_key_rows") > 1)))
        limits = TEXT_LIMITS[name]
        checks.append(("LENGTH", reduce(lambda a, b: a | b,
                                        [too_long(blank_to_null(c), n) for c, n in limits.items()])))
        if name == "equipment":
            per_key = flag_known(per_key, "site_id", sites, "site_id", "site_known")
            checks.append(("FOREIGN_KEY", F.col("site_id").isNotNull() & ~F.col("site_known")))
        found[name] = per_key.withColumn("rules", rule_array(*checks)).select(*df.columns, "rules")
    return found


def master_data_violations(ruled: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, rule) for every broken rule of the master tables."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), key_text(PRIMARY_KEYS[name]).alias("row_key"), F.explode("rules").alias("rule"))
        for name, df in ruled.items()]).distinct()


def set_aside_equipment(ruled: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Master tables in which a machine also breaks a rule if its site does."""
    fit = ruled["mine_site"].where(F.size("rules") == 0)
    machines = flag_known(ruled["equipment"], "site_id", fit, "site_id", "site_loaded")
    lost = F.col("site_id").isNotNull() & ~F.col("site_loaded") & ~F.array_contains("rules", "FOREIGN_KEY")
    rules = F.concat("rules", rule_array(("SITE_SET_ASIDE", lost)))
    return ruled | {"equipment": machines.withColumn("rules", rules).select(*ruled["equipment"].columns)}


def count_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Attach the number of rows sharing the key (master tables are small)."""
    return df.withColumn("_key_rows", F.count(F.lit(1)).over(Window.partitionBy(*key)))


def conformed_master(df: DataFrame, name: str) -> DataFrame:
    """A master table with empty text turned into NULL."""
    return df.select(*[blank_to_null(c).alias(c) if isinstance(df.schema[c].dataType, T.StringType)
                       else F.col(c) for c in df.columns])


def event_history_rules(events: DataFrame, sites: DataFrame, equipment: DataFrame, crew: DataFrame) -> DataFrame:
    """Stored events with the declared rules and references each breaks."""
    df = flag_known(events, "site_id", sites, "site_id", "site_known")
    df = flag_known(df, "equip_id", equipment, "equip_id", "equip_known")
    df = flag_known(df, "crew_id", crew, "crew_id", "crew_known")
    refs = rule_array(
        ("FK_SITE_ID", F.col("site_id").isNotNull() & ~F.col("site_known")),
        ("FK_EQUIP_ID", F.col("equip_id").isNotNull() & ~F.col("equip_known")),
        ("FK_CREW_ID", F.col("crew_id").isNotNull() & ~F.col("crew_known")),
    )
    return df.withColumn("rules", F.concat(event_rules(), refs)).select(*EVENT_COLUMNS, "rules")


def load_extraction_history(events: DataFrame, sites: DataFrame, equipment: DataFrame,
                            crew: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): clean events once each with their event_date,
    and the breaking rows (once each) with their rules."""
    ruled = event_history_rules(events, sites, equipment, crew).dropDuplicates(["event_id"])
    ok = ruled.where(F.size("rules") == 0).select(*EVENT_COLUMNS, F.to_date("event_time").alias("event_date"))
    bad = ruled.where(F.size("rules") > 0)
    return ok, bad


def data_quality_report(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Offending keys per (table, rule) across requests, stored rows and references.

    The event table's own rules and its three master references come from one
    pass (master ids are few), so the largest table is read for rules
    once, for key counts once and as the parent of samples once.
    """
    events = tables["extraction_event"]
    event_rules = explode_rules(event_history_rules(events, tables["mine_site"], tables["equipment"],
                                                    tables["crew"]), "event_id", F.col("rules"))
    parts = [
        validate_extraction_requests(requests, tables["mine_site"], tables["equipment"], tables["crew"])
        .select(F.lit("extraction_request").alias("table_name"), "rule", F.col("request_seq").cast("string").alias("k")),
        event_rules.select(F.lit("extraction_event").alias("table_name"), "rule",
                           key_text(["event_id"]).alias("k")),
        validate_lab_samples(tables["lab_sample"])
        .select(F.lit("lab_sample").alias("table_name"), "rule", F.col("sample_id").cast("string").alias("k")),
        check_foreign_keys(tables, skip_children=("extraction_event",))
        .select(F.col("child_table").alias("table_name"),
                F.concat(F.lit("FK_"), F.upper("child_column")).alias("rule"), F.col("child_key").alias("k")),
        check_primary_keys(tables)
        .select("table_name", F.col("problem").alias("rule"), F.col("key_value").alias("k")),
    ]
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "rule").agg(F.countDistinct("k").alias("rows")))


# Time columns filled with the clock when a load does not carry them.
CLOCK_DEFAULTS = {"event_time", "log_time", "created_at", "prediction_generated_at", "audit_time"}


def conform_table(df: DataFrame, schema: T.StructType, as_of) -> DataFrame:
    """Rows in a declared layout: each column cast to its declared type
    (decimals rounded half away from zero, times cut to whole seconds, empty
    text NULL); declared time columns the input lacks are filled with the
    clock, other missing columns are NULL. ``conform_errors`` names, in column
    order, the columns whose non-NULL value could not be held."""
    from oreline.functions.columns import as_of_literal

    present = set(df.columns)
    cols, errors = [], []
    for field in schema.fields:
        name, dtype = field.name, field.dataType
        if name not in present:
            value = as_of_literal(as_of) if name in CLOCK_DEFAULTS else F.lit(None)
            cols.append(value.cast(dtype).alias(name))
            continue
        src = F.col(name)
        if isinstance(dtype, T.StringType):
            value = blank_to_null(src.cast("string"))
        elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            value = F.date_trunc("second", src.try_cast(dtype)).cast(dtype)
        else:
            value = src.try_cast(dtype)
        cols.append(value.alias(name))
        errors.append(F.when(src.isNotNull() & value.isNull() & ~(src.cast("string") == F.lit("")), F.lit(name)))
    out = df.select(*cols, F.array_compact(F.array(*errors)).alias("conform_errors")) if errors \
        else df.select(*cols, F.array().cast("array<string>").alias("conform_errors"))
    return out
