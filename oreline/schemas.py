"""Declared table layouts, text limits and shared constants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The reporting clock used when a caller gives none: a Saturday noon.
DEFAULT_AS_OF = dt.datetime(2025, 11, 15, 12, 0, 0)

# Byte limits (UTF-8) of the declared text columns, per table.
TEXT_LIMITS = {
    "mine_site": {"site_name": 100, "location": 100},
    "equipment": {"equip_name": 100, "equip_type": 50, "status": 20},
    "crew": {"crew_name": 100, "shift": 20},
    "public_holidays": {"description": 200},
    "extraction_event": {"material_type": 50, "recorded_by": 100},
    "lab_sample": {"lab_technician": 100},
    "anomaly_log": {"anomaly_type": 50, "details": 4000},
    "audit_log": {"username": 100, "operation": 20, "table_name": 100, "row_id": 200,
                  "status": 20, "details": 4000},
}

# Primary keys of the stored tables.
PRIMARY_KEYS = {
    "mine_site": ["site_id"],
    "equipment": ["equip_id"],
    "crew": ["crew_id"],
    "public_holidays": ["holiday_date"],
    "extraction_event": ["event_id"],
    "lab_sample": ["sample_id"],
    "anomaly_log": ["log_id"],
    "production_daily": ["report_date", "site_id"],
    "forecast_7day": ["forecast_date", "site_id"],
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("equipment", "site_id", "mine_site", "site_id"),
    ("extraction_event", "site_id", "mine_site", "site_id"),
    ("extraction_event", "equip_id", "equipment", "equip_id"),
    ("extraction_event", "crew_id", "crew", "crew_id"),
    ("lab_sample", "event_id", "extraction_event", "event_id"),
    ("production_daily", "site_id", "mine_site", "site_id"),
    ("forecast_7day", "site_id", "mine_site", "site_id"),
]

# First ids handed out by each id series when a table is empty.
FIRST_IDS = {"extraction_event": 1000, "lab_sample": 5000, "anomaly_log": 9000, "audit_log": 4000}

EVENT_COLUMNS = ["event_id", "site_id", "equip_id", "crew_id", "event_time", "quantity_tonnes",
                 "material_type", "sample_id", "recorded_by"]
SAMPLE_COLUMNS = ["sample_id", "event_id", "assay_grade", "moisture_pct", "received_time",
                  "lab_technician"]
DAILY_COLUMNS = ["report_date", "site_id", "total_tonnes", "avg_grade", "created_at"]
FORECAST_COLUMNS = ["forecast_date", "site_id", "predicted_tonnes", "prediction_generated_at"]
ANOMALY_COLUMNS = ["log_id", "event_id", "log_time", "anomaly_type", "details"]
AUDIT_COLUMNS = ["audit_id", "audit_time", "username", "operation", "table_name", "row_id",
                 "status", "details"]

TONNES = T.DecimalType(12, 3)
DAILY_TONNES = T.DecimalType(14, 3)
GRADE = T.DecimalType(6, 4)

EXTRACTION_EVENT = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("equip_id", T.LongType()),
    T.StructField("crew_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("quantity_tonnes", TONNES),
    T.StructField("material_type", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("recorded_by", T.StringType()),
])

PRODUCTION_DAILY = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("total_tonnes", DAILY_TONNES),
    T.StructField("avg_grade", GRADE),
    T.StructField("created_at", T.TimestampNTZType()),
])

FORECAST_7DAY = T.StructType([
    T.StructField("forecast_date", T.DateType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("predicted_tonnes", DAILY_TONNES),
    T.StructField("prediction_generated_at", T.TimestampNTZType()),
])

ANOMALY_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("log_time", T.TimestampNTZType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("details", T.StringType()),
])

AUDIT_LOG = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("audit_time", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("details", T.StringType()),
])
