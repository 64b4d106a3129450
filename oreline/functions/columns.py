"""Column helpers: exact decimal rounding, text rules, the calendar gate and the
anomaly message. Everything stays a JVM-side expression (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed audit and anomaly texts.
VOLUME_DEVIATION = "VOLUME_DEVIATION"
DENIED_DETAILS = "DML operations are not allowed today (weekday/holiday)"
ALLOWED_DETAILS = "DML operation completed successfully"
EVENT_TABLE_NAME = "EXTRACTION_EVENT"
DENIED_OPERATION = "BATCH_CHECK"
ALLOWED_OPERATION = "DML"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(value: dt.datetime | str) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def parse_day(value: dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def as_of_literal(as_of: dt.datetime | str) -> Column:
    """The report clock as a zone-free timestamp literal."""
    return F.lit(parse_time(as_of)).cast(T.TimestampNTZType())


def date_literal(day: dt.date | str) -> Column:
    return F.lit(parse_day(day)).cast(T.DateType())


def today_of(as_of: dt.datetime | str) -> dt.date:
    return parse_time(as_of).date()


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-free timestamp literal."""
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast(T.TimestampNTZType())


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp (NULL stays NULL)."""
    return F.to_date(_col(ts))


def blank_to_null(c: Column | str) -> Column:
    """Empty text is stored as NULL; any other text is kept as given."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def too_long(c: Column | str, limit: int) -> Column:
    """True when text exceeds ``limit`` UTF-8 bytes (NULL and empty text pass)."""
    return F.coalesce(F.octet_length(_col(c)) > F.lit(limit), F.lit(False))


def idiv(a: Column, b: Column) -> Column:
    """Exact integral division (``a div b``) of decimals or integers; a long."""
    return F.call_function("div", a, b)


def round_ratio_half_up(num: Column, den: Column, scale: int, result: T.DecimalType) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Integral division of scaled values avoids rounding the quotient twice.
    ``den`` must be positive; NULL or non-positive ``den`` gives NULL, as does a
    value that does not fit ``result``.
    """
    factor = F.lit(10 ** scale).cast(T.DecimalType(20, 0))
    units = idiv(F.abs(num) * factor * F.lit(2) + den, den * F.lit(2))
    signed = F.when(num < 0, -units).otherwise(units).cast(T.DecimalType(38, 0))
    value = (signed / factor).try_cast(result)
    return F.when(den > 0, value)


def deviation_details(abs_gap_times_n: Column, window_sum: Column) -> Column:
    """The anomaly message for a deviation of ``|q*n - S| / S * 100`` percent.

    The percentage is rounded half up to two places and printed six characters
    wide (blank padded on the left), or as ``######`` once it reaches 100.
    """
    pct = round_ratio_half_up(abs_gap_times_n * F.lit(100), window_sum, 2, T.DecimalType(38, 2))
    text = F.when(pct >= F.lit(100), F.lit("######")).otherwise(
        F.lpad(pct.cast(T.DecimalType(38, 2)).cast("string"), 6, " "))
    return F.concat(F.lit("Deviation "), text, F.lit("% from 7-day avg"))


def deviation_pct(quantity: Column, window_sum: Column, window_count: Column) -> Column:
    """|q - mean| / mean * 100 as a double, from the exact window sum and count."""
    gap = F.abs(quantity * window_count - window_sum)
    return (gap.cast("double") * F.lit(100.0)) / window_sum.cast("double")


def breaks_30pct(quantity: Column, window_sum: Column, window_count: Column) -> Column:
    """The volume rule without division: mean > 0 and |q - mean| / mean > 30%.

    With S = window sum and n = count, that is S > 0 and 10 * |q*n - S| > 3 * S.
    NULL quantity never breaks it.
    """
    gap = F.abs(quantity * window_count - window_sum)
    rule = (window_sum > 0) & (gap * F.lit(10) > window_sum * F.lit(3))
    return F.coalesce(quantity.isNotNull() & rule, F.lit(False))


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(day) >= F.lit(5)


def gate_reason(submitted_at: Column, is_holiday: Column) -> Column:
    """Why the change calendar refuses a submission, or NULL when it allows it.

    Changes are allowed on Saturdays and Sundays that are not public holidays;
    a missing submission time is refused.
    """
    day = F.to_date(submitted_at)
    return (F.when(submitted_at.isNull(), F.lit("NO_TIME"))
            .when(~is_weekend(day), F.lit("WEEKDAY"))
            .when(F.coalesce(is_holiday, F.lit(False)), F.lit("HOLIDAY")))
