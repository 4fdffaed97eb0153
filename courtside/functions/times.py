"""Time text parsing, conversions, calendar fields, period bounds, shifts and durations.

All functions are Spark expressions. Times are read in the session time zone, which the
jobs set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
COMPACT_PATTERN = "yyyyMMddHHmmssSSS"

# Units accepted by shift_time, mapped to Spark's timestampadd units.
SHIFT_UNITS = {
    "years": "YEAR",
    "months": "MONTH",
    "weeks": "WEEK",
    "days": "DAY",
    "hours": "HOUR",
    "minutes": "MINUTE",
    "seconds": "SECOND",
    "milliseconds": "MILLISECOND",
}
# Microseconds per unit for durations.
DURATION_MICROS = {
    "days": 86_400_000_000,
    "hours": 3_600_000_000,
    "minutes": 60_000_000,
    "seconds": 1_000_000,
    "milliseconds": 1_000,
}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_datetime(text) -> Column:
    """Strict 'yyyy-MM-dd HH:mm:ss' to timestamp; null for any other text or invalid date."""
    t = _c(text)
    return F.when(t.rlike(DATETIME_RE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_date(text) -> Column:
    """Strict 'yyyy-MM-dd' to date; null otherwise (30 February included)."""
    t = _c(text)
    return F.when(t.rlike(DATE_RE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))


def to_compact(ts) -> Column:
    """Timestamp to the 17-digit layout yyyyMMddHHmmssSSS."""
    return F.date_format(_c(ts), COMPACT_PATTERN)


def from_compact(text) -> Column:
    """17-digit yyyyMMddHHmmssSSS text back to a timestamp.

    Spark formats this layout but does not parse adjacent digit fields with a fraction,
    so a '.' is put before the milliseconds first."""
    t = _c(text)
    fixed = F.concat(F.substring(t, 1, 14), F.lit("."), F.substring(t, 15, 3))
    return F.when(t.rlike(r"^\d{17}$"), F.try_to_timestamp(fixed, F.lit("yyyyMMddHHmmss.SSS")))


def parse_mixed_time(text) -> Column:
    """One timestamp from any of the layouts seen in visit logs, or null.

    The first layout that fits the whole text wins: 'yyyy-MM-dd HH:mm:ss', with '.SSS'
    or ':SSS' milliseconds, 'yyyy-MM-dd', 'EEE MMM dd HH:mm:ss zzz yyyy' (English
    names), 13-digit epoch milliseconds, 10-digit epoch seconds."""
    t = _c(text)
    ms_dot = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
    ms_colon = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{3}$"
    unix_style = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [A-Za-z]{1,5} \d{4}$"
    return (
        F.when(t.rlike(DATETIME_RE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(t.rlike(ms_dot), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))
        .when(t.rlike(ms_colon), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss:SSS")))
        .when(t.rlike(DATE_RE), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
        # Spark cannot parse day names, so the 'EEE ' part is cut before parsing and then
        # checked against the date as written, whatever its zone.
        .when(t.rlike(unix_style), _with_day_name(t))
        .when(t.rlike(r"^\d{13}$"), F.timestamp_millis(t.cast("bigint")))
        .when(t.rlike(r"^\d{10}$"), F.timestamp_seconds(t.cast("bigint")))
    )


def _with_day_name(t: Column) -> Column:
    ts = F.try_to_timestamp(F.substring(t, 5, 1 << 30), F.lit("MMM dd HH:mm:ss zzz yyyy"))
    written = F.try_to_timestamp(F.concat(F.substring(t, 5, 6), F.substring(t, -5, 5)), F.lit("MMM dd yyyy"))
    return F.when(F.date_format(written, "EEE") == F.substring(t, 1, 3), ts)


def day_of_week(d) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_c(d))


def week_of_month(d) -> Column:
    """Week of the month with weeks starting on Sunday, as a US calendar counts them."""
    d = _c(d)
    return (F.floor((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "MM")) - 2) / 7) + 1).cast("int")


def week_of_year(d) -> Column:
    """US calendar week: weeks run Sunday to Saturday and week 1 holds 1 January.

    The week's Saturday decides the year, so the last days of December can be week 1."""
    d = _c(d)
    saturday = F.date_add(d, 7 - F.dayofweek(d))
    return (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int")


def week_monday(d) -> Column:
    """The Monday on or before d (a Sunday maps to the Monday six days before)."""
    d = _c(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def shift_time(ts, unit: str, amount: int) -> Column:
    """Moves a timestamp by ``amount`` units; month and year shifts clamp to month end."""
    if unit not in SHIFT_UNITS:
        raise ValueError(f"unknown unit {unit!r}; use one of {sorted(SHIFT_UNITS)}")
    return F.timestamp_add(SHIFT_UNITS[unit], F.lit(int(amount)), _c(ts))


def duration(end, start, unit: str = "minutes", scale: int = 3) -> Column:
    """Signed gap end - start in ``unit``, rounded half to even; milliseconds unrounded."""
    if unit not in DURATION_MICROS:
        raise ValueError(f"unknown unit {unit!r}; use one of {sorted(DURATION_MICROS)}")
    micros = (F.unix_micros(_c(end)) - F.unix_micros(_c(start))).cast("double")
    value = micros / F.lit(float(DURATION_MICROS[unit]))
    return value if unit == "milliseconds" else F.bround(value, scale)
