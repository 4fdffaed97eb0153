"""Decoding of raw message values and tab-separated log lines into typed fields.

Each decoder returns a struct with the typed fields and a ``reason`` that is null for a
good record, so one pass both parses and quarantines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.times import parse_datetime

INT_RE = r"^\s*[0-9]+\s*$"
TRACK_FIELDS = 18  # positions 0..17 must exist; extra fields are ignored


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _int_field(text: Column) -> Column:
    return F.when(text.rlike(INT_RE), F.trim(text).try_cast("int"))


def order_fields(value) -> Column:
    """'area_id,order_id,amount,time' with trailing commas removed.

    Returns struct(area_id int, order_id int, amount int, order_time timestamp,
    time_text string, reason string); reason is null when the message is valid."""
    v = F.regexp_replace(_c(value), ",+$", "")
    parts = F.split(v, ",", -1)
    area, order, amount = (_int_field(F.get(parts, i)) for i in range(3))
    time_text = F.get(parts, 3)
    ts = parse_datetime(time_text)
    reason = (
        F.when(_c(value).isNull() | (F.length(v) == 0), F.lit("empty"))
        .when(F.size(parts) != 4, F.lit("field_count"))
        .when(area.isNull() | order.isNull() | amount.isNull(), F.lit("bad_integer"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    return F.struct(
        area.alias("area_id"),
        order.alias("order_id"),
        amount.alias("amount"),
        ts.alias("order_time"),
        time_text.alias("time_text"),
        reason.alias("reason"),
    )


def visit_fields(value) -> Column:
    """'time,guid,url' with exactly three fields, a strict time and a non-empty guid.

    Returns struct(time_text, guid, url, visit_time timestamp, reason)."""
    parts = F.split(_c(value), ",", -1)
    time_text, guid, url = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ts = parse_datetime(time_text)
    reason = (
        F.when(_c(value).isNull() | (F.length(_c(value)) == 0), F.lit("empty"))
        .when(F.size(parts) != 3, F.lit("field_count"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(F.length(guid) == 0, F.lit("empty_guid"))
    )
    return F.struct(
        time_text.alias("time_text"),
        guid.alias("guid"),
        url.alias("url"),
        ts.alias("visit_time"),
        reason.alias("reason"),
    )


def message_words(value) -> Column:
    """Words of a message split on single spaces, empty pieces dropped, case kept."""
    return F.filter(F.split(F.coalesce(_c(value), F.lit("")), " ", -1), lambda w: F.length(w) > 0)


def track_line_fields(line) -> Column:
    """A tab-separated hit line: trailing tabs removed, fields by position.

    Returns struct(hit_id, url, guid, session_id, track_time_text, track_time, n_fields,
    reason) with reason null for a good line. A good line is not blank, has at least 18
    fields, a non-empty url (field 1) and a valid 'yyyy-MM-dd HH:mm:ss' field 17."""
    stripped = F.regexp_replace(_c(line), "\t+$", "")
    parts = F.split(stripped, "\t", -1)
    n = F.size(parts)
    url = F.get(parts, 1)
    tt = F.get(parts, 17)
    ts = parse_datetime(tt)
    blank = stripped.rlike(r"^\s*$")
    reason = (
        F.when(blank, F.lit("blank"))
        .when(n < TRACK_FIELDS, F.lit("too_few_fields"))
        .when(F.length(url) == 0, F.lit("empty_url"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    return F.struct(
        F.get(parts, 0).alias("hit_id"),
        url.alias("url"),
        F.get(parts, 5).alias("guid"),
        F.get(parts, 10).alias("session_id"),
        tt.alias("track_time_text"),
        ts.alias("track_time"),
        blank.alias("blank"),
        n.alias("n_fields"),
        reason.alias("reason"),
    )
