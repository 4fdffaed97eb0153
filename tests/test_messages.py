import datetime as dt

import pytest


def test_mixed_time_layouts(spark):
    from courtside.functions.times import parse_mixed_time

    # Time texts made up for the test, including invalid dates and unsupported layouts.
    cases = {
        "2028-02-29 10:11:12": dt.datetime(2028, 2, 29, 10, 11, 12),
        "2028-02-29 10:11:12.345": dt.datetime(2028, 2, 29, 10, 11, 12, 345000),
        "2028-02-29 10:11:12:345": dt.datetime(2028, 2, 29, 10, 11, 12, 345000),
        "2028-02-29": dt.datetime(2028, 2, 29),
        "Tue Feb 29 10:11:12 UTC 2028": dt.datetime(2028, 2, 29, 10, 11, 12),
        "Wed Feb 29 10:11:12 UTC 2028": None,
        "Thu Jan 06 20:00:00 PST 2028": dt.datetime(2028, 1, 7, 4),
        "1830247872000": dt.datetime.fromtimestamp(1830247872, dt.timezone.utc).replace(tzinfo=None),
        "1830247872": dt.datetime.fromtimestamp(1830247872, dt.timezone.utc).replace(tzinfo=None),
        "2028/02/29 10:11:12": None,
        "20280229101112345": None,
        "2027-02-29": None,
        "2027-02-30 00:00:00": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.t for r in df.select("raw", parse_mixed_time("raw").alias("t")).collect()}
    assert got == cases


def test_calendar_examples(spark):
    from courtside.functions.times import week_of_month, week_of_year, week_monday

    df = spark.createDataFrame([(dt.date(2018, 10, 13),), (dt.date(2018, 12, 31),), (dt.date(2019, 1, 5),),
                                (dt.date(2019, 1, 6),), (dt.date(2027, 12, 31),), (dt.date(2019, 1, 9),)], "d date")
    got = {r.d: (r.wy, r.wm, r.mon) for r in df.select("d", week_of_year("d").alias("wy"), week_of_month("d").alias("wm"),
                                                      week_monday("d").alias("mon")).collect()}
    assert got[dt.date(2018, 10, 13)][:2] == (41, 2)
    assert got[dt.date(2018, 12, 31)][:2] == (1, 6)
    assert got[dt.date(2019, 1, 5)][:2] == (1, 1)
    assert got[dt.date(2019, 1, 6)][:2] == (2, 2)
    assert got[dt.date(2027, 12, 31)][0] == 1
    assert got[dt.date(2019, 1, 9)][2] == dt.date(2019, 1, 7)
    assert got[dt.date(2019, 1, 6)][2] == dt.date(2018, 12, 31)


def test_shift_units_and_clamping(spark):
    from courtside.functions.times import shift_time

    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5, 0),), (dt.datetime(2028, 2, 29, 0, 0),)], "t timestamp")
    minus_month = [r.s for r in df.select(shift_time("t", "months", -1).alias("s")).collect()]
    plus_year = [r.s for r in df.select(shift_time("t", "years", 1).alias("s")).collect()]
    assert minus_month[0] == dt.datetime(2018, 11, 30, 5, 0)
    assert plus_year[1] == dt.datetime(2029, 2, 28)
    ms = df.select(shift_time("t", "milliseconds", 1500).alias("s")).first().s
    assert ms == dt.datetime(2018, 12, 31, 5, 0, 1, 500000)
    with pytest.raises(ValueError):
        shift_time("t", "fortnights", 1)


def test_lag_units(spark):
    from courtside.functions.times import duration

    df = spark.createDataFrame([(dt.datetime(2028, 1, 1, 0, 0, 0), dt.datetime(2028, 1, 1, 2, 0, 40))], "s timestamp, e timestamp")
    r = df.select(duration("e", "s", "hours").alias("h"), duration("e", "s", "milliseconds").alias("ms"),
                  duration("s", "e", "minutes").alias("neg")).first()
    assert r.h == 2.011 and r.ms == 7240000.0 and r.neg == -120.667
