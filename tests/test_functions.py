"""Column functions on small hand-made rows, including the tricky cases."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from aerolap.functions import (
    band_order, calendar_columns, clean_truncate, city_name, clock_minute, delay_band,
    is_us_holiday, local_timestamp, local_to_utc, minutes_between, recurring_holiday_id,
    roll_overnight, total_delay_int, us_holiday_name,
)


def one_col(spark, values, type_="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_clock_minute_edge_readings(spark):
    values = [558.0, 5.0, 0.0, 2400.0, 2430.0, 1275.0, 2500.0, -5.0, None, 2359.9, float("nan")]
    got = [r[0] for r in one_col(spark, values).select(clock_minute(F.col("x"))).collect()]
    assert got == [358, 5, 0, 0, 30, None, None, None, None, 1439, None]


def test_overnight_roll_and_duration(spark):
    df = spark.createDataFrame([(dt.date(2021, 5, 1), 2330.0, 115.0), (dt.date(2021, 5, 1), 1000.0, 1000.0),
                                (dt.date(2021, 5, 1), None, 1000.0)], "d date, dep double, arr double")
    dep = local_timestamp(F.col("d"), clock_minute(F.col("dep")))
    arr = roll_overnight(dep, local_timestamp(F.col("d"), clock_minute(F.col("arr"))))
    got = df.select(arr.alias("a"), minutes_between(dep, arr).alias("m")).collect()
    assert got[0]["a"] == dt.datetime(2021, 5, 2, 1, 15) and got[0]["m"] == 105
    assert got[1]["m"] == 0
    assert got[2]["m"] is None


def test_local_to_utc_repeated_and_skipped_hours(spark):
    rows = [(dt.datetime(2021, 11, 7, 1, 30), "America/New_York"),
            (dt.datetime(2021, 3, 14, 2, 30), "America/New_York"),
            (dt.datetime(2021, 7, 1, 10, 0), "America/Chicago"),
            (dt.datetime(2021, 7, 1, 10, 0), None)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, zone string")
    got = [r[0] for r in df.select(local_to_utc(F.col("ts"), F.col("zone"))).collect()]
    assert got == [dt.datetime(2021, 11, 7, 6, 30), dt.datetime(2021, 3, 14, 7, 30),
                   dt.datetime(2021, 7, 1, 15, 0), None]


def test_local_to_utc_agrees_with_zoneinfo_over_many_times(spark):
    from zoneinfo import ZoneInfo

    zones = ["America/New_York", "America/Chicago", "America/Denver", "America/Phoenix",
             "America/Los_Angeles", "America/Anchorage", "Pacific/Honolulu"]
    stamps = [dt.datetime(y, m, d, h, mi) for y in (2011, 2016, 2021) for m, d in ((3, 13), (3, 14), (11, 6), (11, 7))
              for h in range(0, 4) for mi in (0, 30)]
    rows = [(s, z) for s in stamps for z in zones]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, zone string")
    got = df.select("ts", "zone", local_to_utc(F.col("ts"), F.col("zone")).alias("u")).collect()
    for r in got:
        local = r["ts"].replace(tzinfo=ZoneInfo(r["zone"]), fold=1)  # standard time in a repeated hour
        naive = r["ts"]
        # a skipped time moves forward by the gap
        back = local.astimezone(dt.timezone.utc).astimezone(ZoneInfo(r["zone"])).replace(tzinfo=None)
        if back != naive:
            local = r["ts"].replace(tzinfo=ZoneInfo(r["zone"]), fold=0)
        want = local.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert r["u"] == want, (r["ts"], r["zone"])


def test_delay_bands_boundaries(spark):
    values = [0, 1, 15, 16, 60, 61, 180, 181, None, -30]
    df = one_col(spark, values, "int")
    got = df.select(delay_band(F.col("x")), band_order(F.col("x"))).collect()
    assert [r[0] for r in got] == ["A tiempo", "Leve", "Leve", "Moderado", "Moderado", "Fuerte", "Fuerte",
                                   "Crítico", None, "A tiempo"]
    assert [r[1] for r in got] == [1, 2, 2, 3, 3, 4, 4, 5, None, 1]


def test_total_delay_truncates_and_zero_fills(spark):
    df = spark.createDataFrame([(37.0, 29.0), (None, None), (-7.0, -17.0), (1.9, -0.9)], "a double, b double")
    got = [r[0] for r in df.select(total_delay_int(F.col("a"), F.col("b"))).collect()]
    assert got == [66, 0, -24, 1]


@pytest.mark.parametrize("day, iso, sunday", [
    (dt.date(2011, 1, 1), 52, 1), (dt.date(2011, 12, 1), 48, 49),
    (dt.date(2012, 12, 31), 1, 53), (dt.date(2000, 12, 31), 52, 54),
])
def test_week_numbers(spark, day, iso, sunday):
    df = spark.createDataFrame([(day,)], "d date")
    cols = calendar_columns(F.col("d"))
    r = df.select(cols["iso_week"], cols["sunday_week"], cols["day_name"], cols["month_name"]).first()
    assert (r[0], r[1]) == (iso, sunday)


def test_names_are_full_english(spark):
    df = spark.createDataFrame([(dt.date(2011, 12, 1),)], "d date")
    cols = calendar_columns(F.col("d"))
    r = df.select(cols["day_name"], cols["month_name"], cols["weekday"], cols["year_month"]).first()
    assert tuple(r) == ("Thursday", "December", 4, dt.date(2011, 12, 1))


def test_us_holidays_fixed_floating_and_observed(spark):
    days = {
        dt.date(2021, 11, 25): "Thanksgiving",
        dt.date(2021, 7, 5): "Independence Day (observed)",
        dt.date(2021, 12, 31): "New Year's Day (observed)",
        dt.date(2021, 6, 18): "Juneteenth (observed)",
        dt.date(2020, 6, 19): None,
        dt.date(2019, 1, 21): "Martin Luther King Jr. Day",
        dt.date(2019, 5, 27): "Memorial Day",
        dt.date(2019, 9, 2): "Labor Day",
        dt.date(2019, 10, 14): "Columbus Day",
        dt.date(2019, 2, 18): "Washington's Birthday",
        dt.date(2017, 1, 2): "New Year's Day (observed)",
        dt.date(2019, 3, 5): None,
    }
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r[0]: (r[1], r[2]) for r in df.select("d", us_holiday_name(F.col("d")), is_us_holiday(F.col("d"))).collect()}
    for d, name in days.items():
        assert got[d] == (name, name is not None), d


def test_us_holidays_match_rule_based_calendar(spark):
    """Every day of 2010-2022 against a calendar computed here from the published rules."""
    import calendar as cal

    def nth(year, month, weekday, n):
        days = [d for d in range(1, cal.monthrange(year, month)[1] + 1) if dt.date(year, month, d).weekday() == weekday]
        return dt.date(year, month, days[n] if n >= 0 else days[-1])

    want = {}
    for y in range(2009, 2024):
        for m, d, name, first in [(1, 1, "New Year's Day", None), (6, 19, "Juneteenth", 2021),
                                  (7, 4, "Independence Day", None), (11, 11, "Veterans Day", None),
                                  (12, 25, "Christmas Day", None)]:
            if first and y < first:
                continue
            h = dt.date(y, m, d)
            want[h] = name
            if h.weekday() == 5:
                want[h - dt.timedelta(days=1)] = name + " (observed)"
            if h.weekday() == 6:
                want[h + dt.timedelta(days=1)] = name + " (observed)"
        want[nth(y, 1, 0, 2)] = "Martin Luther King Jr. Day"
        want[nth(y, 2, 0, 2)] = "Washington's Birthday"
        want[nth(y, 5, 0, -1)] = "Memorial Day"
        want[nth(y, 9, 0, 0)] = "Labor Day"
        want[nth(y, 10, 0, 1)] = "Columbus Day"
        want[nth(y, 11, 3, 3)] = "Thanksgiving"
    df = spark.range(0, 13 * 366).select(F.date_add(F.lit(dt.date(2010, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r[0]: r[1] for r in df.select("d", us_holiday_name(F.col("d"))).collect()}
    for d, name in got.items():
        assert name == want.get(d), d


def test_recurring_holiday_ids(spark):
    df = spark.createDataFrame([(dt.date(2011, 12, 25),), (dt.date(2011, 7, 4),), (dt.date(2015, 1, 1),)], "d date")
    assert [r[0] for r in df.select(recurring_holiday_id(F.col("d"))).collect()] == [8, None, 1]


def test_text_cleaning(spark):
    long_name = "x" * 120
    df = spark.createDataFrame([("\tAA ",), (long_name,), (None,), ("NA",)], "s string")
    got = [r[0] for r in df.select(clean_truncate(F.col("s"), 100)).collect()]
    assert got == ["AA", "x" * 100, None, "NA"]
    df2 = spark.createDataFrame([("Dallas/Fort Worth, TX",), ("Guam",)], "s string")
    assert [r[0] for r in df2.select(city_name(F.col("s"))).collect()] == ["Dallas/Fort Worth", "Guam"]


def test_delay_band_parity_puts_missing_in_last_band(spark):
    got = [r[0] for r in one_col(spark, [None, 3], "int").select(delay_band(F.col("x"), parity=True)).collect()]
    assert got == ["Crítico", "Leve"]


def test_parity_rollover_across_zones(spark):
    """ATL 10:00 to ORD 09:55: the local-clock rule adds a day; the default does not."""
    from aerolap.operators.timezones import with_utc_flight_times

    df = spark.createDataFrame([(dt.date(2021, 5, 3), 1000.0, 955.0, "America/New_York", "America/Chicago")],
                               "fecha date, DEP_TIME double, ARR_TIME double, origin_zone string, dest_zone string")
    assert with_utc_flight_times(df).first()["elapsed_minutes"] == 55
    assert with_utc_flight_times(df, parity=True).first()["elapsed_minutes"] == 1495


def test_day_offsets_give_the_times_of_conversions(spark):
    from aerolap.operators.timezones import lookup_offsets, with_utc_flight_times

    names = ["America/New_York", "America/Phoenix", "Europe/London", "Pacific/Apia"]
    days = ["2011-01-01", "2011-12-30", "2015-03-07", "2015-03-08", "2015-10-25", "2015-11-01", "2015-11-02", "2021-12-31"]
    clocks = [None, 30.0, 130.0, 230.0, 1215.0, 2330.0, 2561.0]
    df = spark.createDataFrame(
        [(dt.date.fromisoformat(d), *rest) for d, *rest in itertools.product(days, clocks, clocks, [*names, None], [*names, None])],
        "fecha date, DEP_TIME double, ARR_TIME double, origin_zone string, dest_zone string")
    zones = spark.createDataFrame([(z,) for z in names], "zone string")
    both = with_utc_flight_times(with_utc_flight_times(lookup_offsets(df, zones)), prefix="sum_", offsets=True).localCheckpoint()
    assert both.count() == df.count() and both.where("elapsed_minutes IS NOT NULL").count() > 2500
    for name in ("dep_utc", "arr_utc", "elapsed_minutes"):
        assert both.where(~F.col(name).eqNullSafe(F.col(f"sum_{name}"))).count() == 0
