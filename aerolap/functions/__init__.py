"""Column expressions: every function takes and returns ``Column`` and stays JVM-side."""

from aerolap.functions.bands import (
    BAND_NAMES, DELAY_BANDS, band_order, delay_band, total_delay, total_delay_int,
)
from aerolap.functions.calendar import (
    DAY_NAMES, MONTH_NAMES, calendar_columns, day_name, iso_week, iso_weekday,
    month_name, sunday_week, year_month,
)
from aerolap.functions.clocks import (
    clock_minute, flight_date, local_timestamp, minutes_between, nan_to_null,
    roll_overnight, truncate_int, valid_clock,
)
from aerolap.functions.holidays import (
    RECURRING_HOLIDAYS, is_us_holiday, recurring_holiday_id, recurring_holidays_frame,
    us_holiday_name,
)
from aerolap.functions.text import city_name, clean_truncate, strip_whitespace
from aerolap.functions.zones import local_to_utc

__all__ = [
    "BAND_NAMES", "DAY_NAMES", "DELAY_BANDS", "MONTH_NAMES", "RECURRING_HOLIDAYS",
    "band_order", "calendar_columns", "city_name", "clean_truncate", "clock_minute",
    "day_name", "delay_band", "flight_date", "is_us_holiday", "iso_week", "iso_weekday",
    "local_timestamp", "local_to_utc", "minutes_between", "month_name", "nan_to_null",
    "recurring_holiday_id", "recurring_holidays_frame", "roll_overnight",
    "strip_whitespace", "sunday_week", "total_delay", "total_delay_int", "truncate_int",
    "us_holiday_name", "valid_clock", "year_month",
]
