"""Date and time expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: str | datetime) -> Column:
    """A wall-clock timestamp literal (timestamp_ntz)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str | datetime) -> Column:
    """The date of a wall-clock timestamp literal."""
    return F.to_date(ts_lit(value))


def month_start(ts: Column) -> Column:
    """First instant of the month of ``ts`` as timestamp_ntz."""
    return F.date_trunc("month", ts).cast("timestamp_ntz")


def midnight(d: Column) -> Column:
    """A date at midnight as timestamp_ntz."""
    return d.cast("timestamp_ntz")


def week_label(ts: Column) -> Column:
    """'<year>-W<ww>' where week 1 starts on 1 January: (day-of-year - 1) div 7 + 1."""
    week = F.floor((F.dayofyear(ts) - 1) / 7) + 1
    return F.format_string("%d-W%02d", F.year(ts), week.cast("int"))


def timestamp_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', plus '.' and the fraction without trailing zeros when non-zero."""
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
                    F.when(frac != F.lit(""), F.concat(F.lit("."), frac)).otherwise(F.lit("")))
