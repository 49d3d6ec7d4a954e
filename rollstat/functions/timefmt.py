"""Epoch, hour and calendar conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def hour_floor(epoch_seconds: Column) -> Column:
    """Start of the UTC hour containing ``epoch_seconds``, as epoch seconds (BIGINT)."""
    return (F.floor(epoch_seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR).cast("bigint")


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour_of_day(epoch_seconds: Column) -> Column:
    return (F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def hour_label(hour_start: Column) -> Column:
    """``yyyy-MM-dd HH:00:00`` for an hour start in epoch seconds (UTC)."""
    return F.concat(utc_date(hour_start).cast("string"), F.lit(" "),
                    F.lpad(utc_hour_of_day(hour_start).cast("string"), 2, "0"), F.lit(":00:00"))


def calendar_parts(hour_start: Column) -> dict[str, Column]:
    """Integer ``year, month, day, hour`` of an hour start in epoch seconds (UTC)."""
    date = utc_date(hour_start)
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date),
            "hour": utc_hour_of_day(hour_start)}


def landing_hour(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The UTC hour start named by partition strings (leading zeros ignored), as a timestamp."""
    date = F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY
                               + hour.cast("int") * SECONDS_PER_HOUR)


def two_decimals(value: Column) -> Column:
    """Two decimals with comma thousands separators, rounded half to even (``1,234.50``)."""
    return F.format_number(value, 2)
