"""Calendar expressions.

Timestamps are produced as TIMESTAMP_NTZ by pure arithmetic from the epoch, so
results do not depend on the session time zone: an epoch-millisecond value is
always read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def sas_epoch() -> Column:
    """Day zero of SAS dates, 1960-01-01."""
    return F.expr("DATE'1960-01-01'")


def from_epoch_millis(c: Column) -> Column:
    """Epoch milliseconds to a UTC TIMESTAMP_NTZ, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", c, epoch_ntz())


def from_epoch_whole_seconds(c: Column) -> Column:
    """Epoch milliseconds to a UTC TIMESTAMP_NTZ of whole seconds (floor of ts / 1000)."""
    return F.timestamp_add("SECOND", F.floor(c / 1000), epoch_ntz())


def hour_of(c: Column) -> Column:
    """Hour of day (0-23) of a timestamp as INT."""
    return F.hour(c).cast("int")


def calendar_parts(c: Column) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of a timestamp."""
    return {
        "hour": F.hour(c).cast("int"),
        "day": F.dayofmonth(c).cast("int"),
        "week": F.weekofyear(c).cast("int"),
        "month": F.month(c).cast("int"),
        "year": F.year(c).cast("int"),
    }


def weekday_name(c: Column) -> Column:
    """Full English day name, e.g. ``Sunday``."""
    return F.date_format(c, "EEEE")


def weekday_number(c: Column) -> Column:
    """Day of week counted from Sunday = 0 to Saturday = 6."""
    return (F.dayofweek(c) - 1).cast("int")


def from_sas_date(c: Column) -> Column:
    """SAS day number (days since 1960-01-01) to DATE, floor of the value.

    NULL and NaN give NULL (``floor(NaN)`` would otherwise be 0).
    """
    days = F.floor(F.when(~F.isnan(c), c)).try_cast("int")
    return F.date_add(sas_epoch(), days)


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return year * 12 + (month - 1)
