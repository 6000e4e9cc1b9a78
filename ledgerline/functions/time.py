"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts`` (epoch-aligned, any session zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``, computed from epoch days."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(c) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """UTC day of the week with Monday = 0 and Sunday = 6 (1970-01-01 was a Thursday)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)) + F.lit(3), F.lit(7)).cast("int")



def plus_one_hour(ts: Column | str) -> Column:
    """``ts`` plus one hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.make_dt_interval(hours=F.lit(1))
