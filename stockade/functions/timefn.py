"""Time literals.

Tables hold UTC wall-clock timestamps without zone, so every literal is a
``timestamp_ntz``.  Cutoffs are computed once on the driver from the job's
``as_of`` argument and enter the plan as constants, which lets Parquet skip
row groups by their min/max statistics.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType


def ts_lit(value: datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast(TimestampNTZType())


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast(DateType())


def day_start(value: datetime) -> datetime:
    """Midnight at the start of ``value``'s date."""
    return datetime.combine(value.date(), time())


def minus_calendar_years(value: datetime, years: int = 1) -> datetime:
    """``value`` minus whole calendar years; 29 February falls back to the 28th."""
    try:
        return value.replace(year=value.year - years)
    except ValueError:
        return value.replace(year=value.year - years, day=28)


def days(n: float) -> timedelta:
    return timedelta(days=n)
