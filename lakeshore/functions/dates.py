"""Reading calendar dates out of the free-text ``time`` key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day layouts that staged files use for ``time``.
DAY_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
]

# An hourly reading: an ISO day, a space and a valid hour and minute.
HOURLY_PATTERN = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d$"


def daily_date(time: Column) -> Column:
    """Date of a day-only time text in any of the day layouts, null unless it
    is a valid calendar date."""
    return F.coalesce(*[F.when(time.rlike(p), F.try_to_date(time, fmt)) for p, fmt in DAY_LAYOUTS])


def hourly_date(time: Column) -> Column:
    """Day of an hourly time text (yyyy-mm-dd HH:MM), null unless the date and
    the hour are valid."""
    return F.when(time.rlike(HOURLY_PATTERN), F.try_to_date(F.substring(time, 1, 10), "yyyy-MM-dd"))


def reading_date(time: Column) -> Column:
    """Date of a daily or hourly time text, null for anything else."""
    return F.coalesce(daily_date(time), hourly_date(time))


_ISO = r"^(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2}))?$"


def iso_timestamp(text: Column) -> Column:
    """yyyy-mm-ddTHH:MM:SS, or yyyy-mm-dd at midnight, as timestamp_ntz; null for any
    other text."""
    part = lambda i: F.regexp_extract(text, _ISO, i)
    clock = lambda i: F.when(part(4) != "", part(i)).otherwise(F.lit("0"))
    ts = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        clock(5).cast("int"), clock(6).cast("int"), clock(7).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(_ISO), ts)
