"""Time stamps without a zone, handled without consulting the session's zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time stamp, as written.

    Built from the calendar date and the clock fields, so daylight-saving
    changes of the session's time zone can neither merge nor reorder two
    distinct time stamps.
    """
    day = F.unix_date(ts.cast("date")).cast("long")
    clock = F.hour(ts).cast("long") * 3_600 + F.minute(ts).cast("long") * 60
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return day * MICROS_PER_DAY + clock * 1_000_000 + seconds


def us_date_time(text: Column) -> Column:
    """A zone-less time stamp from text like ``'1/6/2023 9:05'`` (month/day/year
    hour:minute), or null when the text has another form or impossible fields."""
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
    part = [F.regexp_extract(text, pattern, i) for i in range(1, 6)]
    matched = text.rlike(pattern)
    return F.when(
        matched,
        F.try_make_timestamp_ntz(
            part[2].cast("int"), part[0].cast("int"), part[1].cast("int"),
            part[3].cast("int"), part[4].cast("int"), F.lit(0),
        ),
    )
