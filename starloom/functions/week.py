"""Parse check-in entries and opening hours into hour-of-week indices: 0 is Monday 0:00, 167 is Sunday 23:00."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import let

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
SHORT_WEEKDAYS = [day[:3] for day in WEEKDAYS]
HOURS_PER_WEEK = 168
MINUTES_PER_DAY = 1440

_HOUR_PATTERN = "(?:[01]?[0-9]|2[0-3])"
_TIME_PATTERN = f"{_HOUR_PATTERN}:[0-5]?[0-9]"
CHECKIN_ENTRY_PATTERN = (
    rf"\A(?:{'|'.join(SHORT_WEEKDAYS)})-{_HOUR_PATTERN}:[0-9]{{1,9}}\z"
)
OPENING_PERIOD_PATTERN = (
    rf"\A(?:{'|'.join(WEEKDAYS)}) {_TIME_PATTERN}-{_TIME_PATTERN}\z"
)


def is_checkin_entry(entry: Column) -> Column:
    """Check whether an entry matches the weekday-hour:count format, such as 'Fri-18:4'."""
    return entry.rlike(CHECKIN_ENTRY_PATTERN)


def parse_checkin_hour(entry: Column) -> Column:
    """Extract the hour of the week from a valid check-in entry."""
    day = F.array_position(F.lit(SHORT_WEEKDAYS), F.substring_index(entry, "-", 1)) - 1
    hour = F.substring_index(F.substring_index(entry, ":", 1), "-", -1).try_cast("int")
    return (day * 24 + hour).cast("int")


def parse_checkin_count(entry: Column) -> Column:
    """Extract the check-in count from a valid entry."""
    return F.substring_index(entry, ":", -1).try_cast("bigint")


def open_hours(periods: Column | str) -> Column:
    """Return the hours of the week that overlap any valid opening period, such as 'Friday 18:0-2:0'.

    The end time is exclusive and rolls over to the next day if it is at or before the start time.
    """
    valid = F.filter(periods, lambda period: period.rlike(OPENING_PERIOD_PATTERN))
    return F.array_distinct(
        F.flatten(
            F.transform(
                valid, lambda period: let(F.split(period, "[ :-]"), _to_hours_of_week)
            )
        )
    )


def _to_hours_of_week(parts: Column) -> Column:
    day = F.array_position(F.lit(WEEKDAYS), parts[0]) - 1
    start_minute = parts[1].cast("int") * 60 + parts[2].cast("int")
    end_minute = parts[3].cast("int") * 60 + parts[4].cast("int")
    last_minute = start_minute + F.pmod(end_minute - start_minute - 1, MINUTES_PER_DAY)
    hours = F.sequence(F.floor(start_minute / 60), F.floor(last_minute / 60))
    return F.transform(
        hours, lambda hour: F.pmod(day * 24 + hour, HOURS_PER_WEEK).cast("int")
    )
