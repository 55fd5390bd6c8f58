"""Helpers for the sales calendar and the date formats used by the feeds.

A sales week ends on a Wednesday and is loaded on the following Thursday. All functions are independent of the
system locale and time zone.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    expr,
    find_in_set,
    lit,
    next_day,
    regexp_replace,
    substring,
    translate,
    weekday,
    when,
)

from larder.functions.casts import matches

# Month abbreviations used in week labels such as 03-Mar-21.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEK_LABEL_PATTERN = rf"[0-9]{{2}}-({'|'.join(MONTHS)})-[0-9]{{2}}"

# Exactly 52 weeks, so that year-over-year comparisons fall on the same weekday.
DAYS_IN_SALES_YEAR = 364

# Report timestamps use day/month/year hour:minute, with optional leading zeros.
REPORT_TIME_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})"
)


def week_of_run(run_date: date) -> date:
    """Return the end date of the week that a weekly job processes, which is the day before ``run_date``."""
    return run_date - timedelta(days=1)


def weekly_run_dates(start_date: date, end_date: date) -> list[date]:
    """Return all Thursdays from ``start_date`` to ``end_date``, inclusive."""
    first_thursday = start_date + timedelta(
        days=(calendar.THURSDAY - start_date.weekday()) % 7
    )
    return [
        first_thursday + timedelta(days=offset)
        for offset in range(0, (end_date - first_thursday).days + 1, 7)
    ]


def label_of_week(week: date) -> str:
    """Format a Python date as a week label, matching ``week_label``."""
    return f"{week.day:02d}-{MONTHS[week.month - 1]}-{week.year % 100:02d}"


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` predicate over ``dates`` that supports partition pruning.

    ``isin`` would convert each date to a Java type that mishandles very early dates, such as mistyped years.
    """
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def week_label(week: Column) -> Column:
    """Format a date column as a week label such as ``07-Apr-21``."""
    return date_format(week, "dd-MMM-yy")


def week_ending(day: Column) -> Column:
    """Return the Wednesday on or after ``day``."""
    return next_day(date_sub(day, 1), "Wed")


def week_of_label(label: Column) -> Column:
    """Parse a week label as a Wednesday in 2000-2099, returning null for any other weekday or format."""
    month = find_in_set(substring(label, 4, 3), lit(",".join(MONTHS))).cast("string")
    year = concat(lit("20"), substring(label, 8, 2))
    iso_date = when(
        matches(label, WEEK_LABEL_PATTERN),
        concat_ws("-", year, month, substring(label, 1, 2)),
    )
    parsed_date = iso_date.try_cast("date")
    return when(weekday(parsed_date) == int(calendar.WEDNESDAY), parsed_date)


def report_time(text: Column) -> Column:
    """A day-first time such as ``4/5/2021 9:05`` as a timestamp without zone; null if there is none."""
    iso_timestamp = regexp_replace(text, REPORT_TIME_PATTERN, "$3-$2-$1 $4:$5:00")
    return when(
        matches(text, REPORT_TIME_PATTERN), iso_timestamp.try_cast("timestamp_ntz")
    )


def format_folder_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a portable folder name such as ``2021-05-26T16-00-00``."""
    return translate(timestamp.cast("string"), " :", "T-")


def run_calendar(run_date: Column) -> dict[str, Column]:
    """Return columns for a run date, the previous and next day, its sales week and that week's Thursday load date."""
    week = week_ending(run_date)
    return {
        "ds": run_date,
        "yesterday_ds": date_sub(run_date, 1),
        "tomorrow_ds": date_add(run_date, 1),
        "week_end": week,
        "week_label": week_label(week),
        "weekly_run_date": date_add(week, 1),
    }
