"""Date arithmetic on ``timestamp_ntz`` that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``months_between`` are avoided because they convert to a time-zone-aware
timestamp, which shifts wall-clock times that fall in a daylight-saving gap.
"""

import os
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    make_dt_interval,
    month,
    struct,
    trunc,
    year,
)

# Lets a scheduler set the run date (YYYY-MM-DD) that all jobs in a run treat as today.
RUN_DATE_ENV_VAR = "TILLWORKS_RUN_DATE"


def get_configured_run_date(run_date: date | None = None) -> date | None:
    """Return ``run_date``, falling back to the date in ``RUN_DATE_ENV_VAR``, or None if neither is set."""
    env_value = os.environ.get(RUN_DATE_ENV_VAR)
    return run_date or (date.fromisoformat(env_value) if env_value else None)


def resolve_run_date(run_date: date | None = None) -> date:
    """Return the date from ``get_configured_run_date``, defaulting to today."""
    return get_configured_run_date(run_date) or date.today()


def day_start(day: date | None = None) -> Column:
    """Return midnight at the start of ``day``, which defaults to the date from ``resolve_run_date``."""
    return lit(resolve_run_date(day)).cast("timestamp_ntz")


def in_last_days(timestamp_col: str, days: int, run_date: date | None = None) -> Column:
    """Check whether the timestamp is strictly after midnight ``days`` days before the run date. Future times match."""
    return col(timestamp_col) > day_start(run_date) - make_dt_interval(lit(days))


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp to its calendar date."""
    return col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return trunc(day_of(timestamp_col), "month").cast("timestamp_ntz")


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to midnight on the Monday of its week."""
    return trunc(day_of(timestamp_col), "week").cast("timestamp_ntz")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def month_index(timestamp_col: str) -> Column:
    """Return a sequential month number, so that subtracting two gives the difference in calendar months."""
    return year(timestamp_col) * 12 + month(timestamp_col)


def whole_years_between(start_col: str, end_col: str) -> Column:
    """Count the full years between two timestamps. For example, 2020-02-29 to 2023-02-28 is 2."""

    def position_in_year(timestamp_col: str) -> Column:
        time_of_day = col(timestamp_col) - day_of(timestamp_col).cast("timestamp_ntz")
        return struct(
            month(timestamp_col).alias("month"),
            F.day(timestamp_col).alias("day"),
            time_of_day.alias("time"),
        )

    is_before_anniversary = position_in_year(end_col) < position_in_year(start_col)
    return year(end_col) - year(start_col) - is_before_anniversary.cast("int")
