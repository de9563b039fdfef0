"""Default reporting period and date ranges for jobs."""

from __future__ import annotations

from datetime import date

START = date(2023, 1, 1)
AS_OF = date(2024, 6, 30)

# Balance files begin shortly before the period, so that its first day has a balance.
BALANCE_FILES_START = date(2022, 12, 20)

# Dates of the last three weekly runs.
WEEKLY_RUNS = (date(2024, 6, 16), date(2024, 6, 23), AS_OF)

# Weekly runs that also load the manual files.
MANUAL_RUNS = (AS_OF,)

# Date of the run preceding WEEKLY_RUNS, and the last delivery date before table cleanup.
LAST_RUN = date(2024, 6, 9)
CLEANUP_DAY = date(2024, 6, 16)

NEW_YEAR = date(2024, 1, 1)

# Lookback window of a routine run, in days.
LOOK_BACK_DAYS = 30

# Maximum date difference, in days, between two records of the same payment.
POSTING_DAYS = 3


def get_period_defaults(today: date) -> dict:
    """Map each default to its value for a run on ``today``, covering last year and year to date."""
    start = date(today.year - 1, 1, 1)
    return {
        START: start,
        AS_OF: today,
        BALANCE_FILES_START: start - (START - BALANCE_FILES_START),
        WEEKLY_RUNS: (today,),
        MANUAL_RUNS: (),
        LAST_RUN: today,
        CLEANUP_DAY: today,
        NEW_YEAR: date(today.year, 1, 1),
    }


def check_period(start: date, end: date) -> None:
    """Raise ``ValueError`` if the period ends before it starts."""
    if end < start:
        raise ValueError(f"The period ends on {end}, before its start on {start}")
