"""Date expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Funding dates before this instant are placeholders from the early years of
# the platform; the posting date stands in for them.
FUNDED_DATE_CUTOFF = "2006-04-19 00:00:00"

# First day of every calendar-based report.
CALENDAR_START = "2006-06-01"

# Status of a loan that completed funding (compared exactly, case matters).
FUNDED = "funded"


def ts(value: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def day(value: str) -> Column:
    """A date literal."""
    return F.lit(value).cast("date")


def funded_on(
    funded_date: str = "funded_date",
    posted_date: str = "posted_date",
    cutoff: str = FUNDED_DATE_CUTOFF,
) -> Column:
    """Effective funded day.

    The posting day when the funded date is strictly before ``cutoff``,
    otherwise the funded day. A NULL funded date stays NULL (it is not a
    coalesce), so such a loan lands on no day.
    """
    return (
        F.when(F.col(funded_date) < ts(cutoff), F.col(posted_date).cast("date"))
        .otherwise(F.col(funded_date).cast("date"))
    )


def is_funded(status: str = "status", value: str = FUNDED) -> Column:
    """Exact status match; NULL status is not funded."""
    return F.col(status) == F.lit(value)


def fractional_days(later: str, earlier: str) -> Column:
    """(later - earlier) in days, with microsecond precision (zone-less)."""
    micros = F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later))
    return micros / F.lit(86_400_000_000.0)
