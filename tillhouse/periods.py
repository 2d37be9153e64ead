"""Date arguments of the jobs: load windows and report periods."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Start date of cumulative reports.
REPORTING_START = date(2021, 1, 1)

_DATE_PATTERN = re.compile(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_day(day: date | str) -> date:
    """Convert a date, or a yyyyMMdd or yyyy-MM-dd string, to a date. Raise ValueError if it is invalid."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not _DATE_PATTERN.fullmatch(day):
        raise ValueError(f"{day!r} is not written yyyyMMdd or yyyy-MM-dd")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a real date") from error


def format_compact_date(day: date) -> str:
    return day.isoformat().replace("-", "")


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def of(cls, start: date | str, end: date | str) -> Period:
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def month_of(cls, day: date | str) -> Period:
        day = parse_day(day)
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def from_label(cls, label: str) -> Period:
        return cls.of(*label.split("_to_"))

    @property
    def label(self) -> str:
        """The period as it appears in table names, such as ``20210101_to_20210228``."""
        return f"{format_compact_date(self.start)}_to_{format_compact_date(self.end)}"

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def months(self) -> list[Period]:
        """Return the calendar months that overlap this period."""
        months = [Period.month_of(self.start)]
        while months[-1].end < self.end:
            months.append(Period.month_of(months[-1].end + timedelta(days=1)))
        return months

    def is_covered_by(self, periods: Iterable[Period]) -> bool:
        """Return whether every day of this period falls within at least one of ``periods``."""
        first_uncovered = self.start.toordinal()
        for start, end in sorted(
            (period.start.toordinal(), period.end.toordinal()) for period in periods
        ):
            if start <= first_uncovered <= end:
                first_uncovered = end + 1
        return first_uncovered > self.end.toordinal()

    def contains(self, column: str) -> Column:
        return expr(
            f"{column} >= DATE '{self.start}' AND {column} <= DATE '{self.end}'"
        )


# The retail chain's first report covers January and February 2021; the predefined queries use this period.
FIRST_PERIOD = Period(REPORTING_START, date(2021, 2, 28))


def monthly_load_window(run_date: date) -> Period:
    """Return the period from the first of the previous month to the run date; consecutive runs overlap by a day."""
    previous_month_end = run_date.replace(day=1) - timedelta(days=1)
    return Period(previous_month_end.replace(day=1), run_date)


def cumulative_period(run_date: date) -> Period:
    """Return the period from ``REPORTING_START`` to the end of the run date's month."""
    return Period(REPORTING_START, Period.month_of(run_date).end)
