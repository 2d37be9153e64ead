"""Strict date and time parsing: values that do not exactly match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    day,
    month,
    substring,
    trunc,
    try_make_timestamp_ntz,
    when,
    year,
)

COMPACT_FORMAT = "yyyyMMdd"
ISO_FORMAT = "yyyy-MM-dd"
DOTTED_FORMAT = "dd.MM.yyyy"

# Maps each format to a full-match regex and the 1-based start positions of the year, month and day.
_DATE_PATTERNS = {
    COMPACT_FORMAT: (r"\A(?!0000)[0-9]{8}\z", (1, 5, 7)),
    ISO_FORMAT: (r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", (1, 6, 9)),
    DOTTED_FORMAT: (r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z", (7, 4, 1)),
}
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def parse_date(column: str, *formats: str) -> Column:
    """Parse a string column in any of the given formats. Invalid dates and dates before year 1 become null."""

    def to_iso_string(pattern: str, start_positions: tuple[int, int, int]) -> Column:
        parts = [
            substring(column, start, length)
            for start, length in zip(start_positions, (4, 2, 2))
        ]
        return when(col(column).rlike(pattern), concat_ws("-", *parts))

    return coalesce(
        *(to_iso_string(*_DATE_PATTERNS[date_format]) for date_format in formats)
    ).try_cast("date")


def parse_hour(column: str) -> Column:
    """Extract the hour from a valid HHmmss string."""
    return when(
        col(column).rlike(_TIME_PATTERN), substring(column, 1, 2).try_cast("int")
    )


def combine_date_time(date: Column, time_column: str) -> Column:
    """Combine a date and a valid HHmmss string into a timestamp without time zone."""
    minute, second = (
        substring(time_column, start, 2).try_cast("int") for start in (3, 5)
    )
    return try_make_timestamp_ntz(
        year(date), month(date), day(date), parse_hour(time_column), minute, second
    )


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timestamps without time zone, as an exact decimal.

    ``timestampdiff`` would interpret them in the session time zone and be an hour off across DST transitions.
    """
    return (end - start).cast("interval second").cast("decimal(18,6)")
