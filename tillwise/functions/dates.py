"""Calendar arithmetic on dates and `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    get,
    lit,
    month,
    regexp_replace,
    trunc,
    when,
    year,
)

from tillwise.functions import ColumnOrName, as_column

# Average month and year lengths in the Gregorian calendar.
DAYS_PER_MONTH = 30.436875
DAYS_PER_YEAR = 365.2425

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def add_months(day: date, months: int) -> date:
    """Shift `day` by `months`, which may be negative, and return the first day of the resulting month."""
    years, month_of_year = divmod(day.month - 1 + months, 12)
    return date(day.year + years, month_of_year + 1, 1)


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a timestamp literal, which allows Parquet predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_time_range(time: ColumnOrName, start: date, end: date) -> Column:
    """Return whether `time` is in the half-open interval [start, end)."""
    return (as_column(time) >= start_of_day(start)) & (
        as_column(time) < start_of_day(end)
    )


def month_start(time: ColumnOrName) -> Column:
    """Truncate `time` to the first day of its month."""
    return trunc(as_column(time).cast("date"), "month")


def month_index(start: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the calendar month index of `time`, where the month of `start` is 1."""
    return (year(time) - year(start)) * 12 + month(time) - month(start) + 1


def weekday_name(weekday: ColumnOrName) -> Column:
    """Map a weekday number (Monday = 0) to its full English name."""
    return get(lit(WEEKDAYS), as_column(weekday))


def _elapsed_units(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    interval = as_column(end) - as_column(start)
    truncated = interval.cast(f"interval {unit}").cast("bigint")
    return truncated - (interval < truncated.cast(f"interval {unit}")).cast("bigint")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed 24-hour days, rounded down: +2 hours gives 0 and -2 hours gives -1."""
    return _elapsed_units(start, end, "day").cast("int")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds, rounded down."""
    return _elapsed_units(start, end, "second")


def elapsed_seconds_decimal(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as a decimal with microsecond precision, so sums don't depend on row order."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_average_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of average-length months between two dates, rounded down."""
    return floor(datediff(end, start) / DAYS_PER_MONTH).cast("int")


def elapsed_average_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of average-length years between two dates, rounded down."""
    return floor(datediff(end, start) / DAYS_PER_YEAR).cast("int")


def parse_day_first(text: ColumnOrName) -> Column:
    """Parse a date in strict dd-MM-yyyy format, returning null for invalid dates and other formats."""
    pattern = r"\A(\d\d)-(\d\d)-(?!0000)(\d{4})\z"
    iso_text = when(
        as_column(text).rlike(pattern), regexp_replace(text, pattern, "$3-$2-$1")
    )
    return iso_text.try_cast("date")
