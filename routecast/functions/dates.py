"""Date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
    when,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def flight_date() -> Column:
    """Return the scheduled date, or null unless year, month and day form a Gregorian date in the years 1 to 9999."""
    is_valid_year_month = col("year").between(1, 9999) & col("month").between(1, 12)
    month_start = when(is_valid_year_month, make_date("year", "month", lit(1)))
    day = col("dayofmonth")
    return when(
        day.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day - 1),
    )


def is_valid_hhmm(column: str) -> Column:
    """Check whether an hhmm value is a valid time of day. Midnight may be 0 or 2400."""
    hhmm = col(column)
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def hhmm_to_hour(column: str) -> Column:
    """Extract the hour (0 to 23) from an hhmm value."""
    return pmod(floor(col(column) / 100), lit(24))


def to_utc_date(column: str) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = f"unix_micros({column})"
    days = expr(f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}")
    return date_from_unix_date(days.cast("int"))
