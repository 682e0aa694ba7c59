"""Column expressions for reporting months and load dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    lower,
    make_date,
    substring_index,
    trunc,
    unix_seconds,
    when,
)

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_PERIOD_PATTERN = rf"\A(?:RTT-)?(?i:{'|'.join(MONTH_NAMES)})-(?!0000)[0-9]{{4}}\z"


def parse_period(period: Column) -> Column:
    """First day of the month that a text like ``RTT-May-2026`` names; null for any other text."""
    month_name = substring_index(substring_index(period, "-", -2), "-", 1)
    month = find_in_set(lower(month_name), lit(",".join(MONTH_NAMES)))
    year = substring_index(period, "-", -1).try_cast("int")
    return when(period.rlike(_PERIOD_PATTERN), make_date(year, month, lit(1)))


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index, so that consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def next_month(date_col: Column | str) -> Column:
    """Return the first day of the next calendar month."""
    return add_months(trunc(date_col, "month"), 1)


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86400).cast("int"))
