"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than the month label."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return month_start(date_col).cast("string").substr(1, 7)


def parse_month_label(label: Column | str) -> Column:
    """Parse a ``yyyy-MM`` label into the first day of that month."""
    return F.concat(label, F.lit("-01")).cast("date")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
