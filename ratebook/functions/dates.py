"""Calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(d, "month")


def is_weekday(d: Column) -> Column:
    """Monday to Friday; dayofweek counts Sunday as 1 and Saturday as 7."""
    return F.dayofweek(d).between(2, 6)


def weekdays_between(start: Column, end: Column) -> Column:
    """Array of Monday-to-Friday dates in [start, end]."""
    return F.filter(F.sequence(start, end), lambda d: F.dayofweek(d).between(2, 6))
