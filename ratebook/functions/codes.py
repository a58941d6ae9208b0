"""Currency-code expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.constants import TRACKED_CODES


def is_tracked(code: Column, codes=TRACKED_CODES) -> Column:
    """Exact, case-sensitive membership in the tracked list."""
    return code.isin(list(codes))


def normalize_code(code: Column) -> Column:
    """Strip surrounding white space, no-break space included, and upper-case.

    The (?U) flag makes the white-space class cover all of Unicode.
    """
    return F.upper(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))


def is_well_formed(code: Column) -> Column:
    """True iff the text is exactly three letters A to Z."""
    return F.coalesce(code.rlike(r"^[A-Z]{3}\z"), F.lit(False))


def canonical_rate(rate: Column) -> Column:
    """The rate with -0.0 folded into 0.0, so equality keys agree everywhere."""
    return F.when(rate == 0.0, F.lit(0.0)).otherwise(rate)
