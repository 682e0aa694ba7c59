"""Validation and parsing of band cells, the raw patient counts per week band in an extract."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from waitmart.rules import MISSING_MARKERS

_COUNT_PATTERN = r"\A *[0-9]{1,9}(?:\.0)? *\z"


def is_count(cell: Column) -> Column:
    """Check for one to nine digits with an optional ``.0``, ignoring surrounding spaces."""
    return cell.rlike(_COUNT_PATTERN)


def may_hold_patients(cell: Column) -> Column:
    """Check whether a cell is a valid count other than the literals ``0`` and ``0.0``.

    About 90% of cells are zero or null, so the comparisons come first to short-circuit the regex.
    """
    return (cell != "0") & (cell != "0.0") & is_count(cell)


def parse_count(cell: Column) -> Column:
    """Parse an already validated count as an integer."""
    return substring_index(cell, ".", 1).try_cast("int")


def parse_count_or_zero(cell: Column) -> Column:
    """Parse a cell as an integer, defaulting to 0 if it is not a valid count."""
    return when(may_hold_patients(cell), parse_count(cell)).otherwise(0)


def is_bad_count(cell: Column) -> Column:
    """Check whether a non-null cell is neither a valid count nor a missing-value marker."""
    return (cell != "0") & ~is_count(cell) & ~cell.isin(*MISSING_MARKERS)
