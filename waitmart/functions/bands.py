"""Parsing of week-band headers such as ``Gt 05 To 06 Weeks`` and the open-ended ``Gt 104 Weeks``.

Headers appear both as column names, parsed in Python, and as values in a table of header lines,
parsed with column expressions. Both use the same regex patterns.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, when

_BAND_HEADER_PATTERN = r"\AGt [0-9]"
_BOUNDS_PATTERN = r"\AGt 0*([0-9]+)(?: To 0*([0-9]+))? Weeks"


@dataclass(frozen=True)
class Band:
    """A week-band column. If the bounds cannot be parsed, the label is the raw header."""

    label: str
    lower: int | None = None
    upper: int | None = None


def band_of_header(header: str) -> Band | None:
    """Parse a CSV header into a band, or return None if it is not a band header."""
    if not re.match(_BAND_HEADER_PATTERN, header):
        return None
    bounds = re.match(_BOUNDS_PATTERN, header)
    if not bounds:
        return Band(header)
    lower, upper = bounds.groups()
    if upper is None:
        return Band(f"{lower} plus weeks", int(lower))
    return Band(f"{lower} to {upper} weeks", int(lower), int(upper))


def parse_band_column(name: str) -> Band | None:
    """Parse a column name such as ``gt_05_to_06_weeks`` into a band; None for other columns."""
    return band_of_header(name.replace("_", " ").title())


def is_band_header(header: Column) -> Column:
    """Check whether a header has the week-band prefix, even if its bounds are malformed."""
    return header.rlike(_BAND_HEADER_PATTERN)


def parse_band_header(header: Column) -> list[Column]:
    """Extract ``band_label``, ``band_lower`` and ``band_upper``; all null if parsing fails."""
    lower, upper = (regexp_extract(header, _BOUNDS_PATTERN, group) for group in (1, 2))
    label = when(upper != "", concat(lower, lit(" to "), upper, lit(" weeks"))).when(
        lower != "", concat(lower, lit(" plus weeks"))
    )
    return [
        label.alias("band_label"),
        lower.try_cast("int").alias("band_lower"),
        upper.try_cast("int").alias("band_upper"),
    ]
