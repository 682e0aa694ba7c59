"""Parsing of CSV lines stored in a string column.

``from_csv`` requires a single schema for all rows and does not report a line's field count, so
lines from files with different headers are split into arrays instead. Unquoting is deferred until
a field is used, because most fields are never read again.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from waitmart.rules import MISSING_MARKERS

BYTE_ORDER_MARK = "\ufeff"

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_HEADER_PATTERN = r'(?:"[^"]*+"?|[^,"]++)*+'
_MISSING_VALUES = [
    variant for marker in ("", *MISSING_MARKERS) for variant in (marker, f'"{marker}"')
]


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes; null if a quote is unclosed or closed too early."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def has_value(field: Column) -> Column:
    """Check whether a raw field is neither empty nor a missing-value marker."""
    return ~field.isin(_MISSING_VALUES)


def parse_field(field: Column) -> Column:
    """Unquote a raw field without trimming it; null if the value is missing."""
    return when(has_value(field), unquote(field))


def parse_headers(line: Column) -> Column:
    """Parse a header line into column names, ignoring a leading byte-order mark.

    Parsing is lenient so that a stray quote does not invalidate the whole file: any line is split
    on the commas outside quotes, and the quotes are removed.
    """

    def clean_header(header: Column) -> Column:
        is_quoted = header.startswith('"') & header.rlike(_RECORD_PATTERN)
        return when(is_quoted, unquote(header)).otherwise(replace(header, lit('"')))

    comma_prefixed = regexp_replace(line, rf"\A{BYTE_ORDER_MARK}?", ",")
    return transform(
        regexp_extract_all(comma_prefixed, lit(f",({_HEADER_PATTERN})")), clean_header
    )
