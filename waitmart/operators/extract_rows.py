"""Validate and reshape packed extract rows (see ``waitmart.sources.extracts``)."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    size,
    when,
)

from waitmart.functions.bands import Band
from waitmart.functions.cells import (
    parse_count,
    is_bad_count,
    may_hold_patients,
    parse_count_or_zero,
)
from waitmart.functions.literals import string_array
from waitmart.functions.periods import parse_period
from waitmart.operators.joins import left_join_lookups
from waitmart.operators.repeats import is_duplicate, find_duplicate_keys
from waitmart.rules import FULL_EXTRACT_SUFFIX, TOTAL_ROW_CODE
from waitmart.session import create_small_df
from waitmart.sources.extracts import ExtractFile
from waitmart.sources.schemas import EXTRACT_HEADERS, EXTRACT_LIST_KEY, LIST_KEY

REQUIRED_FIELDS = (
    "provider_org_code",
    "provider_org_name",
    "treatment_function_code",
    "treatment_function_name",
    "rtt_part_type",
)
# Maximum lengths of codes, names and part types under the warehouse's column rules, in characters.
FIELD_WIDTHS = {
    **{field: 10 for field in EXTRACT_HEADERS if field.endswith("_code")},
    **{field: 150 for field in EXTRACT_HEADERS if field.endswith("_name")},
    "rtt_part_type": 30,
}
_FILE_LIST_KEY = ("file_order", *EXTRACT_LIST_KEY)


def is_full_extract() -> Column:
    return col("file_name").endswith(FULL_EXTRACT_SUFFIX)


def is_total_row() -> Column:
    """Return whether a row is a total across specialties. False if the specialty code is null."""
    return col("treatment_function_code").eqNullSafe(TOTAL_ROW_CODE)


def filter_full_extract_details(df: DataFrame) -> DataFrame:
    """Keep rows from full extracts, excluding total rows to avoid double-counting patients."""
    return df.filter(is_full_extract() & ~is_total_row())


def row_month() -> Column:
    """Parse the month from the row's ``period_text``. It may differ from the file's month."""
    return parse_period(col("period_text"))


def list_key() -> list[Column]:
    """Return the waiting list key columns, aliased to their fact table names."""
    return [col(field).alias(name) for field, name in zip(EXTRACT_LIST_KEY, LIST_KEY)]


def with_file_month(df: DataFrame, files: list[ExtractFile]) -> DataFrame:
    """Add the source file's month as ``period_date`` and its list index as ``file_order``."""
    file_rows = [(file.name, file.month, order) for order, file in enumerate(files)]
    schema = "file_name string, period_date date, file_order int"
    return df.join(
        broadcast(create_small_df(df.sparkSession, file_rows, schema)), "file_name"
    )


def validate_rows(df: DataFrame, files: list[ExtractFile]) -> DataFrame:
    """Add the file's month and ``reason``: the first failed row-level check, or null if valid."""
    reason = (
        when(col("malformed_line").isNotNull(), "malformed_line")
        .when(is_total_row(), "total_row")
        .when(coalesce(row_month() != col("period_date"), lit(True)), "not_of_month")
        .when(_missing_field_count() > 0, "missing_field")
    )
    return with_file_month(df, files).withColumn("reason", reason)


def is_dropped_total() -> Column:
    """Return whether a validated row is a total. Totals are dropped as redundant, not rejected."""
    return col("reason").eqNullSafe("total_row")


def is_rejected() -> Column:
    return col("reason").isNotNull() & ~is_dropped_total()


def bad_cell_count(cells: Column) -> Column:
    """Count the non-empty cells in a row that do not hold a valid count."""
    return size(F.filter(array_remove(cells, "0"), is_bad_count))


def find_duplicate_lists(validated: DataFrame) -> DataFrame:
    """Find waiting list keys that appear in multiple otherwise valid rows of the same file."""
    return find_duplicate_keys(
        validated.filter(col("reason").isNull()), _FILE_LIST_KEY, "row_id"
    )


def reject_duplicates(validated: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on rows after the first for each duplicate waiting list key."""
    joined = left_join_lookups(validated, "row_id", (duplicate_keys, _FILE_LIST_KEY))
    reason = coalesce("reason", when(is_duplicate("row_id"), "repeated_key"))
    return joined.withColumn("reason", reason)


def with_rule_violations(df: DataFrame, cells: Column) -> DataFrame:
    """Add ``reasons``: a map of violated column rules to field counts, or null if there are none."""
    violation_counts = {
        "unreadable_period": _count_true([row_month().isNull()]),
        "missing_field": _missing_field_count(),
        "too_long": _count_true(
            length(field) > width for field, width in FIELD_WIDTHS.items()
        ),
        "bad_count": bad_cell_count(cells),
    }
    violations = map_filter(
        map_from_arrays(string_array(violation_counts), "reasons"), lambda _, n: n > 0
    )
    with_counts = df.withColumn("reasons", array(*violation_counts.values()))
    return with_counts.withColumn("reasons", when(array_max("reasons") > 0, violations))


def unpivot(df: DataFrame, bands: list[Band], *columns: str | Column) -> DataFrame:
    """Unpivot to one row per positive cell, with ``columns``, ``band_label`` and ``patient_count``.

    The explode and filter run in the same codegen loop, so empty cells are never materialised.
    """
    return (
        _explode_cells(df, columns)
        .filter(may_hold_patients(col("cell")))
        .withColumns(
            {
                "band_label": string_array(band.label for band in bands)[
                    col("band_index")
                ],
                "patient_count": parse_count(col("cell")),
            }
        )
        .filter(col("patient_count") > 0)
        .drop("band_index", "cell")
    )


def unpivot_band_counts(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Like ``unpivot``, but keyed by ``band_index`` and always keeping cell 0, even if empty.

    This lets a single pass over the result both count the input rows and sum their patients.
    """
    cell = col("cell")
    filtered = _explode_cells(df, columns).filter(
        (col("band_index") == 0) | may_hold_patients(cell)
    )
    return filtered.withColumn("patient_count", parse_count_or_zero(cell)).drop("cell")


def _explode_cells(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    # Project before exploding so the columns are computed once per row, not once per cell.
    projected = df.select(*columns, "cells")
    return projected.select("*", posexplode("cells").alias("band_index", "cell")).drop(
        "cells"
    )


def _missing_field_count() -> Column:
    return _count_true(col(field).isNull() for field in REQUIRED_FIELDS)


def _count_true(conditions: Iterable[Column]) -> Column:
    return reduce(add, (when(condition, 1).otherwise(0) for condition in conditions))
