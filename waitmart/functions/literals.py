"""Helpers for building literal columns from Python values."""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, when


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal, passed as JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def double_array(values: Iterable[float]) -> Column:
    """Build a double array literal, passed as JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(map(float, values)))), "array<double>")


def lookup_by_month(values_by_month: Mapping[date, Column | float]) -> Column:
    """Look up the value for each row's ``period_date``; null if the month is not in the mapping."""
    case_expr = when(lit(False), 0)
    for month, value in values_by_month.items():
        case_expr = case_expr.when(col("period_date") == month, value)
    return case_expr
