"""Patient totals: the three measures that every report is built on."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from waitmart.rules import LONG_WAIT_WEEKS
from waitmart.session import create_small_df

COUNT_MEASURES = ("total_patients", "breaching_patients")
MEASURES = (*COUNT_MEASURES, "patients_52plus_weeks")


def with_measures(
    facts_df: DataFrame, bands_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join facts to bands and add the three measures. A ``left`` join keeps unmatched facts."""
    patient_count = col("patient_count").cast("bigint")
    is_long_wait = col("band_lower") >= LONG_WAIT_WEEKS
    return facts_df.join(bands_df, "band_id", how).withColumns(
        {
            "total_patients": patient_count,
            "breaching_patients": when(col("breach_flag"), patient_count).otherwise(0),
            "patients_52plus_weeks": when(is_long_wait, patient_count).otherwise(0),
        }
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_measures_by(waits_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the measures per key. The input may be individual facts or totals at a finer grain.

    Each month is a snapshot of all patients still waiting, so the input must cover a single month
    unless the month is one of the grouping keys.
    """
    return waits_df.groupBy(*keys).agg(*sum_columns(*MEASURES))


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return one row per DataFrame with its name and row count, which may be 0."""
    spark = next(iter(dfs.values())).sparkSession
    zero_counts_df = create_small_df(
        spark, [(name, 0) for name in dfs], f"{name_col} string, n int"
    )
    tagged_dfs = (df.select(lit(name), lit(1)) for name, df in dfs.items())
    unioned_df = reduce(DataFrame.union, tagged_dfs, zero_counts_df)
    return unioned_df.groupBy(name_col).agg(F.sum("n").alias(count_col))
