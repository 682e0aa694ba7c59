"""Datasets for the exploratory charts. Rates are not rounded."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from waitmart.functions.rates import breach_rate, correlation
from waitmart.operators.totals import sum_measures_by
from waitmart.plans.mart import WarehouseLike, open_mart
from waitmart.plans.reports import sort_by_breach_rate_desc
from waitmart.sources.scratch import staging
from waitmart.sources.store import open_output_store


def national_breach_trend(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the national breach rate for each stored month."""
    monthly_totals = open_mart(spark, warehouse).monthly_totals()
    return monthly_totals.select("period_date", breach_rate()).orderBy("period_date")


def region_comparison(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return each region's latest breach rate and its gap to the lowest regional rate."""
    mart = open_mart(spark, warehouse)
    regions = sum_measures_by(
        mart.with_region(mart.latest_totals("provider_code")), "region_name"
    )
    rates = regions.select("region_name", breach_rate())
    # The unpartitioned window is safe because there is only one row per region.
    gap = col("breach_rate_pct") - F.min("breach_rate_pct").over(Window.partitionBy())
    return sort_by_breach_rate_desc(rates.withColumn("gap_to_best_pct", gap))


def specialty_comparison(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the latest breach rate and list size per specialty, merging codes that share a name."""
    mart = open_mart(spark, warehouse)
    code_col = "treatment_function_code"
    name_col = "treatment_function_name"
    specialties = sum_measures_by(
        mart.latest_totals(code_col).join(mart.specialties, code_col), name_col
    )
    return sort_by_breach_rate_desc(
        specialties.select(name_col, breach_rate(), "total_patients")
    )


def provider_size_and_rate(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the latest list size and breach rate of each provider meeting the minimum list size."""
    providers = open_mart(spark, warehouse).sizeable_providers()
    return providers.select("provider_code", "total_patients", breach_rate())


def size_rate_correlation(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Compute the unweighted correlation of list size and breach rate across sizeable providers."""
    return provider_size_and_rate(spark, warehouse).agg(
        count("*").alias("provider_count"), _size_rate_corr_expr().alias("correlation")
    )


CHARTS = (
    national_breach_trend,
    region_comparison,
    specialty_comparison,
    provider_size_and_rate,
)


def exploration_run(
    spark: SparkSession, warehouse: WarehouseLike, output: str | None = None
) -> DataFrame:
    """Write the four chart tables and return a summary of the breach rate range in each."""
    store = open_output_store(spark, output, "exploration")
    with staging(spark) as stage:
        mart = open_mart(spark, warehouse).summarised(stage)
        store.replace(**{chart.__name__: chart(spark, mart) for chart in CHARTS})
    store.publish()
    months, regions, specialties, providers = (
        store.read(chart.__name__) for chart in CHARTS
    )
    null_corr = lit(None).cast("double")
    return reduce(
        DataFrame.union,
        [
            _summarize_rate_spread("month", months, "period_date", null_corr),
            _summarize_rate_spread("region", regions, "region_name", null_corr),
            _summarize_rate_spread(
                "specialty", specialties, "treatment_function_name", null_corr
            ),
            _summarize_rate_spread(
                "provider", providers, "provider_code", _size_rate_corr_expr()
            ),
        ],
    )


def _size_rate_corr_expr() -> Column:
    return correlation("total_patients", "breach_rate_pct")


def _summarize_rate_spread(
    breakdown: str, rates: DataFrame, label_col: str, size_correlation: Column
) -> DataFrame:
    rate = col("breach_rate_pct")
    label = col(label_col).cast("string")
    return rates.filter(rate.isNotNull()).agg(
        lit(breakdown).alias("breakdown"),
        count("*").alias("group_count"),
        min_by(label, struct(rate, label)).alias("lowest_label"),
        F.min(rate).alias("lowest_pct"),
        min_by(label, struct(-rate, label)).alias("highest_label"),
        F.max(rate).alias("highest_pct"),
        size_correlation.alias("size_correlation"),
    )
