"""The eight standard waiting-time reports.

Each month is a snapshot of all patients still waiting, so summing across months would double-count
them. Rankings therefore use only the latest month, and trends aggregate each month separately.
The breach rate is the percentage of patients who have waited 18 weeks or longer.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, lag, when

from waitmart.functions.periods import month_number
from waitmart.functions.rates import (
    breach_rate,
    long_wait_share,
    rounded_breach_rate,
    rounded_pct,
)
from waitmart.operators.ranking import top_n_per_group
from waitmart.operators.totals import (
    COUNT_MEASURES,
    count_rows_per_frame,
    sum_measures_by,
)
from waitmart.plans.mart import WarehouseLike, open_mart
from waitmart.rules import LEADERBOARD_SIZE
from waitmart.sources.scratch import staging
from waitmart.sources.store import open_output_store


def national_breach_rate(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the national breach rate for the latest month as a single row."""
    totals = open_mart(spark, warehouse).latest_totals()
    return totals.select("breaching_patients", "total_patients", rounded_breach_rate())


def provider_breach_leaderboard(
    spark: SparkSession, warehouse: WarehouseLike, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the providers with the highest breach rates in the latest month.

    Providers below the minimum patient count are excluded.
    """
    providers = open_mart(spark, warehouse).sizeable_providers()
    return (
        top_n_per_group(
            providers, breach_rate(), "breach_rank", key="provider_code", places=places
        )
        .select(
            "provider_code",
            "provider_name",
            *COUNT_MEASURES,
            rounded_breach_rate(),
            "breach_rank"
        )
        .orderBy("breach_rank", "provider_code")
    )


def specialty_breach_leaderboard(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Rank all known specialties by breach rate in the latest month."""
    mart = open_mart(spark, warehouse)
    specialty_key = "treatment_function_code"
    specialties = mart.latest_totals(specialty_key).join(
        mart.specialties, specialty_key
    )
    # An unpartitioned window is safe: there is one row per specialty, and the list is fixed.
    rank = (
        F.rank()
        .over(Window.orderBy(breach_rate().desc_nulls_last()))
        .alias("breach_rank")
    )
    return specialties.select(
        specialty_key,
        "treatment_function_name",
        *COUNT_MEASURES,
        rounded_breach_rate(),
        rank
    ).orderBy("breach_rank")


def icb_breach_rates(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the latest breach rate per integrated care board, grouped by provider parent name."""
    mart = open_mart(spark, warehouse)
    icb_name = col("provider_parent_name")
    providers = mart.latest_totals("provider_code").join(
        mart.providers, "provider_code"
    )
    icb_totals = sum_measures_by(
        providers.filter(icb_name.isNotNull()), icb_name.alias("integrated_care_board")
    )
    return sort_by_breach_rate_desc(
        icb_totals.select(
            "integrated_care_board", *COUNT_MEASURES, rounded_breach_rate()
        )
    )


def provider_monthly_change(
    spark: SparkSession, warehouse: WarehouseLike, bridge_gaps: bool = True
) -> DataFrame:
    """Return the change in each provider's rounded breach rate since its previous reported month.

    If ``bridge_gaps`` is false, only consecutive calendar months are compared.
    """
    mart = open_mart(spark, warehouse)
    provider_window = Window.partitionBy("provider_code").orderBy("period_date")
    lagged_rate = lag("breach_rate_pct").over(provider_window)
    if not bridge_gaps:
        month = month_number("period_date")
        lagged_rate = when(lag(month).over(provider_window) == month - 1, lagged_rate)
    rate = col("breach_rate_pct")
    prior_rate = col("prior_month_breach_rate_pct")
    change = F.round(rate - prior_rate, 2).alias("change_in_breach_rate_pct")
    return (
        mart.monthly_totals("provider_code")
        .select("provider_code", "period_date", rounded_breach_rate())
        .join(mart.providers, "provider_code")
        # Range partitioning lets the window and the final sort share one shuffle.
        .repartitionByRange("provider_code")
        .withColumn("prior_month_breach_rate_pct", lagged_rate)
        .filter(prior_rate.isNotNull())
        .select(
            "provider_code", "provider_name", "period_date", rate, prior_rate, change
        )
        .orderBy("provider_code", "period_date")
    )


def national_rolling_breach_rate(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Return the monthly national breach rate and its trailing average over three loaded months."""
    # An unpartitioned window is safe: there is only one row per month.
    rolling_avg = avg(breach_rate()).over(
        Window.orderBy("period_date").rowsBetween(-2, 0)
    )
    # The inner round removes floating-point error that could round an exact half the wrong way.
    rounded_avg = F.round(F.round(rolling_avg, 11), 2).alias(
        "rolling_3month_avg_breach_rate_pct"
    )
    totals = open_mart(spark, warehouse).monthly_totals()
    return totals.select("period_date", rounded_breach_rate(), rounded_avg).orderBy(
        "period_date"
    )


def long_wait_leaderboard(
    spark: SparkSession, warehouse: WarehouseLike, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the providers with the highest share of 52+ week waits in the latest month.

    Providers below the minimum patient count are excluded.
    """
    providers = open_mart(spark, warehouse).sizeable_providers()
    long_waiters = col("patients_52plus_weeks")
    total = col("total_patients")
    share = rounded_pct(long_waiters, total).alias("pct_waiting_52plus_weeks")
    rank_column = "long_wait_rank"
    return (
        top_n_per_group(
            providers,
            long_wait_share(),
            rank_column,
            key="provider_code",
            places=places,
        )
        .select(
            "provider_code", "provider_name", total, long_waiters, share, rank_column
        )
        .orderBy(rank_column, "provider_code")
    )


def region_breach_rates(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the latest breach rate per region, excluding providers with no region mapping."""
    mart = open_mart(spark, warehouse)
    regions = sum_measures_by(
        mart.with_region(mart.latest_totals("provider_code")), "region_name"
    )
    return sort_by_breach_rate_desc(
        regions.select("region_name", *COUNT_MEASURES, rounded_breach_rate())
    )


def sort_by_breach_rate_desc(df: DataFrame) -> DataFrame:
    return df.orderBy(desc_nulls_last("breach_rate_pct"))


STANDARD_REPORTS = (
    national_breach_rate,
    provider_breach_leaderboard,
    specialty_breach_leaderboard,
    icb_breach_rates,
    provider_monthly_change,
    national_rolling_breach_rate,
    long_wait_leaderboard,
    region_breach_rates,
)


def analysis_report_run(
    spark: SparkSession, warehouse: WarehouseLike, output: str | None = None
) -> DataFrame:
    """Write all eight reports from a single fact table scan and return their row counts.

    Each table at ``output`` is named after its report, and all are replaced together.
    """
    store = open_output_store(spark, output, "reports")
    with staging(spark) as stage:
        mart = open_mart(spark, warehouse).summarised(stage)
        reports = {report.__name__: report(spark, mart) for report in STANDARD_REPORTS}
        store.replace(**reports)
    store.publish()
    return count_rows_per_frame(
        {name: store.read(name) for name in reports}, "report", "row_count"
    )
