"""Provider comparisons for the latest month that account for size and specialty mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, zeroifnull

from waitmart.functions.rates import (
    breach_rate,
    long_wait_share,
    pct,
    rounded_breach_rate,
)
from waitmart.operators.effects import compute_adjusted_rates
from waitmart.operators.joins import materialize_and_broadcast_if_small
from waitmart.operators.ranking import top_n_per_group, with_overall_ranks
from waitmart.operators.totals import COUNT_MEASURES, sum_columns
from waitmart.plans.mart import WarehouseLike, Mart, open_mart
from waitmart.rules import LEADERBOARD_SIZE
from waitmart.sources.scratch import checkpointed

SPECIALTY_COLUMN = "treatment_function_code"


def long_wait_burden(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Rank providers meeting the size threshold by both share and count of 52+ week waits.

    A small provider can rank first by share while a large one has far more long waiters.
    """
    long_waiters = col("patients_52plus_weeks")
    columns = ("provider_code", "total_patients", long_waiters)
    providers_df = checkpointed(
        open_mart(spark, warehouse).sizeable_providers().select(*columns)
    )
    ranked_df = with_overall_ranks(
        providers_df,
        "provider_code",
        share_rank=long_wait_share(),
        count_rank=long_waiters,
    )
    burden_pct = pct(long_waiters, providers_df.agg(F.sum(long_waiters)).scalar())
    return ranked_df.select(
        *columns,
        "share_rank",
        "count_rank",
        burden_pct.alias("pct_of_all_long_waiters"),
    )


def worst_providers_per_specialty(
    spark: SparkSession, warehouse: WarehouseLike, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each specialty's top providers by breach rate, excluding small waiting lists."""
    mart = open_mart(spark, warehouse)
    totals_df = (
        mart.sizeable(_latest_provider_specialty_totals(mart))
        .join(mart.specialties, SPECIALTY_COLUMN, "left_semi")
        .join(mart.providers, "provider_code")
    )
    ranked_df = top_n_per_group(
        totals_df,
        breach_rate(),
        "breach_rank",
        key="provider_code",
        places=places,
        within=[SPECIALTY_COLUMN],
    )
    return ranked_df.select(
        SPECIALTY_COLUMN,
        "provider_code",
        "provider_name",
        *COUNT_MEASURES,
        rounded_breach_rate(),
        "breach_rank",
    )


def specialty_adjusted_rates(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Compare each provider's observed breaches with those expected from its specialty mix.

    A ratio above 1 means more breaches than if each of its specialties had the national rate.
    Providers below the size threshold are excluded from the result.
    """
    mart = open_mart(spark, warehouse)
    totals_df = checkpointed(_latest_provider_specialty_totals(mart))
    national_rate = zeroifnull(
        try_divide(F.sum("breaching_patients"), F.sum("total_patients"))
    )
    national_df = totals_df.groupBy(SPECIALTY_COLUMN).agg(
        national_rate.alias("national_rate")
    )
    expected_breaches = F.sum(col("total_patients") * col("national_rate"))
    providers_df = (
        totals_df.join(
            materialize_and_broadcast_if_small(national_df), SPECIALTY_COLUMN
        )
        .groupBy("provider_code")
        .agg(
            *sum_columns(*COUNT_MEASURES),
            expected_breaches.alias("expected_breaching"),
            try_divide(F.sum("breaching_patients"), expected_breaches).alias(
                "observed_to_expected"
            ),
        )
    )
    return mart.sizeable(providers_df).join(
        mart.providers, "provider_code", "left_semi"
    )


def provider_specialty_effects(
    spark: SparkSession, warehouse: WarehouseLike, penalty: float = 100.0
) -> DataFrame:
    """Return provider rates adjusted for specialty mix, and specialty rates for provider mix.

    ``penalty`` is the regularization strength: it shrinks each effect towards zero, equivalent to
    adding that many average patients.
    """
    totals_df = _latest_provider_specialty_totals(open_mart(spark, warehouse)).filter(
        col("total_patients") > 0
    )
    return compute_adjusted_rates(checkpointed(totals_df), penalty)


def _latest_provider_specialty_totals(mart: Mart) -> DataFrame:
    return mart.latest_totals("provider_code", SPECIALTY_COLUMN).drop(
        "patients_52plus_weeks"
    )
