"""Streaming aggregates that update as a warehouse's facts are appended, loaded or replaced.

``feed`` is the source warehouse. It also supplies the dimensions unless a separate ``warehouse`` is
given. Each job stores its tables and checkpoint under ``output`` and resumes from there on restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, when

from waitmart.functions.periods import to_utc_date
from waitmart.functions.rates import rounded_breach_rate
from waitmart.operators.joins import flag_key_matches
from waitmart.operators.totals import (
    COUNT_MEASURES,
    MEASURES,
    sum_columns,
    sum_measures_by,
    with_measures,
)
from waitmart.plans.mart import WarehouseLike, Mart
from waitmart.sources.scratch import new_scratch_path
from waitmart.streaming.figures import AggregateSpec, maintain_aggregate
from waitmart.streaming.runner import TriggerConfig

_WAIT_COLUMNS = ("period_date", "provider_code", "band_id", "patient_count")
_SPECIALTY_COLUMN = "treatment_function_code"


def stream_region_breach_rates(
    spark: SparkSession,
    feed: str,
    warehouse: WarehouseLike | None = None,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``region_rates``: the breach rate by region and month."""

    def build_report(mart: Mart, totals_df: DataFrame) -> DataFrame:
        by_region = mart.with_region(totals_df).groupBy("period_date", "region_name")
        return by_region.agg(*sum_columns(*COUNT_MEASURES)).select(
            "*", rounded_breach_rate()
        )

    spec = AggregateSpec(
        "region_rates", _WAIT_COLUMNS, _compute_wait_measures, MEASURES, build_report
    )
    output = output or new_scratch_path(spark, "region-rates")
    return maintain_aggregate(spark, spec, feed, warehouse, output, pace)


def stream_provider_latest_status(
    spark: SparkSession,
    feed: str,
    warehouse: WarehouseLike | None = None,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``provider_status``: one row per provider, for that provider's latest month.

    Facts for a newer month replace the row, facts for the same month add to its totals, and facts
    for older months leave it unchanged. If a reload of the latest month omits a provider, its row
    falls back to its previous month.
    """

    def build_report(_mart: Mart, totals_df: DataFrame) -> DataFrame:
        return sum_measures_by(totals_df, "provider_code", "period_date").select(
            "*", rounded_breach_rate()
        )

    def get_latest_per_provider(df: DataFrame) -> DataFrame:
        latest_exprs = (
            max_by(name, "period_date").alias(name) for name in df.columns[1:]
        )
        return df.groupBy("provider_code").agg(*latest_exprs)

    spec = AggregateSpec(
        "provider_status",
        _WAIT_COLUMNS,
        _compute_wait_measures,
        MEASURES,
        build_report,
        get_latest_per_provider,
    )
    output = output or new_scratch_path(spark, "provider-status")
    return maintain_aggregate(spark, spec, feed, warehouse, output, pace)


def stream_load_monitor(
    spark: SparkSession,
    feed: str,
    warehouse: WarehouseLike | None = None,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``load_monitor``: fact, patient and orphan row counts by month and UTC load date.

    Late-arriving rows for a month therefore appear under a later load date.
    """
    measure_columns = ("fact_rows", "total_patients")

    def compute_measures(mart: Mart, facts: DataFrame) -> DataFrame:
        flagged_df = flag_key_matches(
            facts, mart.specialties, _SPECIALTY_COLUMN, "known_specialty"
        )
        # Keep only unmatched specialty codes as grouping keys, since a later load may add them
        # to the dimension.
        return (
            flag_key_matches(flagged_df, mart.bands, "band_id", "known_band")
            .withColumns(
                {
                    _SPECIALTY_COLUMN: when(
                        ~col("known_specialty"), col(_SPECIALTY_COLUMN)
                    ),
                    "load_day": to_utc_date("created_at"),
                    "fact_rows": lit(1),
                    "total_patients": col("patient_count"),
                }
            )
            .drop("known_specialty", "band_id", "created_at", "patient_count")
        )

    def build_report(mart: Mart, totals_df: DataFrame) -> DataFrame:
        flagged_df = flag_key_matches(
            totals_df, mart.providers, "provider_code", "known_provider"
        )
        flagged_df = flag_key_matches(
            flagged_df, mart.specialties, _SPECIALTY_COLUMN, "known_since"
        )
        known_specialty = isnull(_SPECIALTY_COLUMN) | col("known_since")
        all_keys_match = col("known_provider") & col("known_band") & known_specialty
        orphan_count = F.sum(when(all_keys_match, 0).otherwise(col("fact_rows"))).alias(
            "orphan_rows"
        )
        return flagged_df.groupBy("period_date", "load_day").agg(
            *sum_columns(*measure_columns), orphan_count
        )

    fact_columns = (*_WAIT_COLUMNS, _SPECIALTY_COLUMN, "created_at")
    spec = AggregateSpec(
        "load_monitor", fact_columns, compute_measures, measure_columns, build_report
    )
    output = output or new_scratch_path(spark, "load-monitor")
    return maintain_aggregate(spark, spec, feed, warehouse, output, pace)


def _compute_wait_measures(mart: Mart, facts: DataFrame) -> DataFrame:
    return with_measures(facts, mart.bands).drop(*mart.bands.columns, "patient_count")
