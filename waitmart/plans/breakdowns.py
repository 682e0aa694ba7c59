"""Waiting list breakdowns by pathway, commissioner, region, specialty and length of wait."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    grouping,
    inline,
    lag,
    map_from_entries,
    percentile_approx,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from waitmart.functions.rates import breach_rate, pct, rounded_breach_rate, rounded_pct
from waitmart.operators.blocks import (
    group_in_blocks,
    aggregate_per_slot,
    explode_blocks,
)
from waitmart.operators.totals import (
    COUNT_MEASURES,
    MEASURES,
    sum_columns,
    sum_measures_by,
)
from waitmart.plans.mart import WarehouseLike, open_mart
from waitmart.sources.scratch import checkpointed
from waitmart.sources.store import open_output_store


def part_type_breach_rates(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return monthly breach rates by pathway type. The standard reports combine all types."""
    total = col("total_patients")
    # Window partitions are small: each month has one row per pathway type.
    month_total = F.sum(total).over(Window.partitionBy("period_date"))
    share = rounded_pct(total, col("month_total")).alias("share_of_month_pct")
    pathway_totals_df = open_mart(spark, warehouse).monthly_totals("rtt_part_type")
    return pathway_totals_df.withColumn("month_total", month_total).select(
        "period_date", "rtt_part_type", *COUNT_MEASURES, rounded_breach_rate(), share
    )


def commissioner_breach_rates(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Return each commissioner's latest breach rate, grouping null commissioners into one row."""
    mart = open_mart(spark, warehouse)
    return (
        mart.latest_totals("commissioner_code", "provider_code")
        .groupBy("commissioner_code")
        .agg(count("*").alias("provider_count"), *sum_columns(*COUNT_MEASURES))
        .join(mart.commissioners, "commissioner_code", "left")
        .select(
            "commissioner_code", "commissioner_name", "provider_count", *COUNT_MEASURES
        )
        .select("*", rounded_breach_rate())
    )


def region_breach_trend(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return each region's breach rate for every loaded month."""
    mart = open_mart(spark, warehouse)
    keys = ("period_date", "region_name")
    region_totals_df = sum_measures_by(
        mart.with_region(mart.monthly_totals("provider_code")), *keys
    )
    return region_totals_df.select(*keys, *COUNT_MEASURES, rounded_breach_rate())


def breach_rate_change_by_specialty(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Decompose the national breach rate change since the previous loaded month by specialty.

    ``rate_effect_pct`` is the contribution from the change in the specialty's own rate, and
    ``mix_effect_pct`` from the change in its share of the waiting list. A month's effects sum to
    the national change in percentage points.
    """
    specialty_col = "treatment_function_code"
    month_col = "period_date"
    total = col("total_patients")
    # The data is small from here on: one row per month and specialty.
    specialties_df = (
        open_mart(spark, warehouse).monthly_totals(specialty_col).filter(total > 0)
    )
    share = total / F.sum(total).over(Window.partitionBy(month_col))
    specialties_df = checkpointed(
        specialties_df.select(
            month_col, specialty_col, breach_rate().alias("rate"), share.alias("share")
        )
    )
    periods_df = specialties_df.select(month_col).distinct()
    periods_df = periods_df.withColumn(
        "prior_period_date", lag(month_col).over(Window.orderBy(month_col))
    ).dropna()
    prior_df = specialties_df.toDF(
        "prior_period_date", specialty_col, "prior_rate", "prior_share"
    )
    join_keys = [month_col, "prior_period_date", specialty_col]
    joined_df = specialties_df.join(periods_df, month_col).join(
        prior_df.join(periods_df, "prior_period_date"), join_keys, "full"
    )

    # A specialty present in only one of the two months contributes only a mix effect.
    rate = coalesce("rate", "prior_rate")
    prior_rate = coalesce("prior_rate", "rate")
    weight = zeroifnull("share")
    prior_weight = zeroifnull("prior_share")
    return joined_df.select(
        *join_keys,
        ((rate - prior_rate) * (weight + prior_weight) / 2).alias("rate_effect_pct"),
        ((weight - prior_weight) * (rate + prior_rate) / 2).alias("mix_effect_pct"),
    )


def wait_band_distribution(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the monthly distribution of patients across week bands, including empty bands."""
    mart = open_mart(spark, warehouse)
    # The array and each month's map are bounded: at most one entry per band in the fixed dimension.
    all_bands_df = mart.warehouse.read("dim_weeks_bands").agg(
        collect_list(struct("band_id", "band_label", "band_lower"))
    )
    monthly_df = (
        mart.monthly_totals("band_id")
        .groupBy("period_date")
        .agg(
            map_from_entries(collect_list(struct("band_id", "total_patients"))).alias(
                "by_band"
            ),
            F.sum("total_patients").alias("month_total"),
        )
    )
    band_window = Window.partitionBy("period_date").orderBy("band_lower", "band_id")
    cumulative = col("cumulative_patients")
    return (
        monthly_df.withColumn("bands", all_bands_df.scalar())
        .select("period_date", "by_band", "month_total", inline("bands"))
        .withColumn("patients", zeroifnull(try_element_at("by_band", "band_id")))
        .withColumn("cumulative_patients", F.sum("patients").over(band_window))
        .select(
            "period_date",
            "band_label",
            col("band_lower").cast("int"),
            "patients",
            cumulative,
            pct(cumulative, col("month_total")).alias("cumulative_pct"),
        )
    )


def provider_wait_percentiles(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Return the monthly median, p90 and maximum wait for providers meeting the size threshold.

    Each patient's wait is taken as the lower bound of their band, with no interpolation.
    """
    mart = open_mart(spark, warehouse)
    keys = ("provider_code", "period_date")
    waits_df = mart.waits.filter(col("patient_count") > 0)
    blocks_df = group_in_blocks(waits_df, col("band_lower").cast("int"), *keys).agg(
        aggregate_per_slot("sum(if(slot <= {}, patient_count, 0))").alias(
            "so_far_in_block"
        ),
        *sum_columns("total_patients"),
    )
    # Each window partition holds only a few blocks, regardless of provider size.
    running_window = Window.partitionBy(*keys).orderBy("block_start")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks_df = blocks_df.withColumns(
        {
            "before_block": F.sum("total_patients").over(running_window)
            - col("total_patients"),
            "everyone": F.sum("total_patients").over(unbounded_window),
        }
    )
    histogram_df = explode_blocks(blocks_df, "so_far_in_block", "weeks")

    def percentile(percent: int) -> Column:
        cumulative = col("before_block") + col("so_far_in_block")
        return F.min(when(cumulative * 100 >= col("everyone") * percent, col("weeks")))

    percentiles_df = histogram_df.groupBy(*keys).agg(
        F.max("everyone").alias("total_patients"),
        percentile(50).alias("median_weeks"),
        percentile(90).alias("p90_weeks"),
        percentile(100).alias("longest_weeks"),
    )
    return mart.sizeable(percentiles_df).join(
        mart.providers, "provider_code", "left_semi"
    )


def approx_provider_rate_quantiles(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Return approximate provider breach rate quantiles by specialty and month, for benchmarking.

    Each quantile is an observed rate, with a rank error of at most 0.1% of the provider count.
    """
    mart = open_mart(spark, warehouse)
    keys = ("period_date", "treatment_function_code")
    percents = (10, 50, 90)
    totals_df = mart.sizeable(
        mart.monthly_totals("provider_code", "treatment_function_code")
    )
    quantiles = percentile_approx(
        breach_rate(), [percent / 100 for percent in percents], 1000
    )
    return totals_df.groupBy(*keys).agg(
        count("*").alias("provider_count"),
        *(
            quantiles[index].alias(f"p{percent}_pct")
            for index, percent in enumerate(percents)
        ),
    )


def dashboard_summary_table(
    spark: SparkSession, warehouse: WarehouseLike, output: str | None = None
) -> DataFrame:
    """Write monthly totals by region and specialty, with subtotals, to ``dashboard_summary``.

    Unmapped providers are kept under a null region, so every level sums to the national total.
    """
    mart = open_mart(spark, warehouse)
    store = open_output_store(spark, output, "dashboard")
    month_col, region_col, specialty_col = keys = (
        "period_date",
        "region_name",
        "treatment_function_code",
    )
    provider_totals_df = mart.with_region(
        mart.monthly_totals("provider_code", specialty_col), "left"
    )
    by_region = grouping(region_col) == 0
    by_specialty = grouping(specialty_col) == 0
    level = (
        when(by_region & by_specialty, "region_specialty")
        .when(by_region, "region")
        .when(by_specialty, "specialty")
        .otherwise("national")
    )
    # Pre-aggregate to the finest grain so the four grouping sets expand only a few rows.
    summary_df = (
        sum_measures_by(provider_totals_df, *keys)
        .groupingSets(
            [
                [month_col],
                [month_col, region_col],
                [month_col, specialty_col],
                list(keys),
            ],
            *keys,
        )
        .agg(level.alias("level"), *sum_columns(*MEASURES))
        .select(
            month_col,
            "level",
            region_col,
            specialty_col,
            *MEASURES,
            rounded_breach_rate(),
        )
    )
    store.replace(dashboard_summary=summary_df)
    store.publish()
    return store.read("dashboard_summary")
