"""Month-on-month provider trends.

Window functions run on aggregated data, so each window partition has one row per month regardless
of provider size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    trunc,
    when,
    zeroifnull,
)

from waitmart.functions.periods import month_number, next_month
from waitmart.functions.rates import breach_rate, rounded_breach_rate
from waitmart.operators.blocks import (
    BLOCK_SIZE,
    group_in_blocks,
    aggregate_per_slot,
    explode_blocks,
)
from waitmart.operators.ranking import top_n_per_group
from waitmart.plans.mart import WarehouseLike, open_mart
from waitmart.operators.totals import sum_columns
from waitmart.rules import LEADERBOARD_SIZE, MIN_PATIENTS
from waitmart.sources.scratch import checkpointed

WEEKS_PER_MONTH = 4


def provider_reporting_gaps(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return each provider's missing months, which month-on-month trends silently skip."""
    mart = open_mart(spark, warehouse)
    month = trunc("period_date", "month")
    next_reported_month = lead(month).over(
        Window.partitionBy("provider_code").orderBy("period_date")
    )
    gaps = (
        mart.facts.select("provider_code", "period_date")
        .distinct()
        .withColumns(
            {
                "start": next_month("period_date"),
                "end": add_months(next_reported_month, -1),
            }
        )
        .filter(col("start") <= col("end"))
    )
    missing_month = explode(sequence("start", "end", expr("INTERVAL 1 MONTH")))
    loaded_months = mart.months.agg(collect_set(month)).scalar()
    return gaps.select(
        "provider_code", missing_month.alias("missing_month")
    ).withColumn(
        "whole_month_missing", ~array_contains(loaded_months, col("missing_month"))
    )


def provider_volume_jumps(
    spark: SparkSession,
    warehouse: WarehouseLike,
    factor: int = 2,
    min_patients: int = MIN_PATIENTS,
) -> DataFrame:
    """Return provider-months where the list size fell or rose by more than a factor of ``factor``.

    Such changes suggest a partial or duplicated submission.
    """
    provider_window = Window.partitionBy("provider_code").orderBy("period_date")
    total = col("total_patients")
    prior_total = col("prior_total_patients")
    direction = when(total * factor < prior_total, "drop").when(
        total > prior_total * factor, "rise"
    )
    return (
        open_mart(spark, warehouse)
        .facts.groupBy("provider_code", "period_date")
        .agg(F.sum("patient_count").alias("total_patients"))
        .select(
            "provider_code",
            "period_date",
            lag("period_date").over(provider_window).alias("prior_period_date"),
            total,
            lag(total).over(provider_window).alias("prior_total_patients"),
        )
        .withColumn("direction", direction)
        .filter(
            col("direction").isNotNull()
            & (greatest(total, prior_total) >= min_patients)
        )
    )


def provider_specialty_trend(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Return breach rates by provider, specialty and calendar month.

    The prior-month rate and rolling average use calendar ranges, so neither substitutes an
    earlier month for a missing one.
    """
    group_keys = ("provider_code", "treatment_function_code")
    window = Window.partitionBy(*group_keys).orderBy("month_number")
    prior_month_window = window.rangeBetween(-1, -1)
    rolling_window = window.rangeBetween(-2, 0)
    rate = col("breach_rate_pct")
    return (
        open_mart(spark, warehouse)
        .by_calendar_month()
        .monthly_totals(*group_keys)
        .filter(col("total_patients") > 0)
        .select("*", breach_rate(), month_number("period_date").alias("month_number"))
        .select(
            *group_keys,
            "period_date",
            "total_patients",
            rate,
            F.max(rate).over(prior_month_window).alias("prior_month_breach_rate_pct"),
            avg(rate).over(rolling_window).alias("rolling_3month_avg_breach_rate_pct"),
            count(rate).over(rolling_window).cast("int").alias("months_averaged"),
        )
    )


def waiting_list_flow(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return patient inflow and outflow per provider and specialty between consecutive months.

    A calendar month is treated as four weeks, so patients with shorter waits count as joined. Every
    other band is tracked as a cohort: a decrease counts as left, and an increase as unexplained
    (e.g. a transfer or correction). Invariant: closing = opening + joined + unexplained - left.
    """
    mart = open_mart(spark, warehouse).by_calendar_month()
    group_keys = ("provider_code", "treatment_function_code")
    weeks = col("band_lower").cast("int")
    patients = col("total_patients")
    null = lit(None)
    next_month_band = least(weeks + WEEKS_PER_MONTH, col("last_band"))
    stacked_balances = stack(
        lit(2),
        next_month("period_date"),
        next_month_band,
        patients,
        null,
        col("period_date"),
        when(weeks >= WEEKS_PER_MONTH, weeks),
        null,
        patients,
    ).alias("period_date", "cohort", "opening", "closing")
    last_band = mart.warehouse.read("dim_weeks_bands").agg(F.max("band_lower")).scalar()
    num_partitions = mart.fact_partitions
    blocks = group_in_blocks(
        mart.waits, weeks, *group_keys, "period_date", partitions=num_partitions
    ).agg(
        aggregate_per_slot("sum(if(slot = {}, total_patients, NULL))").alias(
            "total_patients"
        )
    )
    # Aggregated by band, each provider-specialty key has few rows per month and fits in one partition.
    balances = (
        explode_blocks(
            blocks.repartition(num_partitions, *group_keys),
            "total_patients",
            "band_lower",
        )
        .filter(patients.isNotNull())
        .withColumn("last_band", last_band)
        .select(*group_keys, stacked_balances)
        .withColumn("growth", zeroifnull("closing") - zeroifnull("opening"))
    )
    cohorts = group_in_blocks(balances, col("cohort"), *group_keys, "period_date").agg(
        aggregate_per_slot("sum(if(slot = {}, growth, 0))").alias("growths"),
        *sum_columns("opening", "closing", "growth"),
    )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    growth = col("growth")
    is_cohort = isnotnull("block_start")
    positive_growth = sum(
        greatest(col("growths")[slot], lit(0)) for slot in range(BLOCK_SIZE)
    )
    return (
        cohorts.groupBy(*group_keys, "period_date")
        .agg(
            F.sum("opening").alias("opening_patients"),
            sum_if(growth, ~is_cohort).alias("joined_patients"),
            sum_if(positive_growth - growth, is_cohort).alias("left_patients"),
            sum_if(positive_growth, is_cohort).alias("unexplained_patients"),
            F.sum("closing").alias("closing_patients"),
        )
        .dropna(subset=["opening_patients", "closing_patients"])
    )


def leaderboard_history(
    spark: SparkSession, warehouse: WarehouseLike, places: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each month's top providers by breach rate, with their rank in the prior loaded month.

    The prior rank may fall outside the top ``places``. It is computed by counting the providers
    with a higher rate in that month, which avoids ranking every provider. Each broadcast DataFrame
    has at most ``places`` rows per month.
    """
    mart = open_mart(spark, warehouse)
    totals = mart.sizeable(mart.monthly_totals("provider_code"))
    totals = checkpointed(totals.join(mart.providers, "provider_code", "left_semi"))
    month_column = "period_date"
    months = mart.months.withColumn(
        "prior_month", lag(month_column).over(Window.orderBy(month_column))
    )
    top_providers = top_n_per_group(
        totals,
        breach_rate(),
        "breach_rank",
        key="provider_code",
        places=places,
        within=[month_column],
    )
    top_providers = checkpointed(top_providers.join(broadcast(months), month_column))

    join_keys = ["prior_month", "provider_code"]
    rates = totals.select(
        col(month_column).alias("prior_month"), "provider_code", breach_rate()
    )
    top_provider_prior_rates = rates.join(
        broadcast(top_providers), join_keys, "left_semi"
    ).select(*join_keys, col("breach_rate_pct").alias("own_rate"))
    higher_rate_count = count_if(col("breach_rate_pct") > col("own_rate"))
    prior_ranks = (
        rates.drop("provider_code")
        .join(broadcast(top_provider_prior_rates), "prior_month")
        .filter(col("breach_rate_pct") >= col("own_rate"))
        .groupBy(*join_keys)
        .agg((higher_rate_count + 1).cast("int").alias("prior_rank"))
    )
    return top_providers.join(broadcast(prior_ranks), join_keys, "left").select(
        "period_date",
        "provider_code",
        rounded_breach_rate(),
        "breach_rank",
        "prior_rank",
    )
