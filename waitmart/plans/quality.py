"""Post-load data quality checks for issues that would silently distort the reports."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    median,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from waitmart.functions.periods import month_number
from waitmart.functions.rates import rounded_breach_rate
from waitmart.operators.joins import Lookup, flag_key_matches, left_join_lookups
from waitmart.operators.repeats import (
    flag_possible_duplicates,
    is_duplicate,
    repeated_fact_keys,
)
from waitmart.operators.totals import (
    MEASURES,
    count_rows_per_frame,
    sum_columns,
    with_measures,
)
from waitmart.plans.mart import WarehouseLike, Mart, open_mart
from waitmart.rules import PLAUSIBLE_RATE_PCT
from waitmart.session import run_concurrently, repartition_if_needed
from waitmart.sources.schemas import FACT_KEY, LIST_KEY
from waitmart.sources.scratch import Stage, staging
from waitmart.sources.store import TableStore, open_output_store

# A month is an outlier if its fact count deviates from the median by more than this percentage.
VOLUME_TOLERANCE_PCT = 30
# HyperLogLog sketches with 2**15 registers have a standard error of about 0.6%.
_SKETCH_BITS = 15
_PROVIDER_MONTH = ("period_date", "provider_code")


class FactProfile(NamedTuple):
    """Single-pass fact aggregates, shared by the checks and any report by provider and month.

    ``counts`` has a few rows per month and provider, and ``totals`` covers known bands only.
    ``suspects`` holds the candidate duplicate keys, each with its ``fact_rows`` count.
    """

    counts: DataFrame
    totals: DataFrame
    suspects: DataFrame


def check_month_volume(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Count facts, providers and patients per month. Outliers indicate a partial or double load."""
    return _monthly_volumes(
        _aggregate_by_provider_month(open_mart(spark, warehouse).facts)
    )


def check_month_coverage(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Compare the number of loaded months with their date range. A gap indicates a missed file."""
    return _month_coverage(open_mart(spark, warehouse).facts)


def check_orphan_keys(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Count facts whose provider, specialty or band key is missing from its dimension."""
    mart = open_mart(spark, warehouse)
    facts = flag_key_matches(
        mart.facts, mart.specialties, "treatment_function_code", "known_specialty"
    )
    return _count_orphans(_build_profile(facts, mart.bands), mart)


def check_orphan_commissioners(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Return commissioner codes missing from the dimension, with their fact counts and date ranges.

    The commissioner key is nullable, which is why ``check_orphan_keys`` excludes it.
    """
    mart = open_mart(spark, warehouse)
    code_usage = (
        mart.facts.dropna(subset="commissioner_code")
        .groupBy("commissioner_code")
        .agg(
            count("*").alias("fact_rows"),
            F.min("period_date").alias("first_month"),
            F.max("period_date").alias("last_month"),
        )
    )
    return code_usage.join(mart.commissioners, "commissioner_code", "left_anti")


def check_duplicate_facts(
    spark: SparkSession, warehouse: WarehouseLike, profile: FactProfile | None = None
) -> DataFrame:
    """Find duplicate fact keys, including those the load misses due to a null commissioner.

    Pass the warehouse's ``profile`` to avoid rescanning the facts.
    """
    if profile:
        return repeated_fact_keys(profile.suspects, counted_in="fact_rows")
    mart = open_mart(spark, warehouse)
    duplicate_candidates = flag_possible_duplicates(
        mart.facts, mart.fact_partitions
    ).filter("may_repeat")
    return repeated_fact_keys(duplicate_candidates).drop("first_of_key")


def check_providers_without_region(
    spark: SparkSession, warehouse: WarehouseLike
) -> DataFrame:
    """Find providers excluded from regional figures because their care board is unmapped."""
    mart = open_mart(spark, warehouse)
    return (
        mart.providers.dropna(subset="provider_parent_code")
        .join(mart.parent_regions, "provider_parent_code", "left_anti")
        .select(*mart.providers.columns)
    )


def check_monthly_rate_range(
    spark: SparkSession,
    warehouse: WarehouseLike,
    plausible: tuple[float, float] = PLAUSIBLE_RATE_PCT,
) -> DataFrame:
    """Return each month's national breach rate and whether it is in the ``plausible`` range."""
    return _flag_rates_in_range(open_mart(spark, warehouse).monthly_totals(), plausible)


def region_match_coverage(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Count all providers and those with a match in the region map."""
    mart = open_mart(spark, warehouse)
    return flag_key_matches(
        mart.providers, mart.parent_regions, "provider_parent_code", "matched"
    ).agg(
        count("*").alias("total_providers"),
        count_if("matched").alias("matched_providers"),
    )


def unmatched_parent_sample(
    spark: SparkSession, warehouse: WarehouseLike, size: int = 10
) -> DataFrame:
    """Return the first ``size`` care boards missing from the region map, for manual review."""
    parent_cols = ("provider_parent_code", "provider_parent_name")
    unmatched_parents = (
        check_providers_without_region(spark, warehouse).select(*parent_cols).distinct()
    )
    return unmatched_parents.orderBy(*map(asc_nulls_last, parent_cols)).limit(size)


def approx_month_volume(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Estimate distinct providers and waiting lists per month, shuffling only small HLL sketches."""
    # Hash outside the aggregate so that hashing stays in whole-stage codegen.
    key_hashes = {
        "approx_providers": xxhash64("provider_code"),
        "approx_waiting_lists": xxhash64(*LIST_KEY),
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_BITS)).alias(name)
        for name in key_hashes
    )
    facts = open_mart(spark, warehouse).facts.withColumns(key_hashes)
    return facts.groupBy("period_date").agg(count("*").alias("fact_rows"), *estimates)


def quality_check_run(
    spark: SparkSession,
    warehouse: WarehouseLike,
    output: str | None = None,
    plausible: tuple[float, float] = PLAUSIBLE_RATE_PCT,
) -> DataFrame:
    """Run the six post-load checks, write their output and return the finding count for each.

    Findings never fail the run. Each check is written to a table of the same name under ``output``,
    and the summary is written to ``check_results``.
    """
    store = open_output_store(spark, output, "quality")
    write_checks(open_mart(spark, warehouse), store, plausible)
    store.publish()
    return store.read("check_results")


def write_checks(
    mart: Mart,
    store: TableStore,
    plausible: tuple[float, float] = PLAUSIBLE_RATE_PCT,
    profile: FactProfile | None = None,
) -> None:
    """Write the ``quality_check_run`` tables, reusing the mart's ``profile`` if provided."""
    spark = store.spark
    with staging(spark) as stage:
        profile = profile or profile_facts(mart, stage)
        counts = profile.counts
        provider_months = counts.groupBy(*_PROVIDER_MONTH).agg(
            *sum_columns("fact_rows", "patients")
        )
        store.replace(
            month_volume=_monthly_volumes(provider_months),
            month_coverage=_month_coverage(counts),
            orphan_keys=_count_orphans(counts, mart),
            rate_range=_flag_rates_in_range(_banded_totals(counts), plausible),
            duplicate_facts=check_duplicate_facts(spark, mart, profile),
            providers_without_region=check_providers_without_region(spark, mart),
        )
    store.replace(check_results=_results(store))


def profile_facts(mart: Mart, stage: Stage) -> FactProfile:
    """Count fact key hashes, then aggregate the facts by month and provider.

    The few candidate duplicates are grouped by their full key for an exact comparison.
    """
    specialty_key = "treatment_function_code"
    facts = (
        flag_possible_duplicates(mart.facts, mart.fact_partitions)
        .join(
            _with_row_number_per_key(mart.specialties, specialty_key, "specialty_copy"),
            specialty_key,
            "left",
        )
        .withColumn("known_specialty", col("specialty_copy").isNotNull())
    )
    remaining_key_cols = (
        when(col("may_repeat"), col(name)).alias(name)
        for name in FACT_KEY
        if name not in _PROVIDER_MONTH
    )
    counts = stage(
        _build_profile(
            facts,
            _with_row_number_per_key(mart.bands, "band_id", "band_copy"),
            ["specialty_copy", "band_copy", "may_repeat", *remaining_key_cols],
        )
    )
    # Duplicate dimension keys fan out the join; the extra rows must not count as duplicate facts.
    deduped_counts = counts.filter(zeroifnull("specialty_copy") <= 1)
    return FactProfile(
        counts,
        totals=deduped_counts.filter(col("band_copy").isNotNull()).select(
            *_PROVIDER_MONTH, *MEASURES
        ),
        suspects=deduped_counts.filter(
            col("may_repeat") & (zeroifnull("band_copy") <= 1)
        ),
    )


def fact_constraint_enforcement(
    spark: SparkSession, warehouse: WarehouseLike, output: str | None = None
) -> DataFrame:
    """Enforce the four foreign keys and the unique key, and return the facts that violate them.

    Each fact is written once, either to ``sound_facts`` or, with its first violation, to
    ``quarantined_facts``. Before the write, one pass counts key hashes and another gathers the
    referenced codes and candidate duplicate keys, which are then compared exactly. Full fact rows
    are shuffled only if there are too many violating keys to broadcast, and then only the rows
    that may be in violation.
    """
    mart = open_mart(spark, warehouse)
    store = open_output_store(spark, output, "constraints")
    facts = mart.facts
    foreign_keys = {
        "unknown_provider": ("provider_code", mart.providers),
        "unknown_commissioner": ("commissioner_code", mart.commissioners),
        "unknown_treatment_function": ("treatment_function_code", mart.specialties),
        "unknown_band": ("band_id", mart.bands),
    }
    keys = [*(key for key, _ in foreign_keys.values()), "suspect"]
    distinct_keys = (
        flag_possible_duplicates(facts, mart.fact_partitions)
        .withColumn("suspect", when(col("may_repeat"), struct("fact_id", *FACT_KEY)))
        .groupingSets([[key] for key in keys], *keys)
        .agg(lit(True).alias("used"))
    )
    reason = coalesce(*foreign_keys, when(is_duplicate("fact_id"), "repeated_key"))

    with staging(spark) as stage:
        distinct_keys = stage(distinct_keys)
        duplicate_candidates = distinct_keys.select("suspect.*").dropna(
            subset="commissioner_code"
        )
        duplicate_keys = stage(
            repeated_fact_keys(duplicate_candidates).drop("duplicate_count")
        )

        def build_orphan_lookup(violation: str) -> Lookup:
            key, dimension = foreign_keys[violation]
            orphan_keys = (
                distinct_keys.select(key).dropna().join(dimension, key, "left_anti")
            )
            return stage(orphan_keys.withColumn(violation, lit(violation))), [key]

        lookups = run_concurrently(
            spark,
            (partial(build_orphan_lookup, violation) for violation in foreign_keys),
        )
        checked = left_join_lookups(
            repartition_if_needed(facts, "fact_id"),
            "fact_id",
            (duplicate_keys, FACT_KEY),
            *lookups,
        )
        store.split(
            checked.withColumn("reason", reason),
            when(col("reason").isNull(), "sound_facts").otherwise("quarantined_facts"),
            {
                "sound_facts": facts.columns,
                "quarantined_facts": [*facts.columns, "reason"],
            },
        )
    store.publish()
    quarantined = store.read("quarantined_facts")
    return quarantined.select("fact_id", "period_date", "patient_count", "reason")


def _results(store: TableStore) -> DataFrame:
    """Count each check's findings from its output table."""

    def sum_findings(check_name: str, count_col: Column) -> DataFrame:
        return store.read(check_name).agg(lit(check_name), zeroifnull(F.sum(count_col)))

    failing_rows_by_check = {
        "month_volume": _find_volume_outliers(store.read("month_volume")),
        "duplicate_facts": store.read("duplicate_facts"),
        "providers_without_region": store.read("providers_without_region"),
        "rate_range": store.read("rate_range").filter(~col("in_range")),
    }
    missing_months = col("months_expected_if_no_gap") - col("months_loaded")
    findings = (
        count_rows_per_frame(failing_rows_by_check, "check_name", "findings")
        .union(sum_findings("month_coverage", missing_months))
        .union(sum_findings("orphan_keys", col("row_count")))
    )
    return findings.withColumn("passed", col("findings") == 0)


def _aggregate_by_provider_month(
    facts: DataFrame, *aggregates: Column, split_by: Sequence[str | Column] = ()
) -> DataFrame:
    return facts.groupBy(*_PROVIDER_MONTH, *split_by).agg(
        count("*").alias("fact_rows"),
        F.sum("patient_count").alias("patients"),
        *aggregates,
    )


def _build_profile(
    facts: DataFrame, bands: DataFrame, split_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Aggregate metrics by month and provider for the volume, coverage, orphan and rate checks."""
    breach_flag = col("breach_flag")
    patient_count = col("patient_count")
    return _aggregate_by_provider_month(
        with_measures(facts, bands, "left"),
        count_if(~col("known_specialty")).alias("unknown_specialty_rows"),
        count_if(breach_flag.isNull()).alias("unknown_band_rows"),
        F.sum(when(breach_flag.isNotNull(), patient_count)).alias("banded_patients"),
        *sum_columns(*MEASURES),
        split_by=split_by,
    )


def _with_row_number_per_key(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Add a 1-based row number per key. It is always 1 when the keys are unique."""
    return dimension.withColumn(
        name, row_number().over(Window.partitionBy(key).orderBy(key))
    )


def _monthly_volumes(provider_months: DataFrame) -> DataFrame:
    return (
        provider_months.groupBy("period_date")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("*").alias("distinct_providers"),
            F.sum("patients").alias("total_patients"),
        )
        .orderBy("period_date")
    )


def _find_volume_outliers(volumes: DataFrame) -> DataFrame:
    # An unpartitioned window is safe here: there is only one row per month.
    with_median = volumes.withColumn(
        "median", median("fact_rows").over(Window.partitionBy())
    )
    deviation = F.abs(col("fact_rows") - col("median"))
    return with_median.filter(deviation * 100 > col("median") * VOLUME_TOLERANCE_PCT)


def _month_coverage(rows: DataFrame) -> DataFrame:
    earliest = F.min("period_date")
    latest = F.max("period_date")
    return (
        rows.select("period_date")
        .distinct()
        .agg(
            count("*").alias("months_loaded"),
            earliest.alias("earliest_month"),
            latest.alias("latest_month"),
            (month_number(latest) - month_number(earliest) + 1).alias(
                "months_expected_if_no_gap"
            ),
        )
    )


def _count_orphans(profile: DataFrame, mart: Mart) -> DataFrame:
    issues = {
        "orphaned provider_code": when(~col("known_provider"), col("fact_rows")),
        "orphaned treatment_function_code": col("unknown_specialty_rows"),
        "orphaned band_id": col("unknown_band_rows"),
    }
    counts = flag_key_matches(
        profile, mart.providers, "provider_code", "known_provider"
    ).agg(
        *(
            zeroifnull(F.sum(row_count)).alias(issue)
            for issue, row_count in issues.items()
        )
    )
    return counts.unpivot([], list(issues), "issue", "row_count")


def _banded_totals(profile: DataFrame) -> DataFrame:
    return (
        profile.filter(col("banded_patients").isNotNull())
        .groupBy("period_date")
        .agg(
            F.sum("banded_patients").alias("total_patients"),
            F.sum("breaching_patients").alias("breaching_patients"),
        )
    )


def _flag_rates_in_range(
    monthly_totals: DataFrame, plausible: tuple[float, float]
) -> DataFrame:
    in_range = coalesce(col("breach_rate_pct").between(*plausible), lit(False))
    rates = monthly_totals.select("period_date", rounded_breach_rate())
    return rates.withColumn("in_range", in_range).orderBy("period_date")
