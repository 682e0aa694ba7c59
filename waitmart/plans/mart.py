"""The data mart: a view of the warehouse that all queries are built on."""

import copy
import math
from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when

from waitmart.operators.totals import sum_measures_by, with_measures
from waitmart.rules import MIN_PATIENTS
from waitmart.session import create_small_df
from waitmart.sources.scratch import Stage
from waitmart.sources.warehouse import Warehouse

# Roughly one million fact rows on disk.
FACT_BYTES_PER_TASK = 8 * 1024 * 1024


class Mart:
    """A warehouse snapshot for analysis. Any query accepts it in place of a warehouse path.

    ``part_types`` filters to the given pathway types; by default all are aggregated together.
    ``as_of`` excludes later months, for point-in-time reruns of a report or model. ``min_patients``
    is the minimum waiting list size for a provider to be ranked or modelled.

    The provider and commissioner dimensions grow with the data, so broadcasting is left to Spark.
    They are joined only to aggregates, where even the largest provider has just a few rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        *,
        part_types: Collection[str] | None = None,
        as_of: date | None = None,
        min_patients: int = MIN_PATIENTS,
    ):
        self.warehouse = warehouse
        self._part_types = part_types
        self._as_of = as_of
        self._min_patients = min_patients

    @cached_property
    def facts(self) -> DataFrame:
        facts = self.warehouse.read("fact_waits")
        if self._part_types is not None:
            facts = facts.filter(col("rtt_part_type").isin(*self._part_types))
        if self._as_of is not None:
            facts = facts.filter(col("period_date") <= self._as_of)
        return facts

    @cached_property
    def fact_partitions(self) -> int:
        """The partition count for aggregations with nearly one group per fact row.

        Spark sizes tasks by compressed shuffle bytes, far less than the groups need in memory,
        and never creates more tasks than the session's shuffle partition count.
        """
        required_partitions = math.ceil(
            self.warehouse.stored_bytes("fact_waits") / FACT_BYTES_PER_TASK
        )
        return max(
            required_partitions, self.warehouse.spark.sparkContext.defaultParallelism
        )

    @cached_property
    def bands(self) -> DataFrame:
        return self.warehouse.lookup("dim_weeks_bands")

    @cached_property
    def providers(self) -> DataFrame:
        return self.warehouse.read("dim_providers").drop("created_at")

    @cached_property
    def commissioners(self) -> DataFrame:
        return self.warehouse.read("dim_commissioners").drop("created_at")

    @cached_property
    def specialties(self) -> DataFrame:
        return self.warehouse.lookup("dim_treatment_functions").drop("created_at")

    @cached_property
    def parent_regions(self) -> DataFrame:
        """The ``region_code`` for each ``provider_parent_code`` in the region map."""
        region_map = self.warehouse.lookup("dim_icb_region_map")
        return region_map.select(
            col("icb_code").alias("provider_parent_code"), "region_code"
        )

    @cached_property
    def months(self) -> DataFrame:
        """One row for each ``period_date`` that has facts."""
        if self._recorded_months is None:
            return self.facts.select("period_date").distinct()
        rows = [(month,) for month in self._recorded_months]
        return create_small_df(self.warehouse.spark, rows, "period_date date")

    @cached_property
    def is_latest(self) -> Column:
        """A predicate for the latest month with facts. As a filter, it is pushed down to the scan."""
        if self._recorded_months is None:
            return col("period_date") == self.facts.agg(F.max("period_date")).scalar()
        return col("period_date") == lit(max(self._recorded_months, default=None))

    @cached_property
    def waits(self) -> DataFrame:
        """Facts that match the band dimension, with measure columns and ``is_latest`` added."""
        return with_measures(self.facts, self.bands).withColumn(
            "is_latest", self.is_latest
        )

    def list_months(self) -> list[date]:
        """Return the months that have facts, oldest first."""
        return sorted(row.period_date for row in self.months.collect())

    def monthly_totals(self, *keys: str) -> DataFrame:
        """Aggregate patient totals by month and ``keys``."""
        return sum_measures_by(self.waits, *keys, "period_date")

    def latest_totals(self, *keys: str) -> DataFrame:
        """Aggregate patient totals by ``keys`` for the latest month."""
        return sum_measures_by(self.waits.filter("is_latest"), *keys)

    def sizeable(self, totals: DataFrame) -> DataFrame:
        """Filter to totals with at least ``min_patients``, so that rates are meaningful."""
        return totals.filter(col("total_patients") >= self._min_patients)

    def sizeable_providers(self) -> DataFrame:
        """Return the latest totals for known providers that meet the ``min_patients`` threshold."""
        totals = self.sizeable(self.latest_totals("provider_code"))
        return totals.join(self.providers, "provider_code")

    def with_region(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join provider attributes and ``region_name``; a ``left`` join keeps unmatched rows."""
        return (
            totals.join(self.providers, "provider_code", how)
            .join(self.parent_regions, "provider_parent_code", how)
            .join(self.warehouse.lookup("dim_regions"), "region_code", how)
        )

    def by_calendar_month(self) -> "Mart":
        """Return a copy with ``waits`` dates truncated to the month, for calendar arithmetic."""
        month_start = trunc("period_date", "month")
        return self._with_waits(self.waits.withColumn("period_date", month_start))

    def summarised(self, stage: Stage) -> "Mart":
        """Return a pre-aggregated copy, so that many reports can share one scan of the facts.

        It still supports totals by provider for any month, and by specialty for the latest month.
        """
        specialty_key = "treatment_function_code"
        latest_specialty = when(col("is_latest"), col(specialty_key)).alias(
            specialty_key
        )
        totals = sum_measures_by(
            self.waits, "period_date", "is_latest", "provider_code", latest_specialty
        )
        return self._with_waits(stage(totals))

    def with_totals(self, totals: DataFrame) -> "Mart":
        """Return a copy backed by precomputed ``totals``, for queries by month and provider."""
        return self._with_waits(totals.withColumn("is_latest", self.is_latest))

    @cached_property
    def _recorded_months(self) -> list[date] | None:
        """This mart's months according to load metadata, or None if a scan is required."""
        recorded_months = self.warehouse.recorded_months()
        if recorded_months is None or self._part_types is not None:
            return None
        cutoff = self._as_of or date.max
        return [month for month in recorded_months if month <= cutoff]

    def _with_waits(self, waits: DataFrame) -> "Mart":
        mart = copy.copy(self)
        mart.waits = waits
        return mart


WarehouseLike = str | Warehouse | Mart


def open_mart(spark: SparkSession, warehouse: WarehouseLike) -> Mart:
    """Return a mart from a warehouse path, an open ``Warehouse`` or an existing ``Mart``."""
    if isinstance(warehouse, Mart):
        return warehouse
    return Mart(
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    )
