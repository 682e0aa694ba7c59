"""Star schema warehouse with six dimensions and one fact table managed by month."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)

from waitmart.operators.tallies import ObservedMetrics
from waitmart.sources.files import listing_digest
from waitmart.sources.schemas import STAR_TABLES
from waitmart.sources.scratch import new_scratch_path
from waitmart.sources.store import TablePart, Table, TableStore

# Maximum on-disk size at which a lookup table is broadcast.
BROADCAST_BYTES = 4 * 1024 * 1024
# Observed metrics check each row against every month, so larger backfills are counted by
# scanning the written files instead.
TALLIED_MONTHS = 12


class MonthSize(NamedTuple):
    rows: int = 0
    patients: int = 0


class Warehouse(TableStore):
    """Table store for the star schema under ``root``.

    A table that has never been published falls back to the unmanaged ``<table>.parquet`` file or
    directory in ``root``, to which external writers may keep adding files. Pass ``copy_of`` to
    initialize a new warehouse as a shallow clone of another. No data files are copied or moved in
    either case, and writes to a clone never affect the original.
    """

    def __init__(self, spark: SparkSession, root: str, copy_of: str | None = None):
        super().__init__(spark, root)
        self._digests: dict[str, str] = {}
        if copy_of and not self.version:
            original = Warehouse(spark, copy_of)
            self.notes = original.notes
            for name, table in original.tables.items():
                parts = [
                    replace(p, path=original.folder.path_of(p.path))
                    for p in table.parts
                ]
                self.tables[name] = Table(table.schema, parts)
        for name, schema in STAR_TABLES.items():
            if name not in self.tables and self.folder.exists(f"{name}.parquet"):
                self.tables[name] = Table(schema, [TablePart(f"{name}.parquet")])

    def create_missing_tables(self) -> None:
        """Register an empty table for each star schema table that does not exist yet."""
        for name, schema in STAR_TABLES.items():
            self.tables.setdefault(name, Table(schema, []))

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table, adding a broadcast hint if it is within ``BROADCAST_BYTES``."""
        size_bytes = self.stored_bytes(name)
        return (
            broadcast(self.read(name))
            if size_bytes <= BROADCAST_BYTES
            else self.read(name)
        )

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(self.folder.size(part.path) for part in self._parts(name))

    def plain_facts(self) -> list[TablePart]:
        """Return the unmanaged parts of the fact table, i.e. those not written by a load."""
        return [part for part in self._parts("fact_waits") if part.months is None]

    def recorded_months(self) -> dict[date, MonthSize] | None:
        """Return row and patient counts for each non-empty month from stored metadata.

        Return None if there is no fact table, or if counts for unmanaged files are missing or stale.
        """
        if "fact_waits" not in self.tables:
            return None
        totals = {}
        for part in self._parts("fact_waits"):
            if (sizes := self._recorded_sizes(part)) is None:
                return None
            for month, (rows, patients) in sizes.items():
                subtotal = totals.get(month, MonthSize())
                totals[month] = MonthSize(
                    subtotal.rows + rows, subtotal.patients + patients
                )
        return {
            date.fromisoformat(m): size
            for m, size in sorted(totals.items())
            if size.rows
        }

    def month_sizes(self) -> dict[date, MonthSize]:
        """Return row and patient counts for each non-empty month.

        Only unmanaged files are scanned, and only when their cached counts are missing or stale.
        """
        if "fact_waits" not in self.tables:
            raise FileNotFoundError(
                f"there is no table fact_waits under {self.folder.path}"
            )
        if self.recorded_months() is None:
            schema = STAR_TABLES["fact_waits"]
            self.notes["plain_sizes"] = {
                self._digest(part): self._count(
                    self.scan(Table(schema, [TablePart(part.path)]))
                )
                for part in self.plain_facts()
            }
        return self.recorded_months()

    def add_members(self, dimension: str, members_df: DataFrame) -> DataFrame:
        """Append rows to a dimension with a load timestamp and return the stored rows."""
        timestamped_df = members_df.withColumn("created_at", current_timestamp())
        return self.append(dimension, cast_to_table_schema(timestamped_df, dimension))

    def store_facts(self, facts_df: DataFrame, months: Collection[date]) -> None:
        """Overwrite ``months`` with ``facts_df``, assigning surrogate keys and a load timestamp."""
        new_months = set(months) - self.month_sizes().keys()
        last_id = self.notes.get("last_fact_id", 0)
        keyed_df = facts_df.withColumns(
            {
                "fact_id": monotonically_increasing_id() + last_id + 1,
                "created_at": current_timestamp(),
            }
        )
        typed_df = cast_to_table_schema(keyed_df, "fact_waits")
        if len(months) <= TALLIED_MONTHS:
            size_exprs = [lit(1), col("patient_count")]
            metrics = ObservedMetrics(
                typed_df, "period_date", months, size_exprs, last_id=F.max("fact_id")
            )
            self.replace_months("fact_waits", metrics.rows, months, new_months)
            sizes = {
                month.isoformat(): MonthSize(*sums)
                for month, sums in metrics.sums().items()
            }
            self.notes["last_fact_id"] = metrics.overall("last_id") or last_id
        else:
            stored_df = self.replace_months("fact_waits", typed_df, months, new_months)
            sizes = {month.isoformat(): MonthSize() for month in months} | self._count(
                stored_df
            )
        self.notes.setdefault("month_sizes", {}).update(sizes)

    def _recorded_sizes(self, part: TablePart) -> dict[str, MonthSize] | None:
        if part.months is not None:
            return {month: self.notes["month_sizes"][month] for month in part.months}
        cached_sizes = self.notes.get("plain_sizes")
        if not cached_sizes or (sizes := cached_sizes.get(self._digest(part))) is None:
            return None
        return {
            month: size for month, size in sizes.items() if month not in part.replaced
        }

    def _digest(self, part: TablePart) -> str:
        if part.path not in self._digests:
            self._digests[part.path] = listing_digest(
                self.spark, self.folder.path_of(part.path)
            )
        return self._digests[part.path]

    def _count(self, facts_df: DataFrame) -> dict[str, MonthSize]:
        """Count rows and patients per month, and advance the ``last_fact_id`` high-water mark."""
        month_stats = (
            facts_df.groupBy("period_date")
            .agg(
                count("*").alias("rows"),
                F.sum("patient_count").alias("patients"),
                F.max("fact_id").alias("last_id"),
            )
            .collect()
        )
        last_ids = [
            self.notes.get("last_fact_id", 0),
            *(row.last_id for row in month_stats),
        ]
        self.notes["last_fact_id"] = max(last_ids)
        return {
            row.period_date.isoformat(): MonthSize(row.rows, row.patients)
            for row in month_stats
        }


def cast_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a warehouse table's columns in schema order and cast them to their declared types."""
    columns = (column.split() for column in STAR_TABLES[table].split(", "))
    return df.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns)
    )


def open_target_warehouse(
    spark: SparkSession, source: str, warehouse: str | None
) -> Warehouse:
    """Open ``warehouse`` if given, otherwise shallow-clone ``source`` into shared scratch storage."""
    if warehouse:
        return Warehouse(spark, warehouse)
    return Warehouse(spark, new_scratch_path(spark, "trial-warehouse"), copy_of=source)
