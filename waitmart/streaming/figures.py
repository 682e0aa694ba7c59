"""Incremental maintenance of aggregate tables over a warehouse's facts.

A single stream covers both sources of facts: files appended to the unmanaged ``fact_waits.parquet``
directory, and months published or replaced by a load. Each fact is read once and added to persisted
monthly totals. These totals are the only state, so no watermark is needed and late data is never
dropped. The output table is derived from the totals and the dimensions at processing time.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from waitmart.operators.totals import sum_columns
from waitmart.plans.mart import WarehouseLike, Mart, open_mart
from waitmart.sources.schemas import STAR_TABLES
from waitmart.sources.scratch import staging
from waitmart.sources.store import TablePart, Table, TableStore
from waitmart.sources.warehouse import Warehouse
from waitmart.streaming.runner import (
    TriggerConfig,
    read_parquet_stream,
    run_foreach_batch,
    read_version_stream,
)

_FACT_SCHEMA = STAR_TABLES["fact_waits"]


@dataclass(frozen=True)
class AggregateSpec:
    """Definition of an aggregate table computed from ``fact_columns``.

    ``measure`` maps each fact to its grouping keys, including ``period_date``, and the ``amounts``
    columns to sum. ``report`` converts the totals for a set of months into report rows, each
    belonging to a single month. ``choose`` selects the final output from the report rows of all
    months.
    """

    table: str
    fact_columns: tuple[str, ...]
    measure: Callable[[Mart, DataFrame], DataFrame]
    amounts: tuple[str, ...]
    report: Callable[[Mart, DataFrame], DataFrame]
    choose: Callable[[DataFrame], DataFrame] = lambda df: df

    def summed(self, df: DataFrame) -> DataFrame:
        group_keys = [column for column in df.columns if column not in self.amounts]
        return df.groupBy(*group_keys).agg(*sum_columns(*self.amounts))


def maintain_aggregate(
    spark: SparkSession,
    spec: AggregateSpec,
    feed: str,
    dimensions: WarehouseLike | None,
    output: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream facts from the ``feed`` warehouse into an aggregate table and return the final table.

    The totals and output table are published together with the last batch ID, so a batch replayed
    after a restart is detected and skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        store = TableStore(session, output)
        warehouse = Warehouse(session, feed)
        # Ignoring saved state on batch 0 also lets the stream rebuild its table after losing its
        # checkpoint.
        previous_state = store.notes.get(spec.table, {}) if batch_id else {}
        if batch_id != previous_state.get("batch"):
            mart = open_mart(session, dimensions or warehouse)
            appended_df = batch_df.dropna(subset="period_date")
            if new_state := _apply_batch(
                store, spec, warehouse, mart, appended_df, previous_state
            ):
                store.notes[spec.table] = new_state | {"batch": batch_id}
                store.publish()

    initial_snapshot = Warehouse(spark, feed)
    if "fact_waits" not in initial_snapshot.tables:
        raise FileNotFoundError(
            f"{initial_snapshot.folder.path} has no loaded facts and no fact_waits.parquet"
        )
    paths = [
        initial_snapshot.folder.path_of(part.path)
        for part in initial_snapshot.plain_facts()
    ]
    # A new version only triggers a micro-batch; the batch handler looks up what was published.
    stream_df = read_version_stream(initial_snapshot).select(
        lit(None).cast("date").alias("period_date")
    )
    for path in paths:
        # Select columns on the stream, because a micro-batch scan cannot be pruned afterwards.
        unmanaged_df = read_parquet_stream(
            spark, path, _FACT_SCHEMA, trigger_config
        ).select(*spec.fact_columns)
        stream_df = unmanaged_df.unionByName(stream_df, allowMissingColumns=True)
    # If the unmanaged fact paths change, the stream restarts with a new checkpoint.
    paths_hash = hashlib.sha256(repr(paths).encode()).hexdigest()[:12]
    run_foreach_batch(
        stream_df,
        process_batch,
        f"{output}/_streams/{spec.table}-{paths_hash}",
        trigger_config,
    )

    store = TableStore(spark, output)
    if spec.table in store.tables:
        return store.read(spec.table)
    mart = open_mart(spark, dimensions or initial_snapshot)
    empty_df = initial_snapshot.scan(Table(_FACT_SCHEMA, [])).select(*spec.fact_columns)
    return spec.choose(spec.report(mart, spec.measure(mart, empty_df)))


def _apply_batch(
    store: TableStore,
    spec: AggregateSpec,
    feed: Warehouse,
    mart: Mart,
    appended_df: DataFrame,
    previous_state: dict,
) -> dict | None:
    """Update the totals and output table. Return the new state, or None if nothing changed."""
    new_state = {
        "loads": {
            m: part.path
            for part in feed.tables["fact_waits"].parts
            for m in part.months or ()
        },
        "dimensions": [
            part.path
            for name, table in sorted(mart.warehouse.tables.items())
            if name.startswith("dim_")
            for part in table.parts
        ],
    }
    pending_loads = dict(
        new_state["loads"].items() - previous_state.get("loads", {}).items()
    )
    changed_months = _update_totals(
        store, spec, feed, mart, appended_df, pending_loads, afresh=not previous_state
    )
    is_append_only = new_state.items() <= previous_state.items()
    if is_append_only and not changed_months:
        return None

    totals_df = store.read(f"{spec.table}_totals")
    is_changed = col("period_date").isin(changed_months)
    if is_append_only:
        report_df = spec.report(mart, totals_df.filter(is_changed))
        report_df = report_df.unionByName(store.read(spec.table).filter(~is_changed))
    else:
        report_df = spec.report(mart, totals_df)
    store.replace(**{spec.table: spec.choose(report_df)})
    return new_state


def _update_totals(
    store: TableStore,
    spec: AggregateSpec,
    feed: Warehouse,
    mart: Mart,
    appended_df: DataFrame,
    pending_loads: dict[str, str],
    afresh: bool,
) -> list[date]:
    """Merge appended facts and pending loads into the totals and return the changed months.

    ``pending_loads`` maps each month to the directory of its unprocessed load. A load supersedes
    any earlier load of that month, and also the month's unmanaged facts if it replaced them.
    """
    totals_table = f"{spec.table}_totals"
    month_col = col("period_date")
    is_loaded = col("is_loaded")
    parts = [
        TablePart(path, [m for m in pending_loads if pending_loads[m] == path])
        for path in set(pending_loads.values())
    ]
    loaded_df = feed.scan(Table(_FACT_SCHEMA, parts)).select(*spec.fact_columns)
    facts_df = loaded_df.withColumn("is_loaded", lit(True)).unionByName(
        appended_df.withColumn("is_loaded", lit(False)), allowMissingColumns=True
    )
    loaded_months = [date.fromisoformat(m) for m in pending_loads]
    replaced_months = [
        date.fromisoformat(m) for part in feed.plain_facts() for m in part.replaced
    ]
    with staging(store.spark) as stage:
        current_df = facts_df.filter(is_loaded | ~month_col.isin(replaced_months))
        totals_df = stage(spec.summed(spec.measure(mart, current_df)))
        changed_months = sorted(
            {
                *loaded_months,
                *(m for (m,) in totals_df.select(month_col).distinct().collect()),
            }
        )
        if afresh:
            store.tables.pop(totals_table, None)
        elif changed_months:
            is_stale = when(is_loaded, month_col.isin(loaded_months)).otherwise(
                month_col.isin(replaced_months)
            )
            existing_df = store.read(totals_table).filter(
                month_col.isin(changed_months) & ~is_stale
            )
            totals_df = spec.summed(totals_df.unionByName(existing_df))
        if afresh or changed_months:
            store.replace_months(totals_table, totals_df, changed_months)
    return changed_months
