"""Streaming ingestion of monthly extracts."""

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from waitmart.plans.loading import load_new_months
from waitmart.sources.extracts import TableExtracts
from waitmart.sources.files import escape_glob
from waitmart.sources.schemas import LANDED_EXTRACT_SCHEMA
from waitmart.sources.warehouse import Warehouse, open_target_warehouse
from waitmart.streaming.runner import (
    TriggerConfig,
    read_parquet_stream,
    run_foreach_batch,
)

# Warehouse metadata key that tracks the months loaded by this stream.
_LEDGER_KEY = "streamed_months"


def stream_monthly_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load each new month from the first extract received for it, however late it arrives.

    The stream reads ``extract_rows.parquet`` in ``source``. Each extract must land atomically,
    either as a single file or as a directory moved into place. A micro-batch includes all available
    files, so an extract is never split across batches. Replaying a batch after a restart is
    idempotent: its months are either fully published or absent, so no rows are duplicated or lost.

    Return fact row and patient totals by month and provider for all months loaded by the stream,
    including in earlier runs. If ``warehouse`` is omitted, do a dry run against a shallow clone of
    the warehouse in ``source``. See ``TriggerConfig`` for ``interval``.
    """
    target = open_target_warehouse(spark, source, warehouse)
    target.create_missing_tables()
    if not target.version:
        target.publish()
    root = target.folder.path
    trigger_config = TriggerConfig(interval)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A micro-batch scan cannot be pruned. Re-reading its files in batch mode allows pruning,
        # so the band values of skipped extracts are never read.
        session = batch_df.sparkSession
        paths = [
            escape_glob(unquote(row.file_path)) for row in batch_df.distinct().collect()
        ]
        if paths:
            landed_df = session.read.schema(LANDED_EXTRACT_SCHEMA).parquet(*paths)
            extracts = TableExtracts(landed_df, by_arrival=True)
            load_new_months(Warehouse(session, root), extracts, ledger=_LEDGER_KEY)

    stream_df = read_parquet_stream(
        spark,
        f"{source}/extract_rows.parquet",
        LANDED_EXTRACT_SCHEMA,
        trigger_config,
        recursiveFileLookup=True,
    )
    run_foreach_batch(
        stream_df.select("_metadata.file_path"),
        load_batch,
        f"{root}/_streams/extracts",
        trigger_config,
    )

    updated_warehouse = Warehouse(spark, root)
    months = map(date.fromisoformat, updated_warehouse.notes.get(_LEDGER_KEY, []))
    loaded_df = updated_warehouse.read("fact_waits").filter(
        col("period_date").isin(*months)
    )
    return loaded_df.groupBy("period_date", "provider_code").agg(
        count("*").alias("fact_rows"), F.sum("patient_count").alias("total_patients")
    )
