"""Helpers for reading file streams and processing them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waitmart.sources.files import Folder, escape_glob
from waitmart.sources.store import VERSION_FILES, TableStore


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    With an ``interval`` (such as ``"5 minutes"``), the query runs until stopped. Without one, it
    processes all available data and terminates, which suits scheduled jobs. ``files_per_batch``
    limits the size of a micro-batch, and therefore how much is reprocessed after a failure.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    trigger_config: TriggerConfig,
    **options,
) -> DataFrame:
    """Read a Parquet file or directory as a streaming DataFrame."""
    # By default, Spark ignores a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **options)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    parent_path, name = path.rsplit("/", 1)
    parent_dir = Folder(spark, parent_path)
    if not parent_dir.exists(name):
        raise FileNotFoundError(f"there is no {name} to follow in {parent_dir.path}")
    if parent_dir.is_folder(name):
        reader = reader.option("basePath", parent_dir.path_of(name))
    # Passing the path as a glob lets the source be a single file as well as a directory.
    return reader.parquet(f"{escape_glob(parent_dir.path)}/{{{name}}}")


def read_version_stream(store: TableStore) -> DataFrame:
    """Return a stream with one row per version published to the store."""
    return store.spark.readStream.text(
        f"{escape_glob(store.folder.path)}/{VERSION_FILES}"
    )


def run_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run ``process_batch`` on each micro-batch, resuming from ``checkpoint_path`` on restart."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    query = writer.trigger(**trigger_kwargs).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
