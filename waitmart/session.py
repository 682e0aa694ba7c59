"""SparkSession setup and utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance and housekeeping settings only; they do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes only a few month partitions, so it can skip sorting by month.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # One load generates more classes than the default cache holds, and streaming jobs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8


def start_session(
    app_name: str = "waitmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get a session with the recommended settings. ``spark-submit`` sets master and resources."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def enable_concurrent_writers(spark: SparkSession, num_partitions: int) -> None:
    """Let a task write this many output partitions concurrently, avoiding a sort and spill.

    The limit is never lowered, as that would break a write that another thread has already
    planned without a sort.
    """
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    # Spark falls back to sorting as soon as the limit is reached.
    if int(spark.conf.get(config_key)) <= num_partitions:
        spark.conf.set(config_key, str(num_partitions + 1))


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def repartition_if_needed(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition across all cores if the input splits would leave at least half of them idle.

    Raw data compresses well, so even a small file can be costly to process. Large tables are
    returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, id_col) if 2 * df.rdd.getNumPartitions() <= cores else df
    )
