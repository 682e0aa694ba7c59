"""Helpers to materialize intermediate results so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waitmart.sources.files import Folder, escape_glob

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    Both may be unset only in local mode, which then uses a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="waitmart-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory, for jobs with no output location."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that a lazily returned result can reuse it without recomputing."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame as Parquet. Staged data is deleted on exit.

    Unlike a checkpoint, a staged table has a known size, so Spark can decide at planning time
    whether to broadcast it. Reads also benefit from column pruning.
    """
    with Folder(spark, get_scratch_dir(spark)).temporary_child(
        "staging"
    ) as staging_dir:

        def stage(frame: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(escape_glob(path))

        yield stage
