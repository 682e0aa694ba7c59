"""Shared helpers for reading a corpus and applying operator results to it.

A corpus has an integer ``doc_id`` and a ``text`` column. Both are nullable and ids are not
necessarily unique, so results identify a row by its id together with a hash of its text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, to_json, xxhash64

from waitmart.sources.files import Folder, escape_glob

# Below this many bytes per core, a table has too few row groups to keep all cores busy.
_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ids and texts from ``documents``, repartitioning a small table across all cores."""
    texts_df = read_table(spark, folder, "documents").select("doc_id", "text")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, folder).size("documents.parquet") < num_cores * _BYTES_PER_CORE
    )
    return texts_df.repartition(num_cores, "doc_id") if is_small else texts_df


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def row_key() -> Column:
    """Build a key that rows share only if both id and text match. It sorts by id, nulls last."""
    return F.struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def keep_rows_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` for each ``row_key`` in ``keys_df``.

    The texts are shuffled once, after map-side deduplication.
    """
    keyed_df = _pack_with_row_key(documents)
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker))
    deduplicated_df = keyed_df.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated_df.join(keys_df.select("row_key"), "row_key").select("row.*")


def drop_rows_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the full rows of ``documents`` whose ``row_key`` is not in ``keys_df``."""
    return (
        _pack_with_row_key(documents)
        .join(keys_df.select("row_key"), "row_key", "anti")
        .select("row.*")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    return unpack_rows(df.select(F.struct("*").alias("row"), struct.alias("added")))


def unpack_rows(packed_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, then ``added``, whose fields replace those of the same name.

    Operators pack their input into one struct to avoid name collisions with intermediate columns.
    """
    added_names = packed_df.schema["added"].dataType.names
    replaced_names = {name.lower() for name in added_names}
    retained_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in retained_names), "added.*"
    )


def _pack_with_row_key(documents: DataFrame) -> DataFrame:
    return documents.select(row_key().alias("row_key"), F.struct("*").alias("row"))
