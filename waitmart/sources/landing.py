"""Readers for Parquet landing tables, and parsing options for raw CSV files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from waitmart.rules import MISSING_MARKERS
from waitmart.sources.files import escape_glob
from waitmart.sources.schemas import LANDED_TABLES, LOOKUP_COLUMNS


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``extract_rows``, ``archive_files``, ``archive_lines`` or ``region_lookup``."""
    path = escape_glob(f"{folder}/{table}.parquet")
    return spark.read.schema(LANDED_TABLES[table]).parquet(path)


@dataclass(frozen=True)
class CsvDialect:
    """Parsing options for source CSV files.

    An unquoted empty field is always null, as is any value in ``missing``. ``multi_line`` allows
    line breaks in quoted fields, but prevents Spark from splitting a file across tasks.
    """

    missing: tuple[str, ...] = ("", *MISSING_MARKERS)
    multi_line: bool = False

    def reader(self, spark: SparkSession, columns: list[str]) -> DataFrameReader:
        """Return a reader with an all-string schema, so that codes like ``007`` stay intact."""
        schema = StructType([StructField(name, StringType()) for name in columns])
        # A sentinel nullValue that no file contains keeps quoted empty strings distinct from null.
        return spark.read.schema(schema).options(
            header=True, escape='"', multiLine=self.multi_line, nullValue="\0\0"
        )

    def value(self, column: Column) -> Column:
        """Replace missing-value markers with null."""
        return when(~column.isin(*self.missing), column) if self.missing else column


def read_lookup_file(
    spark: SparkSession, path: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read the ten-column region lookup by position, as its headers change with each release."""
    *string_cols, id_col = LOOKUP_COLUMNS
    reader = dialect.reader(spark, list(LOOKUP_COLUMNS)).options(
        mode="FAILFAST", columnPruning=False
    )
    return reader.csv(escape_glob(str(path))).select(
        *(dialect.value(col(name)).alias(name) for name in string_cols),
        col(id_col).cast("bigint"),
    )
