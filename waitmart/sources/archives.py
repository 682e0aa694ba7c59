"""Read archived CSV files as two tables: header lines and data lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waitmart.rules import FULL_EXTRACT_SUFFIX
from waitmart.session import repartition_if_needed
from waitmart.sources.landing import read_landed
from waitmart.sources.raw_folder import get_csv_fallback
from waitmart.sources.scratch import checkpointed


class Archive:
    """Reads landed ``archive_files`` and ``archive_lines`` tables, falling back to CSV extracts."""

    def __init__(self, spark: SparkSession, source: str):
        self._spark, self._source = spark, source
        self._csv = get_csv_fallback(spark, source, "archive_files")

    def files(self) -> DataFrame:
        if self._csv:
            return self._csv.header_table()
        return read_landed(self._spark, self._source, "archive_files")

    def full_extracts(self) -> DataFrame:
        return self.files().filter(col("file_name").endswith(FULL_EXTRACT_SUFFIX))

    def lines(self) -> DataFrame:
        if self._csv:
            return self._csv.line_table(checkpointed)
        return repartition_if_needed(
            read_landed(self._spark, self._source, "archive_lines"), "line_id"
        )
