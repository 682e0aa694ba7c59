"""Discover and read CSV extracts in the raw data folder."""

from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    timestamp_millis,
)

from waitmart.operators.joins import materialize_and_broadcast_if_small
from waitmart.rules import FULL_EXTRACT_SUFFIX
from waitmart.session import create_small_df
from waitmart.sources.files import FileStatus, Folder, escape_glob
from waitmart.sources.schemas import LANDED_TABLES
from waitmart.sources.scratch import Stage, new_scratch_path


@dataclass(frozen=True)
class Delivery:
    """An extract's directory entry and its ordered part files."""

    entry: FileStatus
    parts: list[FileStatus]

    @property
    def size(self) -> int:
        return sum(part.size for part in self.parts)

    @property
    def modified(self) -> int:
        return max(part.modified for part in self.parts or [self.entry])


class RawFolder(Folder):
    """Holds files named ``*-full-extract.csv``, and perhaps others.

    A very large extract may also come as a folder of numbered parts that each repeat the header.
    That folder bears the extract's name, optionally behind ``file_name=`` as Spark writes it.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._spark = spark

    @cached_property
    def extracts(self) -> dict[str, Delivery]:
        """The full extracts, keyed and sorted by name."""
        return {
            name: Delivery(entry, self._parts(entry))
            for name, entry in self._named.items()
            if name.endswith(FULL_EXTRACT_SUFFIX)
        }

    def passed_over(self) -> list[str]:
        """Return the names of entries skipped because they are not full extracts."""
        return [name for name in self._named if name not in self.extracts]

    def readable_path(self, extract: Delivery) -> str:
        """Return the extract's path, or a scratch copy's if Spark would silently skip its name."""
        if not extract.entry.is_hidden:
            return extract.entry.path
        self.copy(
            extract.entry.path, scratch_path := new_scratch_path(self._spark, "extract")
        )
        return scratch_path

    def header_table(self) -> DataFrame:
        """Return ``file_name``, ``header_line`` (null if missing) and ``landed_at`` per extract."""

        def read_header(extract: Delivery) -> str | None:
            for part in extract.parts:
                with self.lines(part.path) as lines:
                    if line := next(lines, "").removesuffix("\n"):
                        return line
            return None

        rows = [
            (name, read_header(extract), extract.modified)
            for name, extract in self.extracts.items()
        ]
        files_df = create_small_df(
            self._spark, rows, f"{LANDED_TABLES['archive_files']}, landed_at bigint"
        )
        return files_df.withColumn("landed_at", timestamp_millis("landed_at"))

    def line_table(self, stage: Stage) -> DataFrame:
        """Return data lines as ``line_id`` (sorts in file order), ``file_name`` and ``line_text``.

        Large files are split across tasks. Lines are numbered within each split, then offset by
        the total line count of the preceding splits to give IDs that are unique across files.
        """
        if not self.extracts:
            return create_small_df(self._spark, [], LANDED_TABLES["archive_lines"])
        extract_dfs = (
            self._spark.read.text(escape_glob(self.readable_path(extract))).select(
                lit(name).alias("file_name"),
                col("_metadata.file_name").alias("part"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("serial"),
                make_valid_utf8("value").alias("line_text"),
            )
            for name, extract in self.extracts.items()
        )
        lines_df = stage(reduce(DataFrame.union, extract_dfs))
        split_keys = ["file_name", "part", "block"]
        # An unpartitioned window is safe here: there is only one row per split.
        split_window = Window.orderBy("file_name", length("part"), "part", "block")
        splits_df = lines_df.groupBy(*split_keys).agg(
            F.min("serial").alias("first"), count("*").alias("size")
        )
        offsets_df = splits_df.withColumn(
            "start", F.sum("size").over(split_window) - col("size")
        )
        index_in_split = col("serial") - col("first")
        return (
            lines_df.join(materialize_and_broadcast_if_small(offsets_df), split_keys)
            .filter((col("block") > 0) | (index_in_split > 0))
            .select(
                (col("start") + index_in_split).alias("line_id"),
                "file_name",
                "line_text",
            )
        )

    @cached_property
    def _named(self) -> dict[str, FileStatus]:
        def parse_name(entry: FileStatus) -> str:
            name = entry.name.removeprefix("file_name=")
            return unquote(name) if name != entry.name else name

        return {
            parse_name(entry): entry for entry in sorted(self.entries(), key=parse_name)
        }

    def _parts(self, entry: FileStatus) -> list[FileStatus]:
        if not entry.is_folder:
            return [entry]
        visible_parts = (
            part for part in self.entries(entry.path) if not part.is_hidden
        )
        return sorted(visible_parts, key=lambda part: (len(part.name), part.name))


def get_csv_fallback(spark: SparkSession, source: str, table: str) -> RawFolder | None:
    """Return the folder of CSV extracts, or None if the landing table exists. Raise if neither."""
    folder = RawFolder(spark, source)
    if folder.exists(f"{table}.parquet"):
        return None
    if not folder.extracts:
        raise FileNotFoundError(
            f"{folder.path} has neither {table}.parquet nor any full extract"
        )
    return folder
