"""Read monthly extracts from a folder of CSV files or from a landing table.

Both sources return the same *packed* rows: ``file_name``, ``row_id`` (which sorts in file order),
the twelve string fields, ``malformed_line`` and ``cells``, a string array of band values. Using one
array instead of a hundred columns keeps downstream steps within Spark's whole-stage codegen limits.
"""

import csv
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from itertools import chain, islice
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    unix_micros,
)

from waitmart.functions.bands import Band, parse_band_column, band_of_header
from waitmart.functions.csv_text import BYTE_ORDER_MARK
from waitmart.functions.periods import parse_period
from waitmart.rules import FULL_EXTRACT_SUFFIX
from waitmart.session import create_small_df, repartition_if_needed
from waitmart.sources.files import escape_glob
from waitmart.sources.landing import CsvDialect, read_landed
from waitmart.sources.raw_folder import Delivery, RawFolder
from waitmart.sources.schemas import EXTRACT_HEADERS

_MAX_FIELD_SIZE = 2**31 - 1


@dataclass(frozen=True)
class ExtractFile:
    """Full extract metadata. ``month`` is from the first row; ``edition`` is the logged version."""

    name: str
    month: date | None
    edition: str


class ExtractSource(Protocol):
    """Interface for reading extracts during a load."""

    def files(self) -> list[ExtractFile]:
        """Return the full extracts in processing order."""

    def bands(self, files: list[ExtractFile]) -> list[Band]:
        """Return the bands of the given files in header order, matching the order of ``cells``."""

    def rows(self, files: list[ExtractFile]) -> DataFrame:
        """Return the packed rows of the given files."""


def pack_cells(wide_df: DataFrame) -> tuple[DataFrame, list[Band]]:
    """Pack the band columns into a ``cells`` array; return the result and the bands in order."""
    bands = {
        name: band for name in wide_df.columns if (band := parse_band_column(name))
    }
    other_cols = (
        _quote_identifier(name) for name in wide_df.columns if name not in bands
    )
    cells_expr = f"array({', '.join(map(_quote_identifier, bands))}) AS cells"
    return wide_df.selectExpr(*other_cols, cells_expr), list(bands.values())


class TableExtracts:
    """Reads extracts from a landing table, ordered by name or by arrival time and then name."""

    def __init__(self, landed_df: DataFrame, by_arrival: bool = False):
        self._packed, self._bands = pack_cells(landed_df)
        self._by_arrival = by_arrival

    @classmethod
    def landed_in(cls, spark: SparkSession, folder: str) -> "TableExtracts":
        return cls(read_landed(spark, folder, "extract_rows"))

    def files(self) -> list[ExtractFile]:
        landed_us = unix_micros("landed_at")
        summaries = (
            self._packed.filter(col("file_name").endswith(FULL_EXTRACT_SUFFIX))
            .groupBy("file_name")
            .agg(
                min_by(parse_period(col("period_text")), "row_id").alias("month"),
                F.min(landed_us).alias("arrival"),
                format_string("%d rows at %d", count("*"), F.max(landed_us)).alias(
                    "edition"
                ),
            )
            .collect()
        )
        summaries.sort(
            key=lambda file: (file.arrival if self._by_arrival else 0, file.file_name)
        )
        return [
            ExtractFile(file.file_name, file.month, file.edition) for file in summaries
        ]

    def bands(self, files: list[ExtractFile]) -> list[Band]:
        return self._bands

    def rows(self, files: list[ExtractFile]) -> DataFrame:
        selected_df = self._packed.filter(
            col("file_name").isin([file.name for file in files])
        )
        return repartition_if_needed(selected_df, "row_id").withColumn(
            "malformed_line", lit(None).cast("string")
        )


@dataclass(frozen=True)
class _CsvPreview:
    """The headers of an extract and the period of its first data row."""

    headers: list[str]
    first_period: str | None


class CsvExtracts:
    """Reads the full extracts in a ``RawFolder`` in name order, each using its own header.

    Only the first two records of an extract are read unless it is loaded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, dialect: CsvDialect = CsvDialect()
    ):
        self._spark = spark
        self._folder = RawFolder(spark, folder)
        self._dialect = dialect

    def files(self) -> list[ExtractFile]:
        first_periods = [
            (name, preview.first_period) for name, preview in self._heads.items()
        ]
        periods_df = create_small_df(
            self._spark, first_periods, "name string, text string"
        )
        months = dict(periods_df.select("name", parse_period(col("text"))).collect())
        return [
            ExtractFile(
                name, months[name], f"{extract.size} bytes at {extract.modified}"
            )
            for name, extract in self._folder.extracts.items()
        ]

    def bands(self, files: list[ExtractFile]) -> list[Band]:
        headers = (
            header for file in files for header in self._heads[file.name].headers
        )
        return list(dict.fromkeys(filter(None, map(band_of_header, headers))))

    def rows(self, files: list[ExtractFile]) -> DataFrame:
        bands = self.bands(files)
        return reduce(DataFrame.union, (self._scan(file.name, bands) for file in files))

    @cached_property
    def _heads(self) -> dict[str, _CsvPreview]:
        return {
            name: self._head(extract) for name, extract in self._folder.extracts.items()
        }

    def _head(self, extract: Delivery) -> _CsvPreview:
        csv.field_size_limit(_MAX_FIELD_SIZE)
        headers, first_row = [], []
        for part in extract.parts:
            with self._folder.lines(part.path) as lines:
                lines_without_bom = chain(
                    [next(lines, "").removeprefix(BYTE_ORDER_MARK)], lines
                )
                records = islice(csv.reader(filter(str.strip, lines_without_bom)), 2)
                headers, first_row = next(records, headers), next(records, [])
            if first_row:
                break
        periods = (
            v for h, v in zip(headers, first_row) if h == EXTRACT_HEADERS["period_text"]
        )
        return _CsvPreview(headers, next(periods, None))

    def _scan(self, name: str, bands: list[Band]) -> DataFrame:
        preview = self._heads[name]
        extract = self._folder.extracts[name]
        # Using the headers as column names lets Spark validate that every part has the same
        # header. This is not possible with duplicate, blank or reserved names.
        valid_names = {header.lower() for header in preview.headers} - {
            "",
            "malformed_line",
            "_metadata",
        }
        use_headers = len(extract.parts) > 1 and len(valid_names) == len(
            preview.headers
        )
        columns = (
            preview.headers
            if use_headers
            else [f"_c{i}" for i in range(len(preview.headers))]
        )
        column_map = {}
        for header, column in zip(preview.headers, columns):
            column_map.setdefault(
                band_of_header(header) or header, _quote_identifier(column)
            )

        def resolve_column(key: Band | str) -> str:
            return column_map.get(key, "CAST(NULL AS string)")

        raw_df = (
            self._dialect.reader(self._spark, [*columns, "malformed_line"])
            # Column pruning would hide lines that have too few or too many fields.
            .options(
                columnNameOfCorruptRecord="malformed_line", columnPruning=False
            ).csv(
                escape_glob(self._folder.readable_path(extract)),
                enforceSchema=not use_headers,
            )
        )
        position = struct(
            length("_metadata.file_name").alias("name_length"),
            col("_metadata.file_name").alias("part"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row"),
        )
        return raw_df.select(
            lit(name).alias("file_name"),
            position.alias("row_id"),
            *(
                self._dialect.value(expr(resolve_column(h))).alias(f)
                for f, h in EXTRACT_HEADERS.items()
            ),
            expr(f"array({', '.join(map(resolve_column, bands))})")
            .cast("array<string>")
            .alias("cells"),
            "malformed_line",
        )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
