"""Parse CSV lines stored in a table, using the header of each line's source file.

Each header line is parsed into a one-row *layout* that records its column positions. Joining the
layouts to the lines lets a single pass read any number of files with different schemas.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    map_from_entries,
    map_keys,
    nullifzero,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from waitmart.functions.bands import (
    parse_band_header,
    parse_band_column,
    is_band_header,
)
from waitmart.functions.csv_text import parse_field, parse_headers, split_raw_fields
from waitmart.functions.literals import string_array
from waitmart.operators.extract_rows import bad_cell_count
from waitmart.operators.joins import left_join_lookups
from waitmart.sources.schemas import EXTRACT_HEADERS, LANDED_BAND_COLUMNS
from waitmart.sources.scratch import checkpointed

# Layout columns required by split_lines.
LAYOUT_COLUMNS = ("file_name", "field_count", "positions")


def parse_file_layouts(files: DataFrame) -> DataFrame:
    """Parse each file's header into ``field_count``, text field ``positions`` and ``bands``.

    Positions are 1-based. A duplicate header uses its first occurrence; a missing one is null.
    """
    headers = coalesce(parse_headers(col("header_line")), array())
    positions = (
        nullifzero(array_position("headers", header)).cast("int").alias(field)
        for field, header in EXTRACT_HEADERS.items()
    )

    def describe_header(header: Column, index: Column) -> Column:
        position = (index + 1).alias("header_position")
        return struct(
            position, header.alias("source_column"), *parse_band_header(header)
        )

    columns = transform("headers", describe_header)
    return files.withColumn("headers", headers).select(
        "file_name",
        size("headers").alias("field_count"),
        struct(*positions).alias("positions"),
        F.filter(columns, lambda column: is_band_header(column.source_column)).alias(
            "bands"
        ),
    )


def first_bands(field: str) -> Column:
    """Deduplicate a layout's bands by ``field``, keeping the first and dropping null values."""
    values = col("bands")[field]
    return F.filter(
        "bands", lambda band, index: array_position(values, band[field]) == index + 1
    )


def match_bands(layouts: DataFrame, band_ids: DataFrame) -> DataFrame:
    """Match each layout's bands against the stored bands, a fixed list of labels and ids.

    Adds ``unmatched`` (layout bands that are not stored), ``lacking`` (stored labels missing from
    the layout) and ``band_columns`` (the position and band id of each label's first column).
    """
    band_id_map = band_ids.agg(
        map_from_entries(collect_list(struct("band_label", "band_id")))
    )
    labels = col("bands.band_label")

    def get_band_id(band: Column) -> Column:
        return try_element_at("stored", band.band_label)

    def to_band_column(band: Column) -> Column:
        return struct(
            band.header_position.alias("position"), get_band_id(band).alias("band_id")
        )

    return layouts.withColumn("stored", band_id_map.scalar()).select(
        *LAYOUT_COLUMNS,
        F.filter("bands", lambda band: get_band_id(band).isNull()).alias("unmatched"),
        array_except(map_keys("stored"), labels).alias("lacking"),
        transform(first_bands("band_label"), to_band_column).alias("band_columns"),
    )


def split_lines(
    lines: DataFrame, layouts: DataFrame, text_fields: Iterable[str]
) -> DataFrame:
    """Join non-empty lines to their file's layout and split them into raw ``fields``.

    Lines without a layout are dropped. ``fields`` is null unless the line's field count matches its
    header. Each name in ``text_fields`` becomes a column, null if the header or value is missing.
    """
    non_empty = lines.filter(col("line_text") != "")
    with_layout = left_join_lookups(
        non_empty, "line_id", (layouts, ["file_name"])
    ).dropna(subset="field_count")
    parsed = _with_columns_evaluated_once(
        with_layout, parsed=split_raw_fields(col("line_text"))
    )
    is_well_formed = size("parsed") == col("field_count")
    with_fields = parsed.withColumn("fields", when(is_well_formed, col("parsed"))).drop(
        "parsed"
    )
    positions = col("positions")
    return _with_columns_evaluated_once(
        with_fields,
        **{name: parse_field(field_at(positions[name])) for name in text_fields},
    )


def pack_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Convert lines to packed rows (see ``waitmart.sources.extracts``), one cell per landed band.

    ``bad_cells`` counts the invalid counts across all band columns, whether landed or not.
    """
    labels = string_array(parse_band_column(name).label for name in LANDED_BAND_COLUMNS)
    landed_positions = transform(
        labels,
        lambda label: get(
            "bands.header_position",
            array_position("bands.band_label", label).cast("int") - 1,
        ),
    )
    layouts = (
        parse_file_layouts(files)
        .join(files.drop("header_line"), "file_name")
        .select(
            *LAYOUT_COLUMNS,
            "landed_at",
            landed_positions.alias("landed"),
            array_except(
                first_bands("source_column").header_position, landed_positions
            ).alias("others"),
        )
    )

    def parse_cells(positions_col: str) -> Column:
        return transform(
            positions_col, lambda position: parse_field(field_at(position))
        )

    parsed = split_lines(lines, checkpointed(layouts), EXTRACT_HEADERS)
    return parsed.withColumn("cells", parse_cells("landed")).select(
        col("line_id").alias("row_id"),
        "file_name",
        "landed_at",
        *EXTRACT_HEADERS,
        "cells",
        when(col("fields").isNull(), col("line_text")).alias("malformed_line"),
        bad_cell_count(concat("cells", parse_cells("others"))).alias("bad_cells"),
    )


def to_landed_rows(packed: DataFrame) -> DataFrame:
    """Project the well-formed rows from ``pack_lines`` to the ``extract_rows`` schema."""
    cell_exprs = (
        f"cells[{index}] AS {name}" for index, name in enumerate(LANDED_BAND_COLUMNS)
    )
    well_formed = packed.filter(col("malformed_line").isNull())
    return well_formed.selectExpr(
        "row_id", "file_name", "landed_at", *EXTRACT_HEADERS, *cell_exprs
    )


def field_at(position: Column) -> Column:
    """Return the raw field at a 1-based position in a split line."""
    return get("fields", position - 1)


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a one-row generator so filter pushdown cannot re-evaluate them."""
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))
