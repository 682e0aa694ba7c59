"""Parse and backfill archived monthly files with varying column order, quoting and week bands.

``source`` is a directory containing either ``archive_files`` (one header line per file) and
``archive_lines``, or the raw CSV files. The warehouse location defaults to the same directory.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode,
    inline,
    inline_outer,
    lit,
    size,
    when,
)

from waitmart.functions.cells import parse_count_or_zero
from waitmart.functions.csv_text import has_value, unquote
from waitmart.operators.csv_lines import (
    LAYOUT_COLUMNS,
    field_at,
    parse_file_layouts,
    match_bands,
    split_lines,
)
from waitmart.operators.dimensions import band_ids
from waitmart.operators.extract_rows import is_total_row, list_key, row_month
from waitmart.plans.mart import WarehouseLike, Mart, open_mart
from waitmart.rules import BREACH_WEEKS
from waitmart.session import run_concurrently
from waitmart.sources.archives import Archive
from waitmart.sources.schemas import EXTRACT_HEADERS, EXTRACT_LIST_KEY, LIST_KEY
from waitmart.sources.scratch import checkpointed
from waitmart.sources.store import open_output_store

PARSED_COLUMNS = (
    "line_id",
    "file_name",
    "well_formed",
    *EXTRACT_HEADERS,
    "filled_band_cells",
)
MALFORMED_COLUMNS = ("line_id", "file_name", "well_formed", "line_text")
STAGED_FACT_COLUMNS = ("line_id", "band_id", "period_date", *LIST_KEY, "patient_count")
QUARANTINE_COLUMNS = ("line_id", "file_name", "reason", "line_text")


def csv_read_by_header(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse all full extracts into a common schema, regardless of column order.

    A single pass writes lines that match their header to ``parsed_lines`` and the rest, with their
    raw text, to ``malformed_lines``. The result includes both, with null parsed fields for
    malformed lines.
    """
    archive = Archive(spark, source)
    layouts_df = parse_file_layouts(archive.full_extracts()).select(
        *LAYOUT_COLUMNS, col("bands.header_position").alias("band_positions")
    )
    lines_df = split_lines(archive.lines(), checkpointed(layouts_df), EXTRACT_HEADERS)
    is_well_formed = col("fields").isNotNull()
    populated_positions = F.filter(
        "band_positions", lambda position: has_value(field_at(position))
    )
    parsed_df = lines_df.withColumns(
        {
            "well_formed": is_well_formed,
            "filled_band_cells": array_size(populated_positions),
            "line_text": when(~is_well_formed, col("line_text")),
        }
    )

    store = open_output_store(spark, output, "archive")
    store.split(
        parsed_df,
        when(is_well_formed, "parsed_lines").otherwise("malformed_lines"),
        {"parsed_lines": PARSED_COLUMNS, "malformed_lines": MALFORMED_COLUMNS},
    )
    store.publish()
    malformed_df = store.read("malformed_lines").drop("line_text")
    return store.read("parsed_lines").unionByName(
        malformed_df, allowMissingColumns=True
    )


def week_bands_from_headers(
    spark: SparkSession, source: str, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Return the week bands in each file's header, with their warehouse band IDs where matched."""
    layouts_df = parse_file_layouts(Archive(spark, source).files())
    bands_df = layouts_df.select("file_name", inline("bands"))
    band_ids_df = band_ids(open_mart(spark, warehouse or source).bands)
    breach_flag = (col("band_lower") >= BREACH_WEEKS).alias("breach_flag")
    return bands_df.join(band_ids_df, "band_label", "left").select(
        *bands_df.columns, breach_flag, "band_id"
    )


def band_header_drift(
    spark: SparkSession, source: str, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Report each file's ``unparsable``, ``unknown`` and ``missing`` bands with patient counts.

    Data lines are parsed only for files with an unparsable or unknown band.
    """
    archive = Archive(spark, source)
    layouts_df = _load_matched_layouts(archive, open_mart(spark, warehouse or source))
    drifted_df = layouts_df.filter(size("unmatched") > 0).select(
        *LAYOUT_COLUMNS, "unmatched"
    )
    lines_df = split_lines(archive.lines(), drifted_df, ["treatment_function_code"])

    def explode_unmatched_bands(df: DataFrame, patient_count: Column) -> DataFrame:
        return df.select("*", inline("unmatched")).select(
            "file_name",
            when(col("band_label").isNull(), "unparsable")
            .otherwise("unknown")
            .alias("issue"),
            coalesce("band_label", "source_column").alias("band"),
            patient_count.alias("patients"),
        )

    cell = unquote(field_at(col("header_position")))
    issues_df = (
        explode_unmatched_bands(
            lines_df.filter(~is_total_row()), parse_count_or_zero(cell)
        )
        .union(explode_unmatched_bands(drifted_df, lit(0)))
        .union(
            layouts_df.select("file_name", lit("missing"), explode("lacking"), lit(0))
        )
    )
    return issues_df.groupBy("file_name", "issue", "band").agg(
        F.sum("patients").alias("patients")
    )


def archive_backfill(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build a staging fact table from archived lines for months missing from the warehouse.

    Overwrites three tables at ``output``: ``staged_facts``, which is also returned;
    ``refused_files``, the rejected files with their unmatched band headers; and
    ``set_aside_lines``, which quarantines malformed and incomplete lines with their raw text.
    """
    mart = open_mart(spark, warehouse or source)
    archive = Archive(spark, source)
    (accepted_files_df, rejected_files_df), loaded_months = run_concurrently(
        spark, [partial(vetted_layouts, archive, mart), mart.list_months]
    )
    lines_df = lines_to_backfill(
        archive, accepted_files_df, loaded_months, ["period_text", *EXTRACT_LIST_KEY]
    )
    is_valid = col("reason").isNull()

    store = open_output_store(spark, output, "backfill")
    write_lines = partial(
        store.split,
        _unpivot_lines(lines_df),
        when(is_valid, "staged_facts").otherwise("set_aside_lines"),
        {"staged_facts": STAGED_FACT_COLUMNS, "set_aside_lines": QUARANTINE_COLUMNS},
    )
    run_concurrently(
        spark, [write_lines, partial(store.replace, refused_files=rejected_files_df)]
    )
    store.publish()
    return store.read("staged_facts")


def vetted_layouts(archive: Archive, mart: Mart) -> tuple[DataFrame, DataFrame]:
    """Return layouts of files with only known bands, and rejected files' ``headers_at_fault``."""
    layouts_df = _load_matched_layouts(archive, mart)
    is_rejected = size("unmatched") > 0
    unmatched_headers = col("unmatched.source_column").alias("headers_at_fault")
    return (
        layouts_df.filter(~is_rejected).select(*LAYOUT_COLUMNS, "band_columns"),
        layouts_df.filter(is_rejected).select("file_name", unmatched_headers),
    )


def lines_to_backfill(
    archive: Archive,
    layouts_df: DataFrame,
    loaded_months: list[date],
    text_cols: Iterable[str],
) -> DataFrame:
    """Return parsed detail lines for months not yet loaded, and any with a rejection ``reason``."""
    return (
        split_lines(archive.lines(), layouts_df, text_cols)
        .filter(~is_total_row())
        .withColumn("period_date", row_month())
        .withColumn("reason", _rejection_reason())
        .filter(col("reason").isNotNull() | ~col("period_date").isin(loaded_months))
    )


def _load_matched_layouts(archive: Archive, mart: Mart) -> DataFrame:
    band_ids_df = band_ids(mart.warehouse.read("dim_weeks_bands"))
    return checkpointed(
        match_bands(parse_file_layouts(archive.full_extracts()), band_ids_df)
    )


def _rejection_reason() -> Column:
    required_cols = ("provider_org_code", "treatment_function_code", "rtt_part_type")
    return (
        when(col("fields").isNull(), "malformed_line")
        .when(col("period_date").isNull(), "unreadable_period")
        .when(concat(*required_cols).isNull(), "missing_field")
    )


def _unpivot_lines(lines_df: DataFrame) -> DataFrame:
    """Unpivot valid lines to one row per positive band count, keeping one row per rejected line."""
    is_rejected = col("reason").isNotNull()
    return (
        lines_df.select(
            "line_id",
            "file_name",
            "reason",
            "period_date",
            *list_key(),
            "fields",
            when(is_rejected, col("line_text")).alias("line_text"),
            when(~is_rejected, col("band_columns")).alias("band_columns"),
        )
        .select("*", inline_outer("band_columns"))
        .withColumn(
            "patient_count", parse_count_or_zero(unquote(field_at(col("position"))))
        )
        .filter(is_rejected | (col("patient_count") > 0))
    )
