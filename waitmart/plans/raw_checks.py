"""Pre-load validation of raw CSV extracts, so submitters can correct errors before ingestion."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count_if, explode, lit, zeroifnull

from waitmart.operators.csv_lines import (
    to_landed_rows,
    parse_file_layouts,
    match_bands,
    pack_lines,
)
from waitmart.operators.dimensions import band_ids
from waitmart.plans import deliveries
from waitmart.plans.mart import WarehouseLike, Mart, open_mart
from waitmart.session import run_concurrently, create_small_df
from waitmart.sources.extracts import TableExtracts
from waitmart.sources.raw_folder import RawFolder
from waitmart.sources.scratch import staging
from waitmart.sources.store import TableStore

log = logging.getLogger(__name__)

_FINDING_COUNT_COLUMNS = (
    "row_count",
    "malformed_lines",
    "unknown_bands",
    "bad_cells",
    "overlong_rows",
    "rejected_rows",
)


def check_raw_folder(
    spark: SparkSession, raw_folder: str, warehouse: WarehouseLike, output: str
) -> DataFrame:
    """Ingest a folder's CSV extracts into one table, validate them, and return findings per file.

    The following tables at ``output`` are replaced together:

    - Landed data: ``extract_rows``.
    - Input that could not be ingested: ``passed_over_files``, ``malformed_lines`` and
      ``unknown_band_headers``.
    - Validation results: ``file_inventory``, ``broken_rules``, ``passed_rows``,
      ``quarantined_rows``, ``key_conflicts``, ``total_row_issues`` and ``rejections``.
    - The returned summary: ``file_findings``.

    Invalid files do not fail the run, and the warehouse is not modified.
    """
    folder = RawFolder(spark, raw_folder)
    store = TableStore(spark, output)
    mart = open_mart(spark, warehouse)
    files = folder.header_table()
    if skipped_files := folder.passed_over():
        log.warning(
            "passed over, as they are not named like full extracts: %s", skipped_files
        )
    layouts = match_bands(
        parse_file_layouts(files), band_ids(mart.warehouse.read("dim_weeks_bands"))
    )
    unknown_header = explode(array_distinct("unmatched.source_column")).alias("header")

    with staging(spark) as stage:
        lines = stage(pack_lines(files, folder.line_table(stage)))
        malformed = lines.select("row_id", "file_name", "malformed_line").dropna()
        store.replace(
            extract_rows=to_landed_rows(lines),
            passed_over_files=create_small_df(
                spark, zip(skipped_files), "file_name string"
            ),
            malformed_lines=malformed.withColumnRenamed("malformed_line", "line_text"),
            unknown_band_headers=layouts.select("file_name", unknown_header),
        )
        _write_checks(store, mart)
        store.replace(file_findings=_summarize_findings(store, files, lines))
    store.publish()
    return store.read("file_findings")


def _write_checks(store: TableStore, mart: Mart) -> None:
    spark = store.spark
    landed = store.read("extract_rows")
    extracts = TableExtracts(landed)
    run_concurrently(
        spark,
        [
            lambda: store.replace(
                broken_rules=deliveries.write_validation(landed, store)
            ),
            lambda: store.replace(
                rejections=deliveries.rejections(extracts, extracts.files())
            ),
            partial(
                store.replace,
                file_inventory=deliveries.extract_file_inventory(spark, landed, mart),
                key_conflicts=deliveries.extract_key_conflicts(spark, landed),
                total_row_issues=deliveries.total_row_reconciliation(spark, landed),
            ),
        ],
    )


def _summarize_findings(
    store: TableStore, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate the stored validation results to one row per file, including empty files."""
    one = lit(1)
    all_findings = files
    for findings in (
        store.read("file_inventory").select(
            "file_name", "period_date", "already_loaded", "row_count"
        ),
        store.read("malformed_lines").select("file_name", one.alias("malformed_lines")),
        store.read("unknown_band_headers").select(
            "file_name", one.alias("unknown_bands")
        ),
        lines.select("file_name", "bad_cells"),
        store.read("broken_rules")
        .filter("rule = 'too_long'")
        .withColumn("overlong_rows", one),
        store.read("rejections").select("file_name", "rejected_rows"),
    ):
        all_findings = all_findings.unionByName(findings, allowMissingColumns=True)
    return all_findings.groupBy("file_name").agg(
        F.max("period_date").alias("period_date"),
        (count_if("already_loaded") > 0).alias("already_loaded"),
        *(zeroifnull(F.sum(column)).alias(column) for column in _FINDING_COUNT_COLUMNS),
    )
