"""Load monthly extracts into the warehouse.

Each month is published atomically with its dimension rows, once it is fully written. A failed job
therefore never leaves a partially loaded month, and can be rerun to finish the load.

Functions that take a ``source`` read the landing tables in that folder. Unless a target
``warehouse`` is given, they do a dry run in the cluster's shared folder, on a copy of the
warehouse in ``source``.
"""

from collections.abc import Collection
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waitmart.operators import dimensions
from waitmart.operators.extract_rows import filter_full_extract_details
from waitmart.operators.joins import flag_key_matches
from waitmart.operators.totals import count_rows_per_frame
from waitmart.plans.month_writer import (
    COUNT_COLUMNS,
    FileCounts,
    add_unseen_members,
    seed_bands,
    write_months,
)
from waitmart.session import run_concurrently, create_small_df
from waitmart.sources.extracts import (
    CsvExtracts,
    ExtractFile,
    ExtractSource,
    TableExtracts,
)
from waitmart.sources.landing import CsvDialect, read_landed
from waitmart.sources.schemas import STAR_TABLES
from waitmart.sources.scratch import new_scratch_path
from waitmart.sources.warehouse import MonthSize, Warehouse, open_target_warehouse


def load_folder(
    spark: SparkSession,
    raw_folder: str,
    warehouse: str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Load new months from a folder of CSV extracts and return a per-file load report."""
    return load_new_months(
        Warehouse(spark, warehouse), CsvExtracts(spark, raw_folder, dialect)
    )


def load_new_months(
    warehouse: Warehouse,
    extracts: ExtractSource,
    months_per_step: int = 12,
    ledger: str | None = None,
) -> DataFrame:
    """Incrementally load each new month from its first file and return one report row per file.

    A file's status is ``unreadable`` (no month in its first row), ``skipped`` (month already
    loaded), ``repeated`` (an earlier file covers the month) or ``loaded``. Nothing is written if
    no file is loaded. Large backlogs are published in batches, so a failure loses at most one.

    A file that produced no facts is retried on the next run, so it can be corrected. To load each
    month only once instead, set ``ledger`` to the warehouse note that tracks processed months.
    """
    warehouse.create_missing_tables()
    files, month_sizes = run_concurrently(
        warehouse.spark, [extracts.files, warehouse.month_sizes]
    )
    ledger_months = warehouse.notes.setdefault(ledger, []) if ledger else []
    stored_months = {*month_sizes, *map(date.fromisoformat, ledger_months)}
    pending_files, file_counts = select_first_deliveries(files, stored_months), {}
    if pending_files:
        seed_bands(warehouse, extracts.bands(pending_files))
    for batch in batched(pending_files, months_per_step):
        file_counts |= write_months(warehouse, extracts, list(batch))
        ledger_months.extend(file.month.isoformat() for file in batch)
        warehouse.publish()

    def get_status(file: ExtractFile) -> str:
        if file.month is None:
            return "unreadable"
        if file.month in stored_months:
            return "skipped"
        return "loaded" if file in file_counts else "repeated"

    return create_small_df(
        warehouse.spark,
        [
            (
                file.name,
                file.month,
                get_status(file),
                *file_counts.get(file, FileCounts()),
            )
            for file in files
        ],
        f"file_name string, period_date date, status string, {COUNT_COLUMNS}",
    )


def replace_redelivered_months(
    warehouse: Warehouse, extracts: ExtractSource
) -> DataFrame:
    """Overwrite redelivered months and return before and after counts for every stored month."""
    files, sizes_before = run_concurrently(
        warehouse.spark, [extracts.files, warehouse.month_sizes]
    )
    redeliveries = select_latest_redeliveries(files, sizes_before)
    if write_months(warehouse, extracts, redeliveries):
        warehouse.publish()

    replaced_months = {file.month for file in redeliveries}
    sizes_after = warehouse.month_sizes()
    size_changes = (
        (month, old, sizes_after.get(month, MonthSize()))
        for month, old in sizes_before.items()
    )
    return create_small_df(
        warehouse.spark,
        [
            (
                month,
                month in replaced_months,
                old.rows,
                new.rows,
                old.patients,
                new.patients,
            )
            for month, old, new in size_changes
        ],
        "period_date date, replaced boolean, rows_before bigint, rows_after bigint, "
        "patients_before bigint, patients_after bigint",
    )


def build_warehouse(
    warehouse: Warehouse, extracts: ExtractSource, region_lookup: DataFrame
) -> DataFrame:
    """Create and populate the seven tables of a new warehouse and return their row counts."""
    if warehouse.tables:
        raise FileExistsError(
            f"there is a warehouse under {warehouse.folder.path} already"
        )
    warehouse.create_missing_tables()

    def write_extracts() -> None:
        files = select_first_deliveries(extracts.files(), stored=())
        seed_bands(warehouse, extracts.bands(files))
        write_months(warehouse, extracts, files)

    write_regions = partial(
        warehouse.replace, **dimensions.build_region_dimensions(region_lookup)
    )
    run_concurrently(warehouse.spark, [write_extracts, write_regions])
    warehouse.publish()
    tables = {name: warehouse.read(name) for name in STAR_TABLES}
    return count_rows_per_frame(tables, "table_name", "row_count")


def select_first_deliveries(
    files: list[ExtractFile], stored: Collection[date]
) -> list[ExtractFile]:
    """Return the first file for each month not in ``stored``, ignoring files with no month."""
    first_file_by_month = {}
    for file in files:
        if file.month and file.month not in stored:
            first_file_by_month.setdefault(file.month, file)
    return list(first_file_by_month.values())


def select_latest_redeliveries(
    files: list[ExtractFile], stored: Collection[date]
) -> list[ExtractFile]:
    """Return the last file for each stored month that was redelivered."""
    return list({file.month: file for file in files if file.month in stored}.values())


def first_warehouse_build(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Run the initial warehouse load from the landed extracts and region lookup."""
    return build_warehouse(
        Warehouse(spark, warehouse or new_scratch_path(spark, "warehouse")),
        TableExtracts.landed_in(spark, source),
        read_landed(spark, source, "region_lookup"),
    )


def redelivered_month_replace(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite stored months from their landed redeliveries, leaving other months unchanged."""
    target = open_target_warehouse(spark, source, warehouse)
    return replace_redelivered_months(target, TableExtracts.landed_in(spark, source))


def providers_insert_new(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Insert each new provider from its first source row and return the merged dimension."""
    return _insert_new_members(spark, source, warehouse, dimensions.PROVIDERS)


def commissioners_insert_new(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Insert new commissioners, defaulting any missing names, and return the merged dimension."""
    return _insert_new_members(spark, source, warehouse, dimensions.COMMISSIONERS)


def treatment_functions_insert_new(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Insert new specialties, excluding the summary-row code, and return the merged dimension."""
    return _insert_new_members(spark, source, warehouse, dimensions.TREATMENT_FUNCTIONS)


def _insert_new_members(
    spark: SparkSession,
    source: str,
    warehouse: str | None,
    dimension: dimensions.Dimension,
) -> DataFrame:
    target = open_target_warehouse(spark, source, warehouse)
    existing_members = target.read(dimension.table)
    detail_rows = filter_full_extract_details(
        read_landed(spark, source, "extract_rows")
    )
    if any(
        add_unseen_members(target, detail_rows, "file_name", dimensions=[dimension])
    ):
        target.publish()
    merged = flag_key_matches(
        target.read(dimension.table), existing_members, dimension.key, "was_stored"
    )
    return merged.select(*dimension.fields, (~col("was_stored")).alias("is_new"))
