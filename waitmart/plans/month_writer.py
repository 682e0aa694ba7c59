"""Write selected extract files to the warehouse by month. Shared by all load types.

All files are parsed and validated in one pass into a staging table, from which each later step
reads only the columns it needs. Band cells are shuffled only if there are very many duplicate keys,
and then only for the affected rows. Row counts are observed during writes to avoid extra scans.
"""

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    current_timestamp,
    lit,
    map_from_arrays,
    when,
)

from waitmart.functions.bands import Band
from waitmart.functions.literals import string_array
from waitmart.operators.dimensions import (
    EXTRACT_DIMENSIONS,
    Dimension,
    build_band_dimension,
    band_ids,
    find_new_members,
)
from waitmart.operators.extract_rows import (
    bad_cell_count,
    is_dropped_total,
    is_rejected,
    list_key,
    reject_duplicates,
    find_duplicate_lists,
    validate_rows,
    unpivot,
)
from waitmart.operators.tallies import ObservedMetrics
from waitmart.session import run_concurrently, create_small_df
from waitmart.sources.extracts import ExtractFile, ExtractSource
from waitmart.sources.schemas import EXTRACT_HEADERS
from waitmart.sources.scratch import Stage, checkpointed, staging
from waitmart.sources.warehouse import MonthSize, Warehouse

log = logging.getLogger(__name__)


class FileCounts(NamedTuple):
    """Load metrics for one extract file."""

    rows_read: int = 0
    total_rows: int = 0
    rejected_rows: int = 0
    fact_rows: int = 0
    new_providers: int = 0
    new_commissioners: int = 0
    new_treatment_functions: int = 0


COUNT_COLUMNS = ", ".join(f"{field} bigint" for field in FileCounts._fields)


def write_months(
    warehouse: Warehouse, extracts: ExtractSource, files: list[ExtractFile]
) -> dict[ExtractFile, FileCounts]:
    """Overwrite each file's month with its contents. The caller is responsible for publishing.

    Writes ``rejected_rows`` and ``load_log`` in addition to the dimensions and facts.
    """
    if not files:
        return {}
    validated_rows = validate_rows(extracts.rows(files), files)
    # Summary rows make up about half of a file, and only their count is needed.
    read_metrics = ObservedMetrics(
        validated_rows, "file_order", range(len(files)), [lit(1), is_dropped_total()]
    )
    with staging(warehouse.spark) as stage:
        staged_rows = stage(read_metrics.rows.filter(~is_dropped_total()))
        return _write_rows(
            warehouse, files, staged_rows, read_metrics, extracts.bands(files), stage
        )


def seed_bands(warehouse: Warehouse, bands: list[Band]) -> None:
    """Seed the band dimension if empty. It never changes afterwards, as facts reference its ids."""
    if bands and not warehouse.tables["dim_weeks_bands"].parts:
        warehouse.replace(dim_weeks_bands=build_band_dimension(warehouse.spark, bands))


def add_unseen_members(
    warehouse: Warehouse,
    rows: DataFrame,
    file_order: str,
    origin: str = "file_name",
    dimensions: Sequence[Dimension] = EXTRACT_DIMENSIONS,
) -> list[Counter]:
    """Insert new dimension members and return each dimension's insert counts by ``origin``."""
    existing_members = [
        (dimension, warehouse.read(dimension.table)) for dimension in dimensions
    ]
    new_members = checkpointed(
        find_new_members(rows, existing_members, file_order, origin)
    )
    counts = new_members.groupBy("table", origin).count().collect()

    def insert_members(dimension: Dimension) -> Counter:
        insert_counts = Counter(
            {
                source: count
                for table, source, count in counts
                if table == dimension.table
            }
        )
        log.info("adding %d rows to %s", insert_counts.total(), dimension.table)
        if insert_counts:
            warehouse.add_members(dimension.table, dimension.rows_among(new_members))
        return insert_counts

    return run_concurrently(
        warehouse.spark,
        (partial(insert_members, dimension) for dimension in dimensions),
    )


def _write_rows(
    warehouse: Warehouse,
    files: list[ExtractFile],
    rows: DataFrame,
    read_metrics: ObservedMetrics,
    bands: list[Band],
    stage: Stage,
) -> dict[ExtractFile, FileCounts]:
    spark = warehouse.spark
    months = [file.month for file in files]
    reason = col("reason")

    # Load dimensions first. A duplicate row has the same codes as an earlier row, so this can run
    # concurrently with duplicate detection.
    valid_rows = rows.filter(reason.isNull())
    duplicate_keys, new_member_counts = run_concurrently(
        spark,
        [
            partial(stage, find_duplicate_lists(rows)),
            partial(add_unseen_members, warehouse, valid_rows, "file_order"),
        ],
    )

    # Then write the facts, rejected rows and unmatched cells.
    checked_rows = reject_duplicates(rows, duplicate_keys)
    cells = unpivot(
        checked_rows.filter(reason.isNull()), bands, "period_date", *list_key()
    )
    facts = cells.join(band_ids(warehouse.lookup("dim_weeks_bands")), "band_label")
    bad_cells = when(reason.isNull(), bad_cell_count(col("cells")))
    error_metrics = ObservedMetrics(
        checked_rows.withColumn("bad_cells", bad_cells),
        "file_order",
        range(len(files)),
        [is_rejected(), col("bad_cells")],
    )
    run_concurrently(
        spark,
        [
            partial(
                _write_rejected_rows,
                warehouse,
                error_metrics.rows.filter(is_rejected()),
                bands,
                months,
            ),
            partial(warehouse.store_facts, facts, months),
            partial(_write_unmatched_cells, warehouse, cells, bands, months),
        ],
    )

    row_counts = read_metrics.sums()
    error_counts = error_metrics.sums()
    month_sizes = warehouse.month_sizes()
    file_counts, bad_cells_by_file = {}, {}
    for file_order, file in enumerate(files):
        rejected_count, bad_cells_by_file[file.name] = error_counts[file_order]
        file_counts[file] = FileCounts(
            *row_counts[file_order],
            rejected_count,
            month_sizes.get(file.month, MonthSize()).rows,
            *(insert_counts[file.name] for insert_counts in new_member_counts),
        )
    _write_load_log(warehouse, file_counts, bad_cells=bad_cells_by_file)
    return file_counts


def _write_rejected_rows(
    warehouse: Warehouse, rows: DataFrame, bands: list[Band], months: list[date]
) -> None:
    cells = map_from_arrays(string_array(band.label for band in bands), "cells")
    rejected_rows = rows.select(
        "period_date",
        "file_name",
        col("row_id").cast("string"),
        "reason",
        *EXTRACT_HEADERS,
        cells.alias("cells"),
        "malformed_line",
    )
    warehouse.replace_months("rejected_rows", rejected_rows, months)


def _write_unmatched_cells(
    warehouse: Warehouse, cells: DataFrame, bands: list[Band], months: list[date]
) -> None:
    """Quarantine cells whose band is not in the dimension, so their patient counts are not lost."""
    labels = {band.label for band in bands}
    label_col = col("band_label")
    matched_bands = warehouse.read("dim_weeks_bands").filter(
        array_contains(string_array(labels), label_col)
    )
    unmatched_labels = sorted(
        labels - {band.band_label for band in matched_bands.collect()}
    )
    if unmatched_labels:
        log.warning(
            "bands that the warehouse lacks go to unmatched_cells: %s", unmatched_labels
        )
    if unmatched_labels or "unmatched_cells" in warehouse.tables:
        warehouse.replace_months(
            "unmatched_cells", cells.filter(label_col.isin(unmatched_labels)), months
        )


def _write_load_log(
    warehouse: Warehouse,
    file_counts: dict[ExtractFile, FileCounts],
    bad_cells: dict[str, int],
) -> None:
    """Log each file's load metrics and the number of unparseable cells in its accepted rows."""
    for file, counts in file_counts.items():
        log.info("%s gives %s: %s", file.name, file.month, counts._asdict())
        if not counts.fact_rows:
            log.warning("%s gives no facts; see rejected_rows", file.name)
    entries = create_small_df(
        warehouse.spark,
        [
            (file.name, file.edition, file.month, *counts, bad_cells[file.name])
            for file, counts in file_counts.items()
        ],
        f"file_name string, edition string, period_date date, {COUNT_COLUMNS}, bad_cells bigint",
    )
    warehouse.append("load_log", entries.withColumn("loaded_at", current_timestamp()))
