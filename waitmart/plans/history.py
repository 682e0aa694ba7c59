"""History jobs: archive backfill, history on common bands, and provider history (SCD Type 2).

See the ``archive`` module for the meaning of ``source``, or ``deliveries`` for provider history.
"""

from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from waitmart.functions.cells import parse_count_or_zero
from waitmart.functions.csv_text import unquote
from waitmart.functions.literals import double_array
from waitmart.operators.csv_lines import (
    LAYOUT_COLUMNS,
    field_at,
    parse_file_layouts,
    first_bands,
)
from waitmart.operators.dimensions import PROVIDERS
from waitmart.operators.extract_rows import (
    filter_full_extract_details,
    list_key,
    row_month,
)
from waitmart.operators.joins import (
    materialize_and_broadcast_if_small,
    left_join_lookups,
)
from waitmart.operators.repeats import (
    get_first_row_per_key,
    is_duplicate,
    find_duplicate_keys,
)
from waitmart.plans.archive import QUARANTINE_COLUMNS, lines_to_backfill, vetted_layouts
from waitmart.plans.deliveries import Source, read_extract_rows
from waitmart.plans.mart import WarehouseLike, Mart, open_mart
from waitmart.plans.month_writer import add_unseen_members
from waitmart.session import run_concurrently, create_small_df
from waitmart.sources.archives import Archive
from waitmart.sources.schemas import EXTRACT_HEADERS, EXTRACT_LIST_KEY
from waitmart.sources.scratch import Stage, checkpointed, staging
from waitmart.sources.store import open_output_store
from waitmart.sources.warehouse import Warehouse, open_target_warehouse

_MAX_WAIT_WEEKS = 2**31 - 1


def archive_backfill_publish(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill missing months from the archive and return each month's size and new code counts.

    Facts and new dimension members are published atomically: an interrupted run changes nothing and
    reruns are idempotent. The same publish includes ``refused_files``, ``set_aside_lines`` and
    ``unpublished_facts`` (from lines with a missing name or a duplicate list key in their month).
    If ``warehouse`` is omitted, this is a dry run on a copy of the warehouse in ``source``.
    """
    target = open_target_warehouse(spark, source, warehouse)
    archive = Archive(spark, source)
    (accepted_files, rejected_files), stored_sizes = run_concurrently(
        spark, [partial(vetted_layouts, archive, Mart(target)), target.month_sizes]
    )
    with staging(spark) as stage:
        lines = lines_to_backfill(
            archive, accepted_files, list(stored_sizes), EXTRACT_HEADERS
        )
        lines = stage(_with_band_counts(lines, *EXTRACT_HEADERS))
        new_member_counts, _ = run_concurrently(
            spark,
            [
                partial(_write_months, target, lines.filter("reason IS NULL"), stage),
                partial(
                    target.replace,
                    refused_files=rejected_files,
                    set_aside_lines=_select_quarantined_lines(lines),
                ),
            ],
        )
    target.publish()

    published = Warehouse(spark, target.folder.path).month_sizes()
    return create_small_df(
        spark,
        [
            (month, *size, *(counts[month] for counts in new_member_counts))
            for month, size in published.items()
        ],
        "period_date date, fact_rows bigint, total_patients bigint, new_providers bigint, "
        "new_commissioners bigint, new_treatment_functions bigint",
    )


def common_band_history(
    spark: SparkSession,
    source: str,
    warehouse: WarehouseLike | None = None,
    output: str | None = None,
) -> DataFrame:
    """Aggregate patients per provider for stored and archived months, on the finest common bands.

    This includes files with coarser bands, which a backfill rejects. Overwrites four tables at
    ``output``: ``band_history`` (the result), ``band_mapping`` (source band to common band, with a
    null file name for stored bands), ``unreadable_band_headers`` and ``set_aside_lines``.
    """
    mart = open_mart(spark, warehouse or source)
    archive = Archive(spark, source)
    parsed_bands = transform(
        first_bands("band_label"),
        lambda band: struct(
            band.header_position.alias("position"),
            band.band_label.alias("band_label"),
            coalesce(band.band_lower, lit(_MAX_WAIT_WEEKS)).alias("start"),
        ),
    )
    layouts = parse_file_layouts(archive.full_extracts()).withColumn(
        "band_columns", parsed_bands
    )
    layouts = checkpointed(layouts)
    file_bands = layouts.select("file_name", inline("band_columns")).drop("position")
    stored_bands = mart.bands.withColumn("start", col("band_lower").cast("int"))
    headers = layouts.select("file_name", inline("bands"))

    store = open_output_store(spark, output, "band-history")
    with staging(spark) as stage:
        text_cols = ("period_text", *EXTRACT_LIST_KEY)
        lines = lines_to_backfill(
            archive,
            layouts.select(*LAYOUT_COLUMNS, "band_columns"),
            mart.list_months(),
            text_cols,
        )
        lines = stage(_with_band_counts(lines, "provider_org_code"))
        valid_lines = lines.filter("reason IS NULL")
        common_bounds = _common_band_bounds(
            stored_bands, file_bands, valid_lines.select("file_name").distinct()
        )

        grain = ("period_date", "provider_code", "start")
        archived = valid_lines.withColumnRenamed("provider_org_code", "provider_code")
        patient_counts = (
            archived.select("*", inline("counts"))
            .select(*grain, "patient_count")
            .union(
                mart.facts.join(stored_bands, "band_id").select(*grain, "patient_count")
            )
        )
        all_bands = file_bands.union(
            stored_bands.select(lit(None), "band_label", "start")
        )
        mapping = stage(all_bands.select("*", *common_bounds))
        bounds_by_start = mapping.select("start", "band_lower", "band_upper").distinct()
        history = (
            patient_counts.join(
                materialize_and_broadcast_if_small(bounds_by_start), "start"
            )
            .groupBy("period_date", "provider_code", "band_lower", "band_upper")
            .agg(F.sum("patient_count").alias("patients"))
        )
        store.replace(
            band_history=history.filter("patients > 0"),
            band_mapping=mapping.drop("start"),
            unreadable_band_headers=headers.filter("band_label IS NULL").select(
                "file_name", "header_position", "source_column"
            ),
            set_aside_lines=_select_quarantined_lines(lines),
        )
    store.publish()
    return store.read("band_history")


def provider_history_build(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of provider names and care boards for point-in-time reporting.

    Each month's attributes come from the provider's first row, and each change starts a new version.
    ``provider_history`` at ``output`` is rebuilt from all files to handle late-arriving months.
    """
    key_col, *attributes = PROVIDERS.fields
    rows = filter_full_extract_details(read_extract_rows(source, spark)).withColumns(
        {
            **{name: col(field) for name, field in PROVIDERS.fields.items()},
            "valid_from": row_month(),
        }
    )
    valid_rows = rows.dropna(subset=[key_col, "provider_name", "valid_from"])
    snapshots = get_first_row_per_key(
        valid_rows, [key_col, "valid_from"], ["file_name", "row_id"], attributes
    )
    # Each provider now has at most one row per month.
    provider_window = Window.partitionBy(key_col).orderBy("valid_from")
    is_change = ~struct(*attributes).eqNullSafe(
        lag(struct(*attributes)).over(provider_window)
    )
    versions = (
        snapshots.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            key_col,
            row_number().over(provider_window).alias("version"),
            *attributes,
            "valid_from",
            lead("valid_from").over(provider_window).alias("valid_to"),
        )
    )
    store = open_output_store(spark, output, "provider-history")
    store.replace(provider_history=versions)
    store.publish()
    return store.read("provider_history")


def _with_band_counts(lines: DataFrame, *text_cols: str) -> DataFrame:
    """Select the columns needed downstream and add ``counts``, the bands with a positive count."""
    cells = transform(
        "band_columns",
        lambda band: band.withField(
            "patient_count", parse_count_or_zero(unquote(field_at(band.position)))
        ),
    )
    return lines.select(
        "line_id",
        "file_name",
        "period_date",
        "reason",
        *text_cols,
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
        F.filter(cells, lambda cell: cell.patient_count > 0).alias("counts"),
    )


def _select_quarantined_lines(lines: DataFrame) -> DataFrame:
    return lines.dropna(subset="reason").select(*QUARANTINE_COLUMNS)


def _write_months(target: Warehouse, lines: DataFrame, stage: Stage) -> list[Counter]:
    """Write dimension members and facts, and return each dimension's new code counts by month."""
    months = [month for (month,) in lines.select("period_date").distinct().collect()]
    is_name_missing = concat("provider_org_name", "treatment_function_name").isNull()
    with_row_id = lines.withColumn("row_id", struct("file_name", "line_id"))
    valid_lines = with_row_id.filter(~is_name_missing)
    key_cols = ("period_date", *EXTRACT_LIST_KEY)
    duplicate_keys, new_member_counts = run_concurrently(
        target.spark,
        [
            partial(stage, find_duplicate_keys(valid_lines, key_cols, "row_id")),
            partial(
                add_unseen_members, target, valid_lines, "file_name", "period_date"
            ),
        ],
    )
    reason = when(is_name_missing, "missing_name").when(
        is_duplicate("row_id"), "repeated_key"
    )
    facts = (
        left_join_lookups(with_row_id, "row_id", (duplicate_keys, key_cols))
        .select(
            "line_id",
            "period_date",
            *list_key(),
            reason.alias("reason"),
            inline("counts"),
        )
        .drop("position")
    )
    rejected_facts = facts.dropna(subset="reason")
    if months:
        run_concurrently(
            target.spark,
            [
                partial(target.store_facts, facts.filter("reason IS NULL"), months),
                partial(
                    target.replace_months, "unpublished_facts", rejected_facts, months
                ),
            ],
        )
    return new_member_counts


def _common_band_bounds(
    stored_bands: DataFrame, file_bands: DataFrame, used_files: DataFrame
) -> list[Column]:
    """Return ``band_lower`` and ``band_upper`` columns for the common band containing ``start``.

    Common bands start at 0 and at each lower bound shared by the stored bands and all ``used_files``.
    """
    starts = (
        file_bands.join(used_files, "file_name", "left_semi")
        .select("file_name", "start")
        .distinct()
    )
    files_per_start = starts.groupBy("start").agg(count("*").alias("files"))
    total_files = starts.agg(count_distinct("file_name")).scalar()
    candidate_starts = stored_bands.select("start").join(
        files_per_start, "start", "left"
    )
    shared_starts = candidate_starts.filter(
        zeroifnull("files") == total_files
    ).collect()
    boundaries = double_array({0, *(row.start for row in shared_starts)}).cast(
        "array<int>"
    )
    lower = zeroifnull(
        array_max(F.filter(boundaries, lambda week: week <= col("start")))
    )
    upper = array_min(F.filter(boundaries, lambda week: week > lower))
    return [lower.alias("band_lower"), upper.alias("band_upper")]
