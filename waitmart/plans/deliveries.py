"""Data quality checks on landed extracts before they are loaded.

``source`` is a directory containing either the ``extract_rows`` table or the raw CSV extracts, or a
DataFrame of extract rows. The warehouse to compare against defaults to the one in that directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    ltrim,
    min_by,
    rtrim,
    size,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from waitmart.functions.cells import parse_count_or_zero
from waitmart.operators.blocks import (
    group_in_blocks,
    aggregate_per_slot,
    explode_blocks,
)
from waitmart.operators.csv_lines import to_landed_rows, pack_lines
from waitmart.operators.dimensions import PROVIDERS, band_ids
from waitmart.operators.extract_rows import (
    unpivot_band_counts,
    filter_full_extract_details,
    is_full_extract,
    is_rejected,
    is_total_row,
    list_key,
    reject_duplicates,
    find_duplicate_lists,
    row_month,
    validate_rows,
    unpivot,
    with_rule_violations,
    with_file_month,
)
from waitmart.operators.joins import flag_key_matches
from waitmart.operators.repeats import get_first_row_per_key
from waitmart.operators.totals import sum_columns
from waitmart.plans.loading import select_first_deliveries, select_latest_redeliveries
from waitmart.plans.mart import WarehouseLike, open_mart
from waitmart.session import run_concurrently, repartition_if_needed
from waitmart.sources.extracts import (
    ExtractFile,
    ExtractSource,
    TableExtracts,
    pack_cells,
)
from waitmart.sources.landing import read_landed
from waitmart.sources.raw_folder import get_csv_fallback
from waitmart.sources.schemas import (
    EXTRACT_LIST_KEY,
    FACT_KEY,
    LANDED_BAND_COLUMNS,
    LIST_KEY,
)
from waitmart.sources.scratch import checkpointed
from waitmart.sources.store import TableStore, open_output_store

Source = str | DataFrame


def extract_file_inventory(
    spark: SparkSession, source: Source, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """List landed files with their month, flagging misnamed, multi-month or already loaded ones."""
    # Files have few distinct period strings, so aggregate first and parse only those.
    periods = (
        read_extract_rows(source, spark)
        .groupBy("file_name", "period_text")
        .agg(F.min("row_id").alias("first_row"), count("*").alias("rows"))
        .withColumn("month", row_month())
    )
    file_stats = periods.groupBy("file_name").agg(
        min_by("month", "first_row").alias("period_date"),
        F.sum("rows").alias("row_count"),
        size(collect_set("month")).cast("bigint").alias("distinct_months"),
        F.sum(when(col("month").isNull(), col("rows")).otherwise(0)).alias(
            "unreadable_rows"
        ),
    )
    loaded_months = open_mart(spark, warehouse or source).months
    return flag_key_matches(
        file_stats, loaded_months, "period_date", "already_loaded"
    ).select(
        "file_name",
        is_full_extract().alias("matches_pattern"),
        "period_date",
        "row_count",
        "distinct_months",
        "unreadable_rows",
        "already_loaded",
    )


def extract_unpivot(
    spark: SparkSession, source: Source, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Unpivot all files to one row per positive band count, excluding total rows."""
    rows, bands = pack_cells(read_extract_rows(source, spark).filter(~is_total_row()))
    cells = unpivot(
        rows, bands, "row_id", row_month().alias("period_date"), *list_key()
    )
    band_lookup = band_ids(open_mart(spark, warehouse or source).bands)
    return cells.join(band_lookup, "band_label", "left").select(
        "row_id", "band_label", "period_date", *LIST_KEY, "band_id", "patient_count"
    )


def extract_row_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate every row against the warehouse's column rules and return the violations.

    Every row is written once and unchanged, to ``passed_rows`` or, with its ``reasons``, to
    ``quarantined_rows``.
    """
    store = open_output_store(spark, output, "validation")
    violations = write_validation(read_extract_rows(source, spark), store)
    store.publish()
    return violations


def write_validation(rows: DataFrame, store: TableStore) -> DataFrame:
    """Write the output tables of ``extract_row_validation`` and return the rule violations."""
    cells = expr(f"array({', '.join(LANDED_BAND_COLUMNS)})")
    store.split(
        with_rule_violations(repartition_if_needed(rows, "row_id"), cells),
        when(col("reasons").isNull(), "passed_rows").otherwise("quarantined_rows"),
        {"passed_rows": rows.columns, "quarantined_rows": [*rows.columns, "reasons"]},
    )
    return (
        store.read("quarantined_rows")
        .select("row_id", "file_name", explode("reasons").alias("rule", "field_count"))
        .select("row_id", "rule", "file_name", "field_count")
    )


def extract_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate waiting list keys per month, within one file or across files."""
    rows, _ = pack_cells(filter_full_extract_details(read_extract_rows(source, spark)))
    key_cols = ("period_date", *EXTRACT_LIST_KEY)
    # Encode each row's counts as one string, with zeros left blank, to keep the shuffle small.
    count_strings = transform(
        "cells", lambda cell: ltrim(parse_count_or_zero(cell).cast("string"), lit("0"))
    )
    encoded_counts = rtrim(array_join(count_strings, ","), lit(","))
    per_file = (
        rows.withColumns({"period_date": row_month(), "counts": encoded_counts})
        .filter(col("period_date").isNotNull())
        .groupBy(*key_cols, "file_name")
        .agg(
            count("*").alias("rows"),
            F.min("row_id").alias("first_row"),
            F.min("counts").alias("low"),
            F.max("counts").alias("high"),
        )
    )
    return (
        per_file.groupBy(*key_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("file_count"),
            F.min("first_row").alias("first_row_id"),
            (F.min("low") < F.max("high")).alias("counts_differ"),
        )
        .filter(col("row_count") > 1)
    )


def total_row_removal(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and patients removed by dropping total rows (half a valid file's patients)."""
    rows, _ = pack_cells(read_extract_rows(source, spark))
    is_total = col("is_total")
    patients = col("patient_count")
    is_first_band = col("band_index") == 0
    cells = unpivot_band_counts(rows, "file_name", is_total_row().alias("is_total"))
    file_stats = cells.groupBy("file_name").agg(
        count_if(is_first_band).alias("rows_read"),
        count_if(is_first_band & is_total).alias("total_rows"),
        F.sum(patients).alias("patients_with_totals"),
        F.sum(when(is_total, 0).otherwise(patients)).alias("patients_without_totals"),
    )
    inflation_factor = try_divide("patients_with_totals", "patients_without_totals")
    return file_stats.withColumn("inflation_factor", inflation_factor)


def total_row_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups with no total row, no detail rows, or a total that differs from the detail sum."""
    rows, _ = pack_cells(read_extract_rows(source, spark))
    group_cols = (
        "file_name",
        "provider_org_code",
        "commissioner_org_code",
        "rtt_part_type",
    )
    is_total = col("is_total")
    patients = col("patient_count")
    cells = unpivot_band_counts(rows, *group_cols, is_total_row().alias("is_total"))
    cells = cells.withColumn("signed", when(is_total, patients).otherwise(-patients))
    differences = aggregate_per_slot("sum(if(slot = {}, signed, 0))")
    blocks = group_in_blocks(cells, col("band_index"), *group_cols).agg(
        size(array_remove(differences, 0)).alias("differing"),
        bool_or(is_total).alias("has_total"),
        bool_or(~is_total).alias("has_detail"),
        F.sum(when(is_total, patients).otherwise(0)).alias("total_row_patients"),
        F.sum(when(is_total, 0).otherwise(patients)).alias("detail_patients"),
    )
    mismatch_count = F.sum("differing")
    issue = (
        when(~bool_or("has_total"), "no_total")
        .when(~bool_or("has_detail"), "no_detail")
        .when(mismatch_count > 0, "mismatch")
    )
    return (
        blocks.groupBy(*group_cols)
        .agg(
            issue.alias("issue"),
            *sum_columns("total_row_patients", "detail_patients"),
            mismatch_count.cast("int").alias("bands_differing"),
        )
        .filter(col("issue").isNotNull())
    )


def provider_attribute_drift(
    spark: SparkSession, source: Source, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Find stored providers whose name or parent differs in their latest extract.

    The load keeps a provider's first-seen attributes, so a care board change is only visible here.
    """
    key_col, *attributes = PROVIDERS.fields
    rows = filter_full_extract_details(read_extract_rows(source, spark)).select(
        "file_name",
        "row_id",
        row_month().alias("period_date"),
        col("provider_org_code").alias(key_col),
        *(
            col(PROVIDERS.fields[name]).alias(f"delivered_{name}")
            for name in attributes
        ),
    )
    latest_rows = get_first_row_per_key(
        rows.dropna(subset=["period_date", "delivered_provider_name"]),
        [key_col],
        [-unix_date("period_date"), "file_name", "row_id"],
        ["period_date", *(f"delivered_{name}" for name in attributes)],
    )
    comparisons = array(
        *(
            struct(
                lit(name.removeprefix("provider_")).alias("attribute"),
                "period_date",
                col(name).alias("stored_value"),
                col(f"delivered_{name}").alias("delivered_value"),
            )
            for name in attributes
        )
    )
    return (
        latest_rows.join(open_mart(spark, warehouse or source).providers, key_col)
        .select(key_col, inline(comparisons))
        .filter(~col("stored_value").eqNullSafe(col("delivered_value")))
    )


def load_rejection_summary(
    spark: SparkSession, source: Source, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Count the rows and patients that the next load would reject, per file and reason.

    This is a dry run, so a corrected file can still be requested from the sender before loading.
    """
    mart = open_mart(spark, warehouse or source)
    extracts = TableExtracts(read_extract_rows(source, spark))
    files = select_first_deliveries(
        *run_concurrently(spark, [extracts.files, mart.list_months])
    )
    return rejections(extracts, files)


def rejections(extracts: ExtractSource, files: list[ExtractFile]) -> DataFrame:
    """Count the rows and patients that loading ``files`` would reject, per file and reason."""
    validated = validate_rows(extracts.rows(files), files)
    flagged = reject_duplicates(
        validated, checkpointed(find_duplicate_lists(validated))
    )
    group_cols = ("file_name", "period_date", "reason")
    return (
        unpivot_band_counts(flagged.filter(is_rejected()), *group_cols)
        .groupBy(*group_cols)
        .agg(
            count_if(col("band_index") == 0).alias("rejected_rows"),
            F.sum("patient_count").alias("rejected_patients"),
        )
    )


def redelivered_month_diff(
    spark: SparkSession, source: Source, warehouse: WarehouseLike | None = None
) -> DataFrame:
    """Diff redelivered files against their stored months to show the changes lost if skipped."""
    mart = open_mart(spark, warehouse or source)
    extracts = TableExtracts(read_extract_rows(source, spark))
    redeliveries = select_latest_redeliveries(
        *run_concurrently(spark, [extracts.files, mart.list_months])
    )
    rows = with_file_month(extracts.rows(redeliveries), redeliveries)
    rows = rows.filter(~is_total_row() & (row_month() == col("period_date")))
    cells = unpivot(rows, extracts.bands(redeliveries), "period_date", *list_key())
    delivered = cells.join(band_ids(mart.bands), "band_label")
    stored = mart.waits.filter(
        col("period_date").isin([file.month for file in redeliveries])
    )
    combined = (
        stored.select(*FACT_KEY, "patient_count", lit(0))
        .union(delivered.select(*FACT_KEY, lit(0), "patient_count"))
        .toDF(*FACT_KEY, "stored_patients", "delivered_patients")
    )
    blocks = group_in_blocks(combined, col("band_id"), "period_date", *LIST_KEY).agg(
        aggregate_per_slot("sum(if(slot = {}, stored_patients, 0))").alias(
            "stored_patients"
        ),
        aggregate_per_slot("sum(if(slot = {}, delivered_patients, 0))").alias(
            "delivered"
        ),
    )
    compared = explode_blocks(blocks, "stored_patients", "band_id").select(
        *FACT_KEY,
        "stored_patients",
        get("delivered", "slot").alias("delivered_patients"),
    )
    return compared.filter(col("stored_patients") != col("delivered_patients"))


def read_extract_rows(source: Source, spark: SparkSession) -> DataFrame:
    """Read ``source`` as a DataFrame with the ``extract_rows`` schema."""
    if isinstance(source, DataFrame):
        return source
    if folder := get_csv_fallback(spark, source, "extract_rows"):
        return to_landed_rows(
            pack_lines(folder.header_table(), folder.line_table(checkpointed))
        )
    return read_landed(spark, source, "extract_rows")
