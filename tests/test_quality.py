from datetime import date

from tests.building import (
    APR,
    FEB,
    JAN,
    JUN,
    MAR,
    MAY,
    append_rows,
    make_fact,
    get_file_mtimes,
    provider,
    make_waiting_list,
    write_tables,
)
from tests.comparing import assert_matches_sql, connect_duckdb, collect_sorted_rows
from waitmart.operators import joins
from waitmart.plans import deliveries, quality, quality_sql
from waitmart.sources.landing import read_landed
from waitmart.sources.store import TableStore
from waitmart.sources.warehouse import Warehouse


def test_clean_warehouse_passes_all_six_checks(spark, tmp_path):
    facts = [
        *make_waiting_list(JAN, "P1", 100, 10),
        *make_waiting_list(FEB, "P1", 100, 60),
    ]
    folder = write_tables(
        tmp_path, fact_waits=facts, dim_providers=[provider("P1"), provider("P2", None)]
    )
    results_df = quality.quality_check_run(spark, folder)
    assert collect_sorted_rows(results_df, "findings", "passed") == [(0, True)] * 6


def test_volume_check_flags_only_months_outside_tolerance(spark, tmp_path):
    row_counts = {JAN: 6, FEB: 7, MAR: 10, APR: 13, MAY: 14}
    facts = [
        make_fact(month, "P1", weeks, 1)
        for month, count in row_counts.items()
        for weeks in range(count)
    ]
    results_df = quality.quality_check_run(
        spark, write_tables(tmp_path, fact_waits=facts)
    )
    assert ("month_volume", 2) in collect_sorted_rows(
        results_df, "check_name", "findings"
    )


def test_quality_run_writes_all_check_outputs_without_modifying_source(
    spark, awkward, tmp_path
):
    mtimes_before = get_file_mtimes(awkward)
    assert (
        quality.quality_check_run(spark, awkward, tmp_path).filter("passed").isEmpty()
    )
    assert get_file_mtimes(awkward) == mtimes_before
    for check, sql in {
        "month_volume": quality_sql.CHECK_MONTH_VOLUME,
        "month_coverage": quality_sql.CHECK_MONTH_COVERAGE,
        "orphan_keys": quality_sql.CHECK_ORPHAN_KEYS,
        "duplicate_facts": quality_sql.CHECK_DUPLICATE_FACTS,
        "providers_without_region": quality_sql.CHECK_PROVIDERS_WITHOUT_REGION,
        "rate_range": quality_sql.CHECK_MONTHLY_RATE_RANGE,
    }.items():
        assert_matches_sql(TableStore(spark, tmp_path).read(check), sql, awkward)


def test_detects_duplicate_added_between_runs(spark, tmp_path):
    folder = write_tables(
        tmp_path / "warehouse", fact_waits=[make_fact(JAN, "P1", 1, 5)]
    )
    warehouse = Warehouse(spark, folder)
    warehouse.month_sizes()
    warehouse.publish()
    for findings in (0, 1):
        results_df = quality.quality_check_run(spark, folder, tmp_path / "out")
        assert ("duplicate_facts", findings) in collect_sorted_rows(
            results_df, "check_name", "findings"
        )
        append_rows(
            folder, "fact_waits", [make_fact(JAN, "P1", 1, 6, fact_id=2 + findings)]
        )


def test_bloom_filter_false_positives_are_not_reported_as_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    facts = [
        make_fact(JAN, code, weeks, 1)
        for weeks in range(105)
        for code in ("P1", "P2", "P2")
    ]
    duplicates_df = quality.check_duplicate_facts(
        spark, write_tables(tmp_path, fact_waits=facts)
    )
    assert (
        collect_sorted_rows(duplicates_df, "provider_code", "duplicate_count")
        == [("P2", 2)] * 105
    )


def test_constraints_split_facts_and_valid_rows_pass_revalidation(
    spark, awkward, tmp_path
):
    violations_df = quality.fact_constraint_enforcement(
        spark, awkward, tmp_path / "split"
    )
    assert violations_df.select("reason").distinct().count() == 5
    store = TableStore(spark, tmp_path / "split")
    combined_df = store.read("sound_facts").union(
        store.read("quarantined_facts").drop("reason")
    )
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        Warehouse(spark, awkward).read("fact_waits")
    )

    cleaned = Warehouse(spark, tmp_path / "cleaned", copy_of=awkward)
    cleaned.replace(fact_waits=store.read("sound_facts"))
    assert quality.fact_constraint_enforcement(spark, cleaned).isEmpty()


def test_validation_writes_each_row_unchanged_to_exactly_one_table(
    spark, awkward, tmp_path
):
    failures_df = deliveries.extract_row_validation(spark, awkward, tmp_path)
    assert failures_df.select("rule").distinct().count() == 4
    store = TableStore(spark, tmp_path)
    quarantined_df = store.read("quarantined_rows")
    combined_df = store.read("passed_rows").union(quarantined_df.drop("reasons"))
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        read_landed(spark, awkward, "extract_rows")
    )
    assert collect_sorted_rows(quarantined_df, "row_id") == collect_sorted_rows(
        failures_df.select("row_id").distinct()
    )


def test_approx_volumes_are_within_tolerance(spark, data_dir, awkward):
    for folder in (str(data_dir / "sf0.1"), awkward):
        exact_rows = connect_duckdb(folder).sql("""
            SELECT period_date, count(*), count(DISTINCT provider_code), count(DISTINCT
                (provider_code, commissioner_code, treatment_function_code, rtt_part_type))
            FROM fact_waits GROUP BY ALL ORDER BY ALL""").fetchall()
        for estimated, exact in zip(
            collect_sorted_rows(quality.approx_month_volume(spark, folder)),
            exact_rows,
            strict=True,
        ):
            assert estimated[:2] == exact[:2]
            assert all(
                abs(a - b) <= max(2, 0.05 * b) for a, b in zip(estimated[2:], exact[2:])
            )


def test_volumes_count_all_facts_and_are_sorted_by_month(spark, tmp_path):
    facts = [
        make_fact(MAR, "P1", 1, 5),
        make_fact(MAR, "P1", 1, 5),
        make_fact(MAR, "p1", 900, 2),
        make_fact(MAR, "P1 ", 1, 0),
        make_fact(JAN, "P2", 1, 0),
    ]
    volumes_df = quality.check_month_volume(
        spark, write_tables(tmp_path, fact_waits=facts)
    )
    assert volumes_df.collect() == [(JAN, 1, 1, 0), (MAR, 4, 3, 12)]


def test_month_coverage_span_ignores_day_of_month(spark, tmp_path, empty):
    november_end = date(2025, 11, 30)
    facts = [make_fact(day, "P1", 1, 1) for day in (november_end, FEB, FEB)]
    folder = write_tables(tmp_path, fact_waits=facts)
    assert collect_sorted_rows(quality.check_month_coverage(spark, folder)) == [
        (2, november_end, FEB, 4)
    ]
    assert collect_sorted_rows(quality.check_month_coverage(spark, empty)) == [
        (0, None, None, None)
    ]


def test_duplicate_check_treats_null_commissioners_as_equal(spark, tmp_path):
    facts = [
        *(
            make_fact(JAN, "P1", 15, count, commissioner_code=None)
            for count in (1, 2, 2)
        ),
        *[make_fact(JAN, "P1", 900, 1)] * 2,
        make_fact(JAN, "P1", 15, 1),
        make_fact(JAN, "P1", 31, 1),
        make_fact(FEB, "P1", 15, 1),
        make_fact(JAN, "p1", 15, 1),
        make_fact(JAN, "P1", 15, 1, commissioner_code=""),
        make_fact(JAN, "P1", 15, 1, rtt_part_type="Closed"),
    ]
    assert collect_sorted_rows(
        quality.check_duplicate_facts(spark, write_tables(tmp_path, fact_waits=facts))
    ) == [
        (JAN, "P1", None, "S1", "Incomplete", 16, 3),
        (JAN, "P1", "C1", "S1", "Incomplete", 901, 2),
    ]


def test_missing_region_check_ignores_null_parent_codes(spark, tmp_path):
    providers = [
        provider("P1"),
        provider("P2", None),
        provider("P3", "b1"),
        ("P4", "Four", "B9", None),
    ]
    folder = write_tables(tmp_path, dim_providers=providers)
    assert collect_sorted_rows(
        quality.check_providers_without_region(spark, folder)
    ) == [
        ("P3", "Hospital P3", "b1", "Board b1"),
        ("P4", "Four", "B9", None),
    ]


def test_rate_range_check_accepts_rounded_rates_from_10_to_60(spark, tmp_path):
    breach_counts = {JAN: 9_994, FEB: 9_995, MAR: 60_004, APR: 60_005}
    facts = [
        row
        for month, n in breach_counts.items()
        for row in make_waiting_list(month, "P1", 100_000, n)
    ]
    facts += [make_fact(MAY, "P1", 20, 0), make_fact(JUN, "P1", 900, 5)]
    rates_df = quality.check_monthly_rate_range(
        spark, write_tables(tmp_path, fact_waits=facts)
    )
    assert rates_df.collect() == [
        (JAN, 9.99, False),
        (FEB, 10.0, True),
        (MAR, 60.0, True),
        (APR, 60.01, False),
        (MAY, None, False),
    ]
