"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.building import (
    APR,
    JUN,
    MAY,
    append_rows,
    csv_line,
    make_csv_lines,
    make_extract_row,
    make_fact,
    write_file,
    write_tables,
)
from tests.comparing import assert_matches_sql
from waitmart.plans import (
    archive,
    archive_sql,
    breakdowns,
    comparisons,
    comparisons_sql,
    deliveries,
    history,
    history_sql,
    loading,
    loading_sql,
    mart,
    quality,
    quality_sql,
    reports,
    reports_sql,
    risk,
    trends,
    trends_sql,
)
from waitmart.plans.refresh import refresh
from waitmart.settings import Settings
from waitmart.sources.extracts import TableExtracts
from waitmart.sources.warehouse import Warehouse
from waitmart.streaming import facts, facts_sql


@pytest.fixture
def plan_of(capsys, configured):
    configured({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run_by(spark, configured):
    """Provide a function that runs a job and returns the physical plan of each action."""
    configured(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        executions = map(recent.apply, range(recent.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    def capture_plans(job) -> list[str]:
        last_id = max(get_recent_plans(), default=-1)
        job()
        return [
            plan
            for execution_id, plan in get_recent_plans().items()
            if execution_id > last_id
        ]

    return capture_plans


def test_constraint_enforcement_scans_facts_three_times(spark, sample, plans_run_by):
    plans = "\n".join(
        plans_run_by(lambda: quality.fact_constraint_enforcement(spark, sample))
    )
    assert len(re.findall("FileScan .*fact_waits.parquet", plans)) == 3


def test_load_avoids_extra_scans_for_row_counts(spark, tmp_path, plans_run_by):
    write_file(
        tmp_path / "raw/may-full-extract.csv",
        make_csv_lines([make_extract_row(MAY, "P1", {0: 1})]),
    )
    folder = write_tables(tmp_path / "warehouse")
    plans = "\n".join(
        plans_run_by(lambda: loading.load_folder(spark, tmp_path / "raw", folder))
    )
    assert not re.search("FileScan .*/fact_waits/", plans)
    # One staging scan each for duplicates, new dimension members, rejected rows and facts.
    assert len(re.findall("FileScan .*reason#.*/staging-", plans)) == 4


def test_refresh_scans_facts_twice_for_checks_and_reports(
    spark, tmp_path, plans_run_by
):
    write_file(
        tmp_path / "raw/may-full-extract.csv",
        make_csv_lines([make_extract_row(MAY, "P1", {0: 1})]),
    )
    settings = Settings(
        str(tmp_path / "raw"),
        write_file(tmp_path / "lookup.csv", [csv_line("ABCDEFGHIJ")]),
        write_tables(
            tmp_path / "warehouse", fact_waits=[make_fact(APR, "P1", 0, 1)] * 2
        ),
        str(tmp_path / "output"),
    )
    plans = "\n".join(plans_run_by(lambda: refresh(spark, settings)))
    # The load's scan to count stored months doesn't read provider_code, so it isn't matched.
    assert len(re.findall("FileScan .*provider_code.*fact_waits.parquet", plans)) == 2


def test_constraint_enforcement_compares_only_candidate_duplicates_and_writes_without_sort(
    spark, tmp_path, plans_run_by, configured, monkeypatch
):
    configured({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    rows = [
        make_fact(MAY, code, weeks, 1) for weeks in range(105) for code in ("P1", "P2")
    ]
    folder = write_tables(tmp_path, fact_waits=[*rows, make_fact(MAY, "P2", 7, 9)])
    compared_ids = []
    original_repeated_fact_keys = quality.repeated_fact_keys

    def spy_repeated_fact_keys(candidates_df):
        compared_ids.extend(row.fact_id for row in candidates_df.collect())
        return original_repeated_fact_keys(candidates_df)

    monkeypatch.setattr(quality, "repeated_fact_keys", spy_repeated_fact_keys)
    plans = plans_run_by(lambda: quality.fact_constraint_enforcement(spark, folder))
    assert sorted(compared_ids) == [16, 211]
    (write_plan,) = (plan for plan in plans if "sound_facts-quarantined_facts" in plan)
    assert "Sort " not in write_plan


@pytest.mark.usefixtures("without_broadcasts")
def test_load_shuffles_band_cells_once_for_candidate_rows_only(
    spark, sample, plans_run_by
):
    plans = plans_run_by(lambda: loading.first_warehouse_build(spark, sample))
    (salted_plan,) = (
        plan for plan in plans if re.search(r"Exchange hashpartitioning.*salt#", plan)
    )
    assert "cells#" in salted_plan and "FileScan" not in salted_plan


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("query", "statements"),
    [
        (reports.analysis_report_run, reports_sql),
        (quality.quality_check_run, quality_sql),
        (quality.fact_constraint_enforcement, quality_sql),
        (loading.first_warehouse_build, loading_sql),
        (archive.archive_backfill, archive_sql),
        (history.archive_backfill_publish, history_sql),
        (history.common_band_history, history_sql),
        (comparisons.specialty_adjusted_rates, comparisons_sql),
        (facts.stream_load_monitor, facts_sql),
    ],
)
def test_results_match_sql_without_broadcast_joins(spark, awkward, query, statements):
    assert_matches_sql(
        query(spark, awkward), getattr(statements, query.__name__.upper()), awkward
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "query",
    [
        reports.provider_breach_leaderboard,
        reports.region_breach_rates,
        reports.icb_breach_rates,
        quality.check_orphan_keys,
        quality.check_orphan_commissioners,
        risk.provider_month_panel,
        breakdowns.commissioner_breach_rates,
        breakdowns.provider_wait_percentiles,
        comparisons.worst_providers_per_specialty,
    ],
)
def test_facts_are_aggregated_before_joining_large_dimensions(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert "Broadcast" not in plan
    plan_above_scan = plan[: plan.index("fact_waits.parquet")]
    last_join = list(
        re.finditer(r"Join \[(provider|commissioner)_code", plan_above_scan)
    )[-1]
    assert "HashAggregate" in plan_above_scan[last_join.end() :]


def test_only_small_lookup_tables_have_broadcast_hints(
    spark, sample, plan_of, configured
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joins = re.findall(
        r"(\w+)Join \[([a-z_]+)", plan_of(reports.region_breach_rates(spark, sample))
    )
    assert {key: strategy for strategy, key in joins} == {
        "band_id": "BroadcastHash",
        "provider_code": "SortMerge",
        "provider_parent_code": "BroadcastHash",
        "region_code": "BroadcastHash",
    }


def test_report_prunes_columns_and_filters_scan_by_month(spark, sample, plan_of):
    plan = plan_of(reports.national_breach_rate(spark, sample))
    scan = re.search(r"FileScan .*patient_count.*", plan).group()
    assert (
        "ReadSchema: struct<period_date:date,band_id:bigint,patient_count:int>" in scan
    )
    assert re.search(r"DataFilters: \[.*\(period_date#\d+ = Subquery", scan)


def test_loaded_warehouse_prunes_to_latest_partition_without_subquery(
    spark, tmp_path, plan_of
):
    rows = [make_extract_row(month, "P1", {0: 1}) for month in (MAY, JUN)]
    folder = write_tables(
        tmp_path, fact_waits=[make_fact(APR, "P1", 0, 1)], extract_rows=rows
    )
    loading.load_new_months(
        Warehouse(spark, folder), TableExtracts.landed_in(spark, folder)
    )
    plan = plan_of(reports.national_breach_rate(spark, folder))
    assert "Subquery" not in plan
    assert re.search(r"PartitionFilters: \[[^\]]*= 2026-06-01", plan)


def test_cohort_flow_partition_count_scales_with_fact_size(
    spark, tmp_path, plan_of, monkeypatch
):
    rows = [
        make_fact(month, f"P{n}", weeks, (n + month.month * weeks) % 7)
        for month in (APR, MAY, JUN)
        for weeks in range(105)
        for n in range(1, 9)
        if weeks % n == 0
    ]
    folder = write_tables(tmp_path, fact_waits=rows)
    bytes_per_task = Warehouse(spark, folder).stored_bytes("fact_waits") / 2
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(mart, "FACT_BYTES_PER_TASK", bytes_per_task)
    for _ in range(cores):
        append_rows(folder, "fact_waits", rows)

    flow_df = trends.waiting_list_flow(spark, folder)
    plan = plan_of(flow_df)
    exchanges = re.findall(
        r"Exchange hashpartitioning\(provider_code.*, (\d+)\), (\w+)", plan
    )
    assert exchanges == [(str(2 * (cores + 1)), "REPARTITION_BY_NUM")] * 2
    assert "Aggregate" not in plan[plan.rindex("Exchange hashpartitioning") :]
    assert_matches_sql(flow_df, trends_sql.WAITING_LIST_FLOW, folder)


def test_leaderboards_apply_limit_before_shuffle(spark, sample, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        reports.provider_breach_leaderboard(spark, sample)
    )
    grouped_plan = plan_of(comparisons.worst_providers_per_specialty(spark, sample))
    assert re.search(r"WindowGroupLimit .* Partial", grouped_plan)


def test_unpivot_avoids_shuffle_and_python_udfs(spark, sample, plan_of):
    plan = plan_of(deliveries.extract_unpivot(spark, sample))
    assert "Exchange" not in plan[: plan.index("extract_rows.parquet")]
    assert "Python" not in plan
