"""Tests for trends, breakdowns and model features against hand-calculated results."""

import math
from datetime import date

import pytest

from tests.building import (
    APR,
    FEB,
    JAN,
    JUN,
    MAR,
    MAY,
    band,
    make_fact,
    provider,
    make_waiting_list,
    write_tables,
)
from tests.comparing import collect_sorted_rows
from waitmart.plans import breakdowns, comparisons, exploration, risk, trends


def make_monthly_waiting_lists(
    code: str, breaches_by_month: dict, total: int = 100
) -> list[dict]:
    """Build a provider's waiting-list rows from its monthly counts of breaching patients."""
    return [
        row
        for month, n in breaches_by_month.items()
        for row in make_waiting_list(month, code, total, n)
    ]


def test_reporting_gaps_fall_between_provider_first_and_last_months(spark, tmp_path):
    reports = [
        ("P1", date(2026, 1, 31)),
        ("P1", APR),
        ("P1", APR),
        ("P2", FEB),
        ("P9", MAY),
        ("P9", JUN),
    ]
    folder = write_tables(
        tmp_path, fact_waits=[make_fact(day, code, 900, 0) for code, day in reports]
    )
    assert collect_sorted_rows(trends.provider_reporting_gaps(spark, folder)) == [
        ("P1", FEB, False),
        ("P1", MAR, True),
    ]


def test_volume_jumps_use_exclusive_ratio_and_inclusive_size_thresholds(
    spark, tmp_path
):
    sizes = {
        "HALF": (200, 100),
        "DOUBLE": (100, 200),
        "DROP": (201, 100),
        "RISE": (49, 100),
        "SMALL": (99, 0),
        "GONE": (100, 0),
    }
    facts = [
        make_fact(m, code, 1, n)
        for code, pair in sizes.items()
        for m, n in zip((JAN, APR), pair)
    ]
    assert collect_sorted_rows(
        trends.provider_volume_jumps(spark, write_tables(tmp_path, fact_waits=facts))
    ) == [
        ("DROP", APR, JAN, 100, 201, "drop"),
        ("GONE", APR, JAN, 0, 100, "drop"),
        ("RISE", APR, JAN, 100, 49, "rise"),
    ]


def test_specialty_trend_windows_use_calendar_months(spark, tmp_path):
    facts = make_monthly_waiting_lists(
        "P9", {JAN: 1, FEB: 2, MAR: 6, date(2026, 5, 20): 4}, 10
    ) + make_monthly_waiting_lists("P9", {APR: 0}, 0)
    trend = trends.provider_specialty_trend(
        spark, write_tables(tmp_path, fact_waits=facts)
    )
    assert collect_sorted_rows(
        trend.drop("provider_code", "treatment_function_code")
    ) == [
        (JAN, 10, 10.0, None, 10.0, 1),
        (FEB, 10, 20.0, 10.0, 15.0, 2),
        (MAR, 10, 60.0, 20.0, 30.0, 3),
        (MAY, 10, 40.0, None, 50.0, 2),
    ]


def test_flow_ages_cohorts_by_four_weeks_capped_at_last_band(spark, tmp_path):
    snapshots = {
        JAN: {0: 10, 5: 4, 101: 2, 104: 3},
        FEB: {3: 6, 4: 7, 20: 1, 104: 5, 900: 50},
        APR: {0: 1},
        MAY: {0: 0},
    }
    facts = [
        make_fact(m, "P9", weeks, n)
        for m, bands in snapshots.items()
        for weeks, n in bands.items()
    ]
    assert collect_sorted_rows(
        trends.waiting_list_flow(spark, write_tables(tmp_path, fact_waits=facts))
    ) == [
        ("P9", "S1", FEB, 19, 6, 7, 1, 19),
        ("P9", "S1", MAY, 1, 0, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([(100, 10), (200, 60), (300, 60)], (3, pytest.approx(0.5))),
        ([(100, 10), (200, 20), (99, 90)], (2, None)),
        ([(100, 10), (100, 20)], (2, None)),
        ([(100, 10)], (1, None)),
    ],
    ids=["varied", "one rate", "one size", "alone"],
)
def test_size_rate_correlation(spark, tmp_path, sizes, expected):
    facts = [
        row
        for n, size in enumerate(sizes, 1)
        for row in make_waiting_list(FEB, f"P{n}", *size)
    ]
    facts += make_waiting_list(FEB, "UNKNOWN", 900, 1) + make_waiting_list(
        JAN, "P1", 700, 700
    )
    folder = write_tables(tmp_path, fact_waits=facts)
    assert collect_sorted_rows(exploration.size_rate_correlation(spark, folder)) == [
        expected
    ]


def test_part_type_breach_rates_and_monthly_shares(spark, tmp_path):
    facts = [
        *make_waiting_list(JAN, "P1", 799, 0),
        *make_waiting_list(JAN, "P9", 1, 1, rtt_part_type="Closed"),
        make_fact(JAN, "P1", 1, 0, rtt_part_type="Empty"),
        make_fact(JAN, "P1", 900, 50),
        make_fact(FEB, "P1", 1, 0),
    ]
    assert collect_sorted_rows(
        breakdowns.part_type_breach_rates(
            spark, write_tables(tmp_path, fact_waits=facts)
        )
    ) == [
        (JAN, "Closed", 1, 1, 100.0, 0.13),
        (JAN, "Empty", 0, 0, None, 0.0),
        (JAN, "Incomplete", 799, 0, 0.0, 99.88),
        (FEB, "Incomplete", 0, 0, None, None),
    ]


def test_distribution_includes_every_band_in_every_month(spark, tmp_path):
    facts = [
        make_fact(JAN, "P1", 0, 1),
        make_fact(JAN, "P1", 104, 1),
        make_fact(JAN, "P9", 104, 2),
        make_fact(FEB, "P1", 0, 0),
        make_fact(MAR, "P1", 900, 5),
    ]
    folder = write_tables(
        tmp_path, fact_waits=facts, dim_weeks_bands=[band(104), band(0), band(9)]
    )
    assert collect_sorted_rows(
        breakdowns.wait_band_distribution(spark, folder).drop("band_label")
    ) == [
        (JAN, 0, 1, 1, 25.0),
        (JAN, 9, 0, 1, 25.0),
        (JAN, 104, 3, 4, 100.0),
        (FEB, 0, 0, 0, None),
        (FEB, 9, 0, 0, None),
        (FEB, 104, 0, 0, None),
    ]


def test_long_wait_burden_ranks_by_share_and_count(spark, tmp_path):
    sizes = {
        "P1": (100, 20),
        "P2": (400, 40),
        "P3": (200, 20),
        "P4": (99, 99),
        "UNKNOWN": (500, 500),
    }
    facts = [
        row
        for code, (total, long_waits) in sizes.items()
        for row in (
            make_fact(JAN, code, 51, total - long_waits),
            make_fact(JAN, code, 52, long_waits),
        )
    ]
    providers = [provider(f"P{n}") for n in range(1, 5)]
    folder = write_tables(tmp_path, fact_waits=facts, dim_providers=providers)
    assert collect_sorted_rows(comparisons.long_wait_burden(spark, folder)) == [
        ("P1", 100, 20, 1, 2, 25.0),
        ("P2", 400, 40, 2, 1, 50.0),
        ("P3", 200, 20, 2, 2, 25.0),
    ]


def test_risk_features_lag_across_gaps_and_flag_only_rates_above_mean(spark, tmp_path):
    facts = [
        *make_monthly_waiting_lists("P1", {JAN: 10, FEB: 30, APR: 50}),
        *make_monthly_waiting_lists("P1", {MAR: 99}, 99),
        *make_monthly_waiting_lists("P2", {FEB: 300, APR: 200}, 1000),
        *make_monthly_waiting_lists("P3", {JAN: 0, FEB: 0}),
    ]
    assert collect_sorted_rows(
        risk.risk_features(spark, write_tables(tmp_path, fact_waits=facts))
    ) == [
        ("P1", FEB, "North", 30.0, 10.0, 10.0, pytest.approx(math.log(100)), 0),
        ("P1", APR, "North", 50.0, 30.0, 20.0, pytest.approx(math.log(100)), 1),
        ("P2", APR, "South", 20.0, 30.0, 30.0, pytest.approx(math.log(1000)), 0),
    ]


def test_design_matrix_scales_by_training_set_and_ignores_unseen_region(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        fact_waits=[
            *make_monthly_waiting_lists("P1", {JAN: 10, FEB: 0}),
            *make_monthly_waiting_lists("P2", {JAN: 30, FEB: 0}),
            *make_monthly_waiting_lists("P3", {FEB: 50}),
            *make_monthly_waiting_lists("P3", {MAR: 0}, 200),
        ],
        dim_icb_region_map=[
            ("B1", "Board", "R1"),
            ("B2", "Board", "R2"),
            ("GONE", "Board", "R3"),
        ],
        dim_regions=[("R1", "North"), ("R2", "South"), ("R3", "West")],
    )
    features = (
        "avg_breach_rate_to_date",
        "log_total_patients",
        "prior_month_breach_rate_pct",
        "region_North",
        "region_South",
    )
    expected = {
        ("P1", FEB, "train"): (-1, 0, -1, 1, -1),
        ("P2", FEB, "train"): (1, 0, 1, -1, 1),
        ("P3", MAR, "test"): (3, math.log(2), 3, -1, -1),
    }
    assert collect_sorted_rows(risk.risk_design_matrix(spark, folder)) == [
        (code, month, feature, data_set, pytest.approx(value))
        for (code, month, data_set), values in expected.items()
        for feature, value in zip(features, values)
    ]


def test_high_risk_streak_ends_on_tie_or_month_without_data(spark, tmp_path):
    facts = [
        *make_monthly_waiting_lists("P1", {JAN: 9, FEB: 9, APR: 9, MAY: 5, JUN: 9}),
        *make_monthly_waiting_lists("P2", {JAN: 1, FEB: 1, APR: 1, MAY: 5, JUN: 1}),
    ]
    assert collect_sorted_rows(
        risk.high_risk_streaks(spark, write_tables(tmp_path, fact_waits=facts))
    ) == [
        ("P1", JAN, FEB, 2, False),
        ("P1", APR, APR, 1, False),
        ("P1", JUN, JUN, 1, True),
    ]
