"""Test the models against brute-force NumPy reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.building import APR, FEB, JAN, MAR, make_waiting_list, write_tables
from tests.comparing import assert_matches_sql, connect_duckdb, collect_sorted_rows
from waitmart.operators import classifier, effects
from waitmart.plans import breakdowns, comparisons, forecast, risk, risk_sql
from waitmart.plans.common_sql import (
    LATEST_WAITS,
    PROVIDER_REGIONS,
    BREACH_RATE,
    TOTAL_PATIENTS,
    WAITS,
)
from waitmart.plans.mart import Mart
from waitmart.session import create_small_df
from waitmart.sources.store import TableStore
from waitmart.sources.warehouse import Warehouse

PROVIDER_KEY = ["provider_code"]
PROVIDER_SPECIALTY_KEY = ["provider_code", "treatment_function_code"]


def close(expected):
    return pytest.approx(expected, abs=2e-5)


@pytest.fixture(params=["sample", "awkward"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def build_reference_panel(folder: str, key_cols: list[str]) -> pd.DataFrame:
    specialty_join = (
        "JOIN dim_treatment_functions USING (treatment_function_code)"
        if key_cols == PROVIDER_SPECIALTY_KEY
        else ""
    )
    panel = connect_duckdb(folder).sql(f"""
        SELECT {', '.join(key_cols)}, period_date, region_name, {TOTAL_PATIENTS}, {BREACH_RATE} AS rate
        FROM {WAITS} JOIN {PROVIDER_REGIONS} USING (provider_code) {specialty_join}
        GROUP BY ALL HAVING total_patients >= 100 ORDER BY ALL""").df()
    history = panel.groupby(key_cols)
    return panel.assign(
        label=(
            panel.rate > panel.period_date.map(panel.groupby("period_date").rate.mean())
        )
        * 1,
        prior=history.rate.shift(),
        usual=(history.rate.cumsum() - panel.rate) / history.cumcount(),
        log_size=np.log(panel.total_patients),
        held_out=panel.period_date == panel.period_date.max(),
    )


def fit_newton(
    train: pd.DataFrame, test: pd.DataFrame, categorical_cols=("region_name",)
):
    """Fit an L2 logistic regression and return its weights and probabilities for ``test``."""

    def build_features(df: pd.DataFrame) -> np.ndarray:
        indicators = [
            df[c] == level for c in categorical_cols for level in sorted(set(train[c]))
        ]
        return np.column_stack([df.prior, df.usual, df.log_size, *indicators])

    mean = build_features(train).mean(axis=0)
    std = build_features(train).std(axis=0)
    x_train, x_test = (
        np.column_stack(
            [
                (build_features(df) - mean) / np.where(std > 1e-9, std, 1),
                np.ones(len(df)),
            ]
        )
        for df in (train, test)
    )
    weights = np.zeros(len(mean) + 1)
    ridge = np.diag([1.0] * len(mean) + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x_train @ weights))
        gradient = x_train.T @ (p - train.label.to_numpy()) + ridge @ weights
        weights -= np.linalg.solve(
            (x_train.T * p * (1 - p)) @ x_train + ridge, gradient
        )
    return weights[:-1], 1 / (1 + np.exp(-x_test @ weights))


def split(panel: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = panel.dropna(subset="prior")
    return df[~df.held_out], df[df.held_out]


def class_scores(actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Return precision, recall and F1."""
    true_positives = (actual & predicted).sum()
    return true_positives / np.maximum(
        [predicted.sum(), actual.sum(), (predicted.sum() + actual.sum()) / 2], 0.5
    )


def reference_summary_metrics(
    train: pd.DataFrame, test: pd.DataFrame, probabilities: np.ndarray
) -> tuple:
    actual = test.label.to_numpy() == 1
    predicted = probabilities > 0.5
    return (
        len(train),
        len(test),
        (actual == predicted).mean(),
        *class_scores(actual, predicted)[:2],
    )


def test_risk_model_matches_reference_and_writes_reports(spark, tables, tmp_path):
    train, test = split(build_reference_panel(tables, PROVIDER_KEY))
    _, probabilities = fit_newton(train, test)
    scores_df = risk.breach_risk_model(spark, tables, tmp_path)
    assert collect_sorted_rows(scores_df.drop("period_date")) == [
        (code, label, close(p), p > 0.5)
        for code, label, p in zip(test.provider_code, test.label, probabilities)
    ]
    store = TableStore(spark, tmp_path)
    assert_matches_sql(
        store.read("risk_split_summary"), risk_sql.RISK_SPLIT_SUMMARY, tables
    )
    assert collect_sorted_rows(store.read("risk_holdout_metrics")) == [
        close(reference_summary_metrics(train, test, probabilities))
    ]
    assert [
        store.read(name).count()
        for name in ("risk_confusion_matrix", "risk_class_report")
    ] == [2, 4]
    assert store.read("risk_coefficients").count() == 3 + train.region_name.nunique()


def test_risk_model_reports_match_reference(spark, tables):
    train, test = split(build_reference_panel(tables, PROVIDER_KEY))
    weights, probabilities = fit_newton(train, test)
    actual = test.label.to_numpy()
    predicted = (probabilities > 0.5) * 1

    assert collect_sorted_rows(risk.risk_holdout_metrics(spark, tables)) == [
        close(reference_summary_metrics(train, test, probabilities))
    ]
    assert collect_sorted_rows(risk.risk_confusion_matrix(spark, tables)) == [
        (a, sum(actual == a), *(sum((actual == a) & (predicted == p)) for p in (0, 1)))
        for a in (0, 1)
    ]
    scores = [class_scores(actual == a, predicted == a) for a in (0, 1)]
    support = np.bincount(actual)
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(risk.risk_class_report(spark, tables))
    } == {
        "Not high risk": close((*scores[0], support[0])),
        "High risk": close((*scores[1], support[1])),
        "macro avg": close((*np.mean(scores, axis=0), len(test))),
        "weighted avg": close(
            (*np.average(scores, axis=0, weights=support), len(test))
        ),
    }
    feature_names = [
        *risk.HISTORY_FEATURES,
        *(f"region_{name}" for name in sorted(set(train.region_name))),
    ]
    ranked_weights = sorted(zip(feature_names, weights), key=lambda item: -abs(item[1]))
    coefficients = (
        risk.risk_coefficients(spark, tables).orderBy("importance_rank").collect()
    )
    assert {row.feature: row.coefficient for row in coefficients} == close(
        dict(ranked_weights)
    )
    assert [abs(row.coefficient) for row in coefficients] == close(
        [abs(w) for _, w in ranked_weights]
    )


def test_specialty_model_matches_reference(spark, tables):
    train, test = split(build_reference_panel(tables, PROVIDER_SPECIALTY_KEY))
    _, probabilities = fit_newton(
        train, test, ("region_name", "treatment_function_code")
    )
    assert collect_sorted_rows(
        risk.specialty_risk_model(spark, tables).drop("period_date")
    ) == [
        (*row, close(p))
        for row, p in zip(
            test[[*PROVIDER_SPECIALTY_KEY, "label"]].to_numpy(), probabilities
        )
    ]


def test_next_month_scores_use_only_historical_data(spark, tables):
    panel = build_reference_panel(tables, PROVIDER_KEY)
    history = panel.groupby(PROVIDER_KEY)
    train = panel.assign(log_size=history.log_size.shift()).dropna(subset="prior")
    next_month = panel.assign(prior=panel.rate, usual=history.rate.transform("mean"))[
        panel.held_out
    ]
    _, probabilities = fit_newton(train, next_month)
    assert collect_sorted_rows(risk.risk_next_month_scores(spark, tables)) == [
        (code, date(2026, 5, 1), close(p))
        for code, p in zip(next_month.provider_code, probabilities)
    ]


def test_backtest_trains_each_month_on_prior_months(spark, tables):
    panel = build_reference_panel(tables, PROVIDER_KEY).dropna(subset="prior")
    expected = {}
    for month, test in panel.groupby("period_date"):
        train = panel[panel.period_date < month]
        if train.label.nunique() == 2:
            expected[month.date()] = close(
                reference_summary_metrics(train, test, fit_newton(train, test)[1])
            )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(risk.risk_rolling_backtest(spark, tables))
    } == expected


def test_monthly_designs_are_fitted_on_prior_months_only(spark):
    rows = [
        (JAN, "a", 1.0, 0),
        (JAN, "b", 3.0, 1),
        (FEB, "a", 7.0, 1),
        (FEB, "c", 9.0, 1),
        (APR, "d", 100.0, 0),
    ]
    df = create_small_df(spark, rows, "month date, kind string, x double, label int")
    designs = classifier.fit_designs_before(
        df, "month", "label", ["x"], {"kind": "is_"}
    )

    def get_moments(month: date) -> dict[str, tuple]:
        return {f.name: (f.mean, f.deviation**2) for f in designs[month].features}

    counts = {
        month: (design.rows, design.positives) for month, design in designs.items()
    }
    assert counts == {JAN: (0, 0), FEB: (2, 1), APR: (4, 3)}
    assert get_moments(JAN) == {}
    assert get_moments(FEB) == {"x": (2, 1), "is_a": (0.5, 0.25), "is_b": (0.5, 0.25)}
    rare_level_moments = close((0.25, 3 / 16))
    assert get_moments(APR) == {
        "x": close((5, 10)),
        "is_a": (0.5, 0.25),
        "is_b": rare_level_moments,
        "is_c": rare_level_moments,
    }


@pytest.mark.parametrize(
    "query",
    [
        risk.breach_risk_model,
        risk.risk_holdout_metrics,
        risk.risk_confusion_matrix,
        risk.risk_class_report,
        risk.risk_coefficients,
        risk.specialty_risk_model,
        risk.risk_next_month_scores,
        risk.risk_rolling_backtest,
    ],
)
def test_risk_queries_return_no_rows_without_both_classes(
    spark, empty, tmp_path, query
):
    constant_rate_facts = [
        row
        for month in (JAN, FEB, MAR, APR)
        for p in ("P1", "P2")
        for row in make_waiting_list(month, p, 300, 100)
    ]
    for folder in (empty, write_tables(tmp_path, fact_waits=constant_rate_facts)):
        assert query(spark, folder).collect() == []


def test_constant_features_have_zero_coefficients(spark, tmp_path):
    breach_counts = {"P1": 10, "P2": 30}
    facts = [
        row
        for month in (JAN, FEB, MAR)
        for p in breach_counts
        for row in make_waiting_list(month, p, 110, breach_counts[p])
    ]
    providers = [(code, "Hospital", "B1") for code in breach_counts]
    folder = write_tables(tmp_path, fact_waits=facts, dim_providers=providers)
    assert collect_sorted_rows(
        risk.risk_coefficients(spark, folder).where("coefficient = 0")
    ) == [
        ("log_total_patients", 0.0, 3),
        ("region_North", 0.0, 4),
    ]


def test_effects_match_dense_ridge_solution(spark, tables):
    cells = connect_duckdb(tables).sql(f"""
        SELECT provider_code AS provider, treatment_function_code AS specialty, {TOTAL_PATIENTS},
               {BREACH_RATE} AS rate
        FROM {LATEST_WAITS} GROUP BY ALL HAVING total_patients > 0""").df()
    terms = [
        (factor, code)
        for factor in ("provider", "specialty")
        for code in sorted(set(cells[factor]))
    ]
    x = np.column_stack([cells[factor] == code for factor, code in terms]).astype(float)
    n = cells.total_patients.to_numpy()
    rates = cells.rate.to_numpy()
    mean = np.average(rates, weights=n)
    solution = np.linalg.solve(
        (x.T * n) @ x + 100 * np.eye(len(terms)), (x.T * n) @ (rates - mean)
    )
    assert collect_sorted_rows(
        comparisons.provider_specialty_effects(spark, tables)
    ) == [
        (*term, patients, pytest.approx(mean + effect, abs=1e-8))
        for term, patients, effect in zip(terms, x.T @ n, solution)
    ]


def test_effects_raise_when_not_converged(spark, sample, monkeypatch):
    monkeypatch.setattr(effects, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        comparisons.provider_specialty_effects(spark, sample)


def test_effects_handle_empty_input_and_reject_zero_penalty(spark, empty):
    assert comparisons.provider_specialty_effects(spark, empty).collect() == []
    with pytest.raises(ValueError, match="positive penalty"):
        comparisons.provider_specialty_effects(spark, empty, penalty=0)


def test_approx_quantiles_are_observed_rates_within_rank_tolerance(
    spark, data_dir, awkward
):
    for folder in (str(data_dir / "sf0.1"), awkward):
        groups = connect_duckdb(folder).sql(f"""
            SELECT period_date, treatment_function_code, list(rate ORDER BY rate)
            FROM (SELECT period_date, treatment_function_code, provider_code, {TOTAL_PATIENTS},
                         {BREACH_RATE} AS rate
                  FROM {WAITS} GROUP BY ALL HAVING total_patients >= 100)
            GROUP BY ALL ORDER BY ALL""").fetchall()
        estimates = collect_sorted_rows(
            breakdowns.approx_provider_rate_quantiles(spark, folder)
        )
        for estimate, (*key, rates) in zip(estimates, groups, strict=True):
            assert estimate[:3] == (*key, len(rates))
            assert list(estimate[3:]) == sorted(estimate[3:])
            for q, value in zip((0.1, 0.5, 0.9), estimate[3:]):
                ranks = [
                    rank for rank, rate in enumerate(rates, start=1) if rate == value
                ]
                assert any(
                    abs(rank - q * len(rates)) <= 0.01 * len(rates) + 1
                    for rank in ranks
                )


def test_forecast_outperforms_last_value_baseline(spark, data_dir, tmp_path):
    forecasts = forecast.breach_rate_forecast(
        spark, str(data_dir / "sf0.1"), tmp_path
    ).toPandas()
    mse = {
        method: ((forecasts[f"{method}_pct"] - forecasts.actual_pct) ** 2).mean()
        for method in ("forecast", "last_known")
    }
    assert len(forecasts) >= 500 and mse["forecast"] < 0.85 * mse["last_known"]
    errors_df = TableStore(spark, tmp_path).read("rate_forecast_errors")
    assert dict(
        collect_sorted_rows(errors_df, "method", "mean_squared_error")
    ) == close(mse)


def test_forecast_covers_every_provider_with_history(spark, tables):
    forecast_df = forecast.breach_rate_forecast(spark, tables)
    assert all(
        0 <= rate <= 100 for (rate,) in collect_sorted_rows(forecast_df, "forecast_pct")
    )
    assert_matches_sql(
        forecast_df.drop("forecast_pct"),
        f"""
        SELECT provider_code, period_date, {BREACH_RATE} AS actual_pct,
               lag(actual_pct) OVER (PARTITION BY provider_code ORDER BY period_date)
                   AS last_known_pct
        FROM {WAITS} JOIN dim_providers USING (provider_code)
        GROUP BY provider_code, period_date HAVING sum(patient_count) >= 100
        QUALIFY period_date = max(period_date) OVER () AND last_known_pct IS NOT NULL""",
        tables,
    )
    counts = collect_sorted_rows(
        forecast.breach_rate_forecast_errors(spark, tables), "provider_count"
    )
    assert counts == [(forecast_df.count(),)] * 2


def test_holdout_values_do_not_leak_into_forecast(spark, sample, tmp_path):
    modified = Warehouse(spark, tmp_path, copy_of=sample)
    is_known_april_band = (col("period_date") == APR) & (col("band_id") <= 105)
    band = when(is_known_april_band, 100).otherwise(col("band_id"))
    modified.replace(fact_waits=modified.read("fact_waits").withColumn("band_id", band))
    before_df, after_df = (
        forecast.breach_rate_forecast(spark, source) for source in (sample, modified)
    )
    assert collect_sorted_rows(after_df.select("actual_pct").distinct()) == [(100.0,)]
    assert collect_sorted_rows(
        before_df, "provider_code", "forecast_pct"
    ) == collect_sorted_rows(after_df, "provider_code", "forecast_pct")


def test_forecast_as_of_prior_month_matches_holdout_forecast(spark, sample):
    march_df = forecast.next_month_rate_forecast(
        spark, Mart(Warehouse(spark, sample), as_of=MAR)
    )
    holdout_df = forecast.breach_rate_forecast(spark, sample).drop("actual_pct")
    matched_rows = collect_sorted_rows(
        march_df.join(holdout_df, "provider_code", "left_semi")
    )
    assert len(matched_rows) > 50
    assert matched_rows == collect_sorted_rows(
        holdout_df.join(march_df, "provider_code", "left_semi")
    )


@pytest.mark.parametrize("providers", [0, 1, 40])
def test_constant_rates_are_carried_forward(spark, tmp_path, providers):
    codes = [f"H{i}" for i in range(providers)]
    facts = [
        row
        for month in (JAN, FEB, MAR)
        for code in codes
        for row in make_waiting_list(month, code, 200, 50)
    ]
    folder = write_tables(
        tmp_path, fact_waits=facts, dim_providers=[(code, "Hospital") for code in codes]
    )
    for query in (forecast.breach_rate_forecast, forecast.next_month_rate_forecast):
        assert (
            collect_sorted_rows(query(spark, folder), "forecast_pct")
            == [(25.0,)] * providers
        )


@pytest.mark.parametrize(
    ("providers", "expected"), [(1, 40 - 20 / 3), (5, 40 - 100 / 11)]
)
def test_forecast_fits_small_panel(spark, tmp_path, providers, expected):
    # March reversed February's ten-point deviation. For April, both mean-reversion features
    # are ten points again.
    codes = [f"H{i}" for i in range(providers)]
    history = {JAN: 20, FEB: 40, MAR: 30}
    facts = [
        row
        for code in codes
        for m, n in history.items()
        for row in make_waiting_list(m, code, 100, n)
    ]
    facts += [
        row
        for m, n in {FEB: 20, MAR: 40, APR: 0}.items()
        for row in make_waiting_list(m, "X", 100, n)
    ]
    provider_rows = [(code, "Hospital") for code in [*codes, "X"]]
    folder = write_tables(tmp_path, fact_waits=facts, dim_providers=provider_rows)
    assert collect_sorted_rows(
        forecast.breach_rate_forecast(spark, folder), "forecast_pct"
    ) == [(close(expected),)]
