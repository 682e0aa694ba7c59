"""Breach-risk model that predicts whether a provider's breach rate exceeds the provider average.

The features are a provider's previous rate, historical mean rate, waiting list size and region.
The latest month is held out for out-of-time evaluation. Queries that depend on the model return
no rows unless the training set contains both classes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    when,
)

from waitmart.functions.literals import lookup_by_month
from waitmart.functions.periods import month_number, next_month
from waitmart.functions.rates import breach_rate
from waitmart.operators import evaluation
from waitmart.operators.classifier import (
    Classifier,
    fit_classifier,
    fit_design,
    fit_designs_before,
    fit_weights,
)
from waitmart.operators.panel import (
    HISTORY_FEATURES,
    drop_rows_without_history,
    with_history_features,
    with_risk_label,
)
from waitmart.plans.mart import WarehouseLike, open_mart
from waitmart.session import run_concurrently, create_small_df
from waitmart.sources.scratch import checkpointed
from waitmart.sources.store import open_output_store

LABEL_COLUMN = "is_high_risk"
PREDICTION_COLUMN = "predicted_high_risk"
CLASS_NAMES = ("Not high risk", "High risk")
PROVIDER_KEY = ("provider_code",)
PROVIDER_SPECIALTY_KEY = ("provider_code", "treatment_function_code")
REGION_INDICATORS = {"region_name": "region_"}


def provider_month_panel(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the waiting list size, breach rate and region for each provider and month.

    Provider-months below the minimum patient count are excluded.
    """
    mart = open_mart(spark, warehouse)
    panel = mart.with_region(mart.sizeable(mart.monthly_totals("provider_code")))
    return panel.select(
        *PROVIDER_KEY,
        "provider_name",
        "period_date",
        "region_name",
        "total_patients",
        breach_rate(),
    )


def risk_features(
    spark: SparkSession, warehouse: WarehouseLike, lagged_size: bool = False
) -> DataFrame:
    """Return the features and label for every panel row except each provider's first."""
    df = with_history_features(
        _label_panel(provider_month_panel(spark, warehouse)), PROVIDER_KEY, lagged_size
    )
    return drop_rows_without_history(df).select(
        "provider_code",
        "period_date",
        "region_name",
        "breach_rate_pct",
        *HISTORY_FEATURES,
        LABEL_COLUMN,
    )


def risk_split_summary(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the size, class balance and date range of the panel, training set and holdout set."""
    return _split_summary(
        with_history_features(
            _label_panel(provider_month_panel(spark, warehouse)), PROVIDER_KEY
        )
    )


def risk_design_matrix(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the design matrix in long format, standardised using training set statistics only."""
    df = drop_rows_without_history(
        _prepare_model_input(provider_month_panel(spark, warehouse), PROVIDER_KEY)
    )
    train_df = df.filter(~col("is_last_month"))
    features = fit_design(
        train_df, LABEL_COLUMN, HISTORY_FEATURES, REGION_INDICATORS
    ).features
    scaled_values = map_from_arrays(
        lit([feature.name for feature in features]),
        array(*(feature.scaled() for feature in features)),
    ).cast("map<string, double>")
    return (
        df.withColumn("data_set", _train_test_label())
        .select("*", explode(scaled_values).alias("feature", "scaled_value"))
        .select("provider_code", "period_date", "feature", "data_set", "scaled_value")
    )


@dataclass(frozen=True)
class Holdout:
    """Holdout evaluation of a classifier trained on all but the last month of ``rows``."""

    rows: DataFrame
    unit: Sequence[str]
    classifier: Classifier

    @classmethod
    def train(
        cls, panel: DataFrame, key_columns: Sequence[str], indicators: Mapping[str, str]
    ) -> "Holdout":
        df = _prepare_model_input(panel, key_columns)
        train_df = drop_rows_without_history(df).filter(~col("is_last_month"))
        return cls(
            df,
            key_columns,
            fit_classifier(train_df, LABEL_COLUMN, HISTORY_FEATURES, indicators),
        )

    def scores(self) -> DataFrame:
        test_df = self._if_trained(
            drop_rows_without_history(self.rows).filter("is_last_month")
        )
        return _with_predictions(test_df, self.classifier.probability()).select(
            *self.unit,
            "period_date",
            LABEL_COLUMN,
            "risk_probability",
            PREDICTION_COLUMN,
        )

    def metrics(self) -> DataFrame:
        train_rows = lit(self.classifier.design.rows).cast("bigint").alias("train_rows")
        return self._outcomes().select(train_rows, *evaluation.summary_metrics())

    def confusion_matrix(self) -> DataFrame:
        return evaluation.confusion_matrix(self._outcomes())

    def class_report(self) -> DataFrame:
        return evaluation.class_report(self._outcomes(), CLASS_NAMES)

    def coefficients(self) -> DataFrame:
        sorted_weights = sorted(
            self.classifier.weights.items(), key=lambda item: (-abs(item[1]), item[0])
        )
        return create_small_df(
            self.rows.sparkSession,
            [(*weight, rank) for rank, weight in enumerate(sorted_weights, start=1)],
            "feature string, coefficient double, importance_rank int",
        )

    def _outcomes(self) -> DataFrame:
        return self._if_trained(
            evaluation.confusion_counts(self.scores(), LABEL_COLUMN, PREDICTION_COLUMN)
        )

    def _if_trained(self, df: DataFrame) -> DataFrame:
        return df.filter(lit(self.classifier.trained))


def train_provider_model(spark: SparkSession, warehouse: WarehouseLike) -> Holdout:
    """Train the provider-level model once so that multiple reports can reuse it."""
    return Holdout.train(
        provider_month_panel(spark, warehouse), PROVIDER_KEY, REGION_INDICATORS
    )


def risk_holdout_metrics(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return accuracy, precision and recall on the holdout month."""
    return train_provider_model(spark, warehouse).metrics()


def risk_confusion_matrix(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Count the providers in the holdout month by actual and predicted risk class."""
    return train_provider_model(spark, warehouse).confusion_matrix()


def risk_class_report(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return per-class and averaged precision, recall and F1 on the holdout month."""
    return train_provider_model(spark, warehouse).class_report()


def risk_coefficients(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return the coefficients of the standardised features in descending order of magnitude."""
    return train_provider_model(spark, warehouse).coefficients()


def breach_risk_model(
    spark: SparkSession, warehouse: WarehouseLike, output: str | None = None
) -> DataFrame:
    """Train the model, write its holdout scores and all its reports, and return the scores."""
    holdout = train_provider_model(spark, warehouse)
    store = open_output_store(spark, output, "risk-model")
    store.replace(
        risk_scores=holdout.scores(),
        risk_split_summary=_split_summary(holdout.rows),
        risk_holdout_metrics=holdout.metrics(),
        risk_confusion_matrix=holdout.confusion_matrix(),
        risk_class_report=holdout.class_report(),
        risk_coefficients=holdout.coefficients(),
    )
    store.publish()
    return store.read("risk_scores")


def specialty_risk_model(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Train a model at the provider-specialty grain and return its holdout scores."""
    mart = open_mart(spark, warehouse)
    specialty_key = "treatment_function_code"
    totals = mart.sizeable(mart.monthly_totals(*PROVIDER_SPECIALTY_KEY))
    panel = mart.with_region(
        totals.join(mart.specialties, specialty_key, "left_semi")
    ).select(
        *PROVIDER_SPECIALTY_KEY,
        "period_date",
        "region_name",
        "total_patients",
        breach_rate(),
    )
    indicators = {**REGION_INDICATORS, specialty_key: "specialty_"}
    return (
        Holdout.train(panel, PROVIDER_SPECIALTY_KEY, indicators)
        .scores()
        .drop(PREDICTION_COLUMN)
    )


def risk_next_month_scores(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Predict each current provider's probability of being high risk next month.

    The model trains on all months and uses the lagged list size, since next month's is unknown.
    """
    panel = _label_panel(provider_month_panel(spark, warehouse))
    forecast_df = panel.filter("is_last_month").select(
        "provider_code", "region_name", next_month("period_date").alias("period_date")
    )
    df = panel.unionByName(forecast_df, allowMissingColumns=True)
    df = checkpointed(
        drop_rows_without_history(
            with_history_features(df, PROVIDER_KEY, lagged_size=True)
        )
    )
    has_label = col(LABEL_COLUMN).isNotNull()
    classifier = fit_classifier(
        df.filter(has_label), LABEL_COLUMN, HISTORY_FEATURES, REGION_INDICATORS
    )
    return df.filter(~has_label & lit(classifier.trained)).select(
        "provider_code",
        col("period_date").alias("forecast_month"),
        classifier.probability().alias("risk_probability"),
    )


def risk_rolling_backtest(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return walk-forward backtest metrics for each month, training on all earlier months."""
    df = drop_rows_without_history(
        _prepare_model_input(provider_month_panel(spark, warehouse), PROVIDER_KEY)
    )
    period = col("period_date")
    designs = fit_designs_before(
        df, "period_date", LABEL_COLUMN, HISTORY_FEATURES, REGION_INDICATORS
    )
    classifiers = run_concurrently(
        spark,
        (
            partial(fit_weights, df.filter(period < month), LABEL_COLUMN, design)
            for month, design in designs.items()
        ),
    )
    models = {
        month: model for month, model in zip(designs, classifiers) if model.trained
    }
    probability = lookup_by_month(
        {month: model.probability() for month, model in models.items()}
    )
    train_rows = lookup_by_month(
        {month: model.design.rows for month, model in models.items()}
    )
    scored_df = _with_predictions(df.filter(period.isin(list(models))), probability)
    return evaluation.confusion_counts(
        scored_df, LABEL_COLUMN, PREDICTION_COLUMN, "period_date"
    ).select(
        period.alias("test_month"),
        train_rows.cast("bigint").alias("train_rows"),
        *evaluation.summary_metrics(),
    )


def high_risk_streaks(spark: SparkSession, warehouse: WarehouseLike) -> DataFrame:
    """Return each streak of consecutive calendar months in which a provider was high risk."""
    panel = _label_panel(
        provider_month_panel(spark, open_mart(spark, warehouse).by_calendar_month())
    )
    row_number = F.row_number().over(
        Window.partitionBy("provider_code").orderBy("period_date")
    )
    return (
        panel.filter(col(LABEL_COLUMN) == 1)
        # Gaps and islands: month number minus row number is constant within a streak.
        .withColumn("run", month_number("period_date") - row_number)
        .groupBy("provider_code", "run")
        .agg(
            F.min("period_date").alias("first_month"),
            F.max("period_date").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            bool_or("is_last_month").alias("ongoing"),
        )
        .drop("run")
    )


def _label_panel(panel: DataFrame) -> DataFrame:
    return with_risk_label(checkpointed(panel.drop("provider_name")))


def _prepare_model_input(panel: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add features and the label, checkpointing the features for repeated reads during training."""
    return with_risk_label(
        checkpointed(with_history_features(panel.drop("provider_name"), key_columns))
    )


def _with_predictions(df: DataFrame, probability: Column) -> DataFrame:
    prediction = (col("risk_probability") > 0.5).cast("int")
    return df.withColumn("risk_probability", probability).withColumn(
        PREDICTION_COLUMN, prediction
    )


def _train_test_label() -> Column:
    return when(col("is_last_month"), "test").otherwise("train")


def _split_summary(df: DataFrame) -> DataFrame:
    has_history = col("prior_month_breach_rate_pct").isNotNull()
    splits = when(has_history, array(lit("panel"), _train_test_label())).otherwise(
        array(lit("panel"))
    )
    counts = {
        "row_count": F.count("*"),
        "provider_count": count_distinct("provider_code"),
        "high_risk_rows": F.sum(LABEL_COLUMN),
    }
    split_stats = (
        df.withColumn("data_set", explode(splits))
        .groupBy("data_set")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("period_date").alias("first_month"),
            F.max("period_date").alias("last_month"),
        )
    )
    split_names = create_small_df(
        df.sparkSession, [("panel",), ("train",), ("test",)], "data_set string"
    )
    # Safe to broadcast: at most three rows.
    return split_names.join(broadcast(split_stats), "data_set", "left").fillna(
        0, list(counts)
    )
