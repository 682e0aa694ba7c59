"""Ridge logistic regression on standardised numeric and one-hot encoded features."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, struct, var_pop

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Feature:
    """A numeric column or ``level`` indicator, with its training mean and standard deviation."""

    name: str
    column: str
    mean: float
    deviation: float
    level: str | None = None

    def scaled(self) -> Column:
        value = col(self.column)
        if self.level is not None:
            value = (value == self.level).cast("double")
        return (value - self.mean) / (self.deviation if self.varies else 1.0)

    @property
    def varies(self) -> bool:
        return self.deviation > _CONSTANT_FEATURE_TOLERANCE


@dataclass(frozen=True)
class Design:
    """The features derived from a training set, with its row count and positive label count."""

    features: list[Feature]
    rows: int
    positives: int


@dataclass(frozen=True)
class Classifier:
    """Weights of the scaled features, keyed by name. Empty unless training saw both classes."""

    design: Design
    weights: dict[str, float]
    intercept: float = 0.0

    @property
    def trained(self) -> bool:
        return bool(self.weights)

    def probability(self) -> Column:
        """Return the probability of label 1 as a column expression that needs no MLlib model."""
        terms = (
            f.scaled() * self.weights[f.name]
            for f in self.design.features
            if self.trained
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_design(
    train: DataFrame, label: str, numeric: Sequence[str], categorical: Mapping[str, str]
) -> Design:
    """Compute levels, means and population standard deviations in one pass over the training set.

    ``categorical`` maps low-cardinality columns to the name prefix of their indicators. Every level
    gets an indicator, and a level not seen in training is encoded as all zeros.
    """
    return _pool_group_stats(
        _collect_group_stats(train, label, numeric, *categorical), numeric, categorical
    )


def fit_designs_before(
    df: DataFrame,
    period_col: str,
    label: str,
    numeric: Sequence[str],
    categorical: Mapping[str, str],
) -> dict[date, Design]:
    """Compute ``fit_design`` on the rows before each period, all in a single pass."""
    groups = _collect_group_stats(df, label, numeric, period_col, *categorical)
    return {
        cutoff: _pool_group_stats(
            [group for group in groups if group[period_col] < cutoff],
            numeric,
            categorical,
        )
        for cutoff in sorted({group[period_col] for group in groups})
    }


def fit_classifier(
    train: DataFrame, label: str, numeric: Sequence[str], categorical: Mapping[str, str]
) -> Classifier:
    """Fit the feature design on the training set, then fit the weights."""
    return fit_weights(train, label, fit_design(train, label, numeric, categorical))


def fit_weights(train: DataFrame, label: str, design: Design) -> Classifier:
    """Minimise total log loss plus half the sum of squared weights, excluding the intercept."""
    if not 0 < design.positives < design.rows:
        return Classifier(design, {})
    inputs = (
        feature.scaled() if feature.varies else lit(0.0) for feature in design.features
    )
    vectors = train.select(array_to_vector(array(*inputs)).alias("features"), label)
    # Spark minimises the mean loss, so the penalty is divided by the number of rows as well.
    model = LogisticRegression(
        labelCol=label,
        regParam=1 / design.rows,
        standardization=False,
        maxIter=1000,
        tol=1e-10,
    ).fit(vectors)
    weights = zip(design.features, model.coefficients.toArray().tolist())
    return Classifier(
        design, {feature.name: weight for feature, weight in weights}, model.intercept
    )


def _collect_group_stats(
    df: DataFrame, label: str, numeric: Sequence[str], *keys: str
) -> list[Row]:
    """Collect counts, means and variances per group. The keys must have low cardinality."""
    moments = (
        struct(avg(name).alias("mean"), var_pop(name).alias("variance")).alias(name)
        for name in numeric
    )
    counts = count("*").alias("rows"), F.sum(label).alias("positives")
    return df.groupBy(*keys).agg(*counts, *moments).filter("rows > 0").collect()


def _pool_group_stats(
    groups: list[Row], numeric: Sequence[str], categorical: Mapping[str, str]
) -> Design:
    """Pool group statistics into one design, adding within-group and between-group variance."""
    total_rows = sum(group.rows for group in groups)
    if not total_rows:
        return Design([], 0, 0)
    features = []
    for name in numeric:
        moments = [(group.rows / total_rows, group[name]) for group in groups]
        mean = math.fsum(weight * stats.mean for weight, stats in moments)
        variance_terms = (
            weight * (stats.variance + (stats.mean - mean) ** 2)
            for weight, stats in moments
        )
        features.append(Feature(name, name, mean, math.sqrt(math.fsum(variance_terms))))
    for column, prefix in categorical.items():
        level_counts = Counter()
        for group in groups:
            level_counts[group[column]] += group.rows
        for level in sorted(level_counts.keys() - {None}):
            proportion = level_counts[level] / total_rows
            stddev = math.sqrt(proportion * (1 - proportion))
            features.append(Feature(prefix + level, column, proportion, stddev, level))
    return Design(features, total_rows, sum(group.positives for group in groups))
