"""Binary classification metrics, computed from the four confusion matrix counts.

A metric is 0 when its denominator is zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

_LABELS = (0, 1)


def confusion_counts(
    predictions: DataFrame, actual_col: str, predicted_col: str, *keys: str
) -> DataFrame:
    """Count each (actual, predicted) label pair, in one row per key or one row if there are none."""
    return predictions.groupBy(*keys).agg(
        *(
            count_if((col(actual_col) == a) & (col(predicted_col) == p)).alias(
                _confusion_column_name(a, p)
            )
            for a in _LABELS
            for p in _LABELS
        )
    )


def summary_metrics() -> list[Column]:
    """Return the row count, accuracy, and label 1 precision and recall from confusion counts."""
    total_rows = _support(0) + _support(1)
    metrics = _class_metrics(1)
    return [
        total_rows.alias("test_rows"),
        _divide_or_zero(_count(0, 0) + _count(1, 1), total_rows).alias("accuracy"),
        metrics["precision"].alias("precision"),
        metrics["recall"].alias("recall"),
    ]


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Return one row per actual label, with a count column per predicted label."""
    rows = (
        struct(
            lit(actual).alias("actual"),
            _support(actual).alias("actual_rows"),
            *(
                _count(actual, predicted).alias(f"predicted_{predicted}")
                for predicted in _LABELS
            ),
        )
        for actual in _LABELS
    )
    return counts.select(inline(array(*rows)))


def class_report(counts: DataFrame, class_names: tuple[str, str]) -> DataFrame:
    """Return precision, recall and F1 per class, plus macro and support-weighted averages."""
    negative, positive = map(_class_metrics, _LABELS)
    total_rows = _support(0) + _support(1)
    macro_avg = {
        metric: (negative[metric] + positive[metric]) / 2 for metric in positive
    }
    weighted_avg = {
        metric: _divide_or_zero(
            negative[metric] * _support(0) + positive[metric] * _support(1), total_rows
        )
        for metric in positive
    }
    report_entries = [
        (class_names[0], negative, _support(0)),
        (class_names[1], positive, _support(1)),
        ("macro avg", macro_avg, total_rows),
        ("weighted avg", weighted_avg, total_rows),
    ]
    rows = (
        struct(
            lit(name).alias("class_name"),
            *(value.alias(metric) for metric, value in metrics.items()),
            support.alias("support"),
        )
        for name, metrics, support in report_entries
    )
    return counts.select(inline(array(*rows)))


def _class_metrics(label: int) -> dict[str, Column]:
    true_positives = _count(label, label)
    predicted_positives = _count(0, label) + _count(1, label)
    return {
        "precision": _divide_or_zero(true_positives, predicted_positives),
        "recall": _divide_or_zero(true_positives, _support(label)),
        "f1": _divide_or_zero(
            2 * true_positives, predicted_positives + _support(label)
        ),
    }


def _confusion_column_name(actual: int, predicted: int) -> str:
    return f"actual_{actual}_predicted_{predicted}"


def _count(actual: int, predicted: int) -> Column:
    return col(_confusion_column_name(actual, predicted))


def _support(actual: int) -> Column:
    return _count(actual, 0) + _count(actual, 1)


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))
