"""Labels and history features for panel data: one row per entity and month, with size and rate.

An entity is a provider or a provider-specialty pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, lag, lit, ln

from waitmart.functions.literals import lookup_by_month

HISTORY_FEATURES = (
    "prior_month_breach_rate_pct",
    "avg_breach_rate_to_date",
    "log_total_patients",
)

# Floating-point tolerance: a rate this close to the monthly mean is treated as equal to it.
_RATE_TOLERANCE = 1e-11


def with_risk_label(panel_df: DataFrame) -> DataFrame:
    """Add ``is_high_risk`` and ``is_last_month``. The input is scanned twice.

    A row is high risk if its rate exceeds the unweighted mean for its month, so that a national
    shift does not move every entity into one class.
    """
    # Inline the few monthly means as literals; a window would put a whole month in one task.
    monthly_means = dict(
        panel_df.groupBy("period_date").agg(avg("breach_rate_pct")).collect()
    )
    return panel_df.withColumns(
        {
            "is_high_risk": (
                col("breach_rate_pct") - lookup_by_month(monthly_means)
                > _RATE_TOLERANCE
            ).cast("int"),
            "is_last_month": col("period_date")
            == lit(max(monthly_means, default=None)),
        }
    )


def with_history_features(
    panel_df: DataFrame, entity_cols: Sequence[str], lagged_size: bool = False
) -> DataFrame:
    """Add the history features. Lags are null on an entity's first row and skip missing months.

    The size feature uses the current month's patient count. Set ``lagged_size`` to use the previous
    row's count instead, which is required to avoid data leakage when forecasting.
    """
    entity_window = Window.partitionBy(*entity_cols).orderBy("period_date")
    preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    size = (
        lag("total_patients").over(entity_window)
        if lagged_size
        else col("total_patients")
    )
    return panel_df.withColumns(
        {
            "prior_month_breach_rate_pct": lag("breach_rate_pct").over(entity_window),
            "avg_breach_rate_to_date": avg("breach_rate_pct").over(preceding_window),
            "log_total_patients": ln(size),
        }
    )


def drop_rows_without_history(features_df: DataFrame) -> DataFrame:
    """Drop rows with no prior breach rate to train on, such as each entity's first row."""
    return features_df.filter(col("prior_month_breach_rate_pct").isNotNull())
