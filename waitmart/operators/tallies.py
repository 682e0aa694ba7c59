"""Collect metrics during a write to avoid an extra pass over the data."""

from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


class ObservedMetrics:
    """Observe sums of ``measures`` for each of a few ``key_values``, plus ``overall_metrics``.

    Write ``self.rows`` before reading any metric, or the call blocks indefinitely. The rows may be
    filtered first, but not shuffled: a retried task is counted exactly once only in a job's final
    stage.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        key_values: Iterable[Hashable],
        measures: Sequence[Column],
        **overall_metrics: Column,
    ):
        self._names = {
            value: [
                f"sum_{group_index}_{measure_index}"
                for measure_index in range(len(measures))
            ]
            for group_index, value in enumerate(key_values)
        }
        sum_metrics = {
            name: F.sum(when(col(key) == value, measure.cast("bigint")))
            for value, names in self._names.items()
            for name, measure in zip(names, measures)
        }
        self._observation = Observation()
        self.rows = rows.observe(
            self._observation,
            *(
                metric.alias(name)
                for name, metric in (sum_metrics | overall_metrics).items()
            ),
        )

    def sums(self) -> dict[Hashable, list[int]]:
        """Return the sums for each key value, defaulting to 0 for values with no rows."""
        metrics = self._observation.get
        return {
            value: [metrics[name] or 0 for name in names]
            for value, names in self._names.items()
        }

    def overall(self, name: str):
        """Return the named metric, aggregated over all rows."""
        return self._observation.get[name]
