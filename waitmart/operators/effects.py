"""Decompose breach rates into a provider effect and a specialty effect.

The model is ``rate = mean + provider effect + specialty effect``, fitted by least squares with
each cell weighted by its patient count and a ridge penalty on all effects.

Given the specialty effects, each provider effect is a weighted average shrunk towards zero.
Substituting it into the normal equations leaves one linear equation per specialty, regardless of
the number of providers. These are solved by matrix-free conjugate gradient: each iteration is one
pass over the observed cells and shuffles only the per-specialty sums.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, explode, lit, struct

from waitmart.functions.literals import double_array
from waitmart.functions.rates import pct
from waitmart.operators.joins import left_join_lookups
from waitmart.operators.totals import sum_columns
from waitmart.session import create_small_df
from waitmart.sources.scratch import checkpointed

# Convergence tolerance: the maximum distance of any effect from the optimum, in percentage points.
TOLERANCE = 1e-9
MAX_STEPS = 500


def compute_adjusted_rates(totals: DataFrame, penalty: float) -> DataFrame:
    """Compute the adjusted rate (mean rate plus effect) for every provider and specialty.

    ``totals`` holds positive patient totals per provider and specialty, and is read several times.
    Raises ``ArithmeticError`` if the effects do not converge.
    """
    if penalty <= 0:
        raise ValueError("the effects are only determined under a positive penalty")
    mean_rate = totals.agg(
        pct(F.sum("breaching_patients"), F.sum("total_patients"))
    ).first()[0]
    # A cell's excess is patients * (cell rate - mean rate).
    excess = col("breaching_patients") * 100.0 - col("total_patients") * mean_rate
    cells = totals.select(
        "provider_code", "treatment_function_code", "total_patients", excess
    ).toDF("provider", "specialty", "patients", "excess")

    specialty_totals = sorted(
        cells.groupBy("specialty").agg(*sum_columns("patients")).collect()
    )
    specialties = create_small_df(
        totals.sparkSession,
        [(index, *row) for index, row in enumerate(specialty_totals)],
        "place int, specialty string, patients bigint",
    )
    case_mix = collect_list(struct("place", "patients", "excess")).alias("mix")
    indexed_cells = left_join_lookups(
        cells, "provider", (specialties.drop("patients"), ["specialty"])
    )
    providers = checkpointed(
        indexed_cells.groupBy("provider").agg(*sum_columns("patients"), case_mix)
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        effects_array = double_array(effects)
        product = _compute_specialty_residuals(
            providers, lambda cell: cell.patients * effects_array[cell.place], penalty
        )
        return product + penalty * effects

    rhs = _compute_specialty_residuals(providers, lambda cell: cell.excess, penalty)
    preconditioner = np.array([row.patients + penalty for row in specialty_totals])
    specialty_effects = double_array(
        _solve_conjugate_gradient(matvec, rhs, preconditioner, TOLERANCE * penalty)
    )
    provider_effect = _provider_effect(
        lambda cell: cell.excess - cell.patients * specialty_effects[cell.place],
        penalty,
    )
    return (
        providers.select(
            lit("provider"), "provider", "patients", provider_effect + mean_rate
        )
        .union(
            specialties.select(
                lit("specialty"),
                "specialty",
                "patients",
                specialty_effects[col("place")] + mean_rate,
            )
        )
        .toDF("factor", "code", "total_patients", "adjusted_rate_pct")
    )


def _provider_effect(cell_value: Callable[[Column], Column], penalty: float) -> Column:
    total = aggregate("mix", lit(0.0), lambda acc, cell: acc + cell_value(cell))
    return total / (col("patients") + penalty)


def _compute_specialty_residuals(
    providers: DataFrame, cell_value: Callable[[Column], Column], penalty: float
) -> np.ndarray:
    """Sum cell values per specialty after subtracting the patient-weighted provider effects."""
    cell = col("cell")
    sums = (
        providers.withColumn("effect", _provider_effect(cell_value, penalty))
        .select("effect", explode("mix").alias("cell"))
        .groupBy(cell.place)
        .agg(F.sum(cell_value(cell) - cell.patients * col("effect")))
    )
    return np.array([residual for _, residual in sorted(sums.collect())])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradient with a diagonal preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / preconditioner
    for _ in range(MAX_STEPS):
        if np.all(np.abs(residual) <= tolerance):
            return solution
        rho = residual @ (residual / preconditioner)
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual / preconditioner + direction * (
            residual @ (residual / preconditioner) / rho
        )
    raise ArithmeticError(f"the effects have not converged after {MAX_STEPS} steps")
