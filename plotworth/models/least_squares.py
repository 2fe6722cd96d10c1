"""Per-group linear regression from sums and cross-products aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions.batches import apply_arrow_udf

# A relative variance or correlation eigenvalue at or below this indicates constant or collinear features.
_SINGULARITY_TOLERANCE = 1e-10


def _solve_normal_equations(
    n: int, sums: list[float], products: list[float], offsets: list[float], ridge: float
) -> list[float] | None:
    means = np.divide(sums, n)
    moments = np.zeros((len(sums), len(sums)))
    moments[np.triu_indices(len(sums))] = np.divide(products, n)
    covariance = moments + np.triu(moments, 1).T - np.outer(means, means)
    cov_xx = covariance[:-1, :-1] + np.eye(len(sums) - 1) * ridge / n
    cov_xy = covariance[:-1, -1]
    if not np.isfinite(covariance).all() or not (
        ridge or _is_full_rank(cov_xx, means[:-1])
    ):
        return None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    unshifted_means = means + offsets
    return [unshifted_means[-1] - slopes @ unshifted_means[:-1], *slopes]


def _is_full_rank(covariance: np.ndarray, means: np.ndarray) -> bool:
    variance = np.diag(covariance)
    if (variance <= _SINGULARITY_TOLERANCE * means**2).any():
        return False
    return (
        np.linalg.eigvalsh(covariance / np.sqrt(np.outer(variance, variance)))[0]
        > _SINGULARITY_TOLERANCE
    )


def fit_least_squares(
    df: DataFrame,
    group_columns: Sequence[str],
    target: str,
    features: Sequence[str],
    ridge: float = 0.0,
    typical: Mapping[str, float] | None = None,
) -> DataFrame:
    """Fit a linear model per group, returning `n` and `coefficients` (the intercept, then one per feature).

    Coefficients are null if the solution is not unique; a positive `ridge` penalty on the slopes ensures uniqueness.
    Columns are centred on their `typical` value, if given, to avoid precision loss when summing values far from zero.
    """
    offsets = {
        name: float((typical or {}).get(name, 0)) for name in (*features, target)
    }

    def solve_groups(counts: pa.Array, sums: pa.Array, products: pa.Array) -> pa.Array:
        groups = zip(counts.to_pylist(), sums.to_pylist(), products.to_pylist())
        return pa.array(
            [
                _solve_normal_equations(*group, list(offsets.values()), ridge)
                for group in groups
            ],
            pa.list_(pa.float64()),
        )

    centred = df.withColumns(
        {name: F.col(name) - value for name, value in offsets.items()}
    )
    pairs = combinations_with_replacement(offsets, 2)
    moments = centred.groupBy(*group_columns).agg(
        F.count("*").alias("n"),
        F.array(*map(F.sum, offsets)).alias("sums"),
        F.array(*(F.sum(F.col(a) * F.col(b)) for a, b in pairs)).alias("products"),
    )
    coefficients = apply_arrow_udf(
        solve_groups, "array<double>", "n", "sums", "products"
    )
    return moments.select(*group_columns, "n", coefficients.alias("coefficients"))


def predict_linear(features: Sequence[str]) -> Column:
    """Compute each row's prediction from its feature columns and its group's `coefficients` column."""
    terms = (
        f"coefficients[{index}] * {name}" for index, name in enumerate(["1", *features])
    )
    return F.expr(" + ".join(terms))
