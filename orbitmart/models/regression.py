"""Ordinary least squares from one aggregation over all rows."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


def fit_linear(
    df: DataFrame, features: Sequence[str], target: str
) -> dict[str, float | None]:
    """Return the intercept and feature coefficients, all None if there is no unique solution.

    Rows with a null target are ignored. Only the means and covariances are collected. MLlib would
    fall back to an iterative solver on collinear features and return one of the many solutions.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, means, moments = (
        df.where(F.col(target).isNotNull())
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({column})' for column in columns)})",
            f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in index_pairs)})",
        )
        .first()
    )
    null_coefficients = dict.fromkeys([INTERCEPT, *features])
    if row_count <= len(features):
        return null_coefficients

    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(index_pairs, moments):
        covariance[i, j] = covariance[j, i] = moment
    feature_cov = covariance[:-1, :-1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if not stddevs.all():
        return null_coefficients
    if (
        np.linalg.eigvalsh(feature_cov / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_TOLERANCE
    ):
        return null_coefficients
    slopes = np.linalg.solve(feature_cov, covariance[:-1, -1])
    return dict(
        zip(
            null_coefficients,
            [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()],
        )
    )


def linear_prediction(coefficients: dict[str, float | None]) -> Column:
    """Return the fitted value for each row, or null if the fit had no unique solution."""
    prediction = F.lit(coefficients[INTERCEPT]).cast("double")
    for feature, slope in coefficients.items():
        if feature != INTERCEPT:
            prediction += F.col(feature) * F.lit(slope)
    return prediction
