"""Ordinary least squares as aggregate expressions, so any number of groups can be fitted in a single pass."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import avg, covar_pop, try_divide, var_pop, when

from flightloom.functions.numbers import clamp, has_multiple_values

# Two features are treated as collinear if the other leaves less than this fraction of one's variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


class LinearFit(NamedTuple):
    intercept: Column
    first_slope: Column
    second_slope: Column
    r_squared: Column


def fit_linear_regression(
    target: Column, first_feature: Column, second_feature: Column
) -> LinearFit:
    """Return aggregates that fit target = intercept + first_slope * first_feature + second_slope * second_feature.

    Rows containing nulls are skipped. All four fields are null if there is no unique solution, and `r_squared` is
    also null if the target is constant. Central moments avoid the catastrophic cancellation of raw sums of squares.
    """
    is_complete = (
        target.isNotNull() & first_feature.isNotNull() & second_feature.isNotNull()
    )
    y, x1, x2 = (
        when(is_complete, value) for value in (target, first_feature, second_feature)
    )
    var_x1 = var_pop(x1)
    var_x2 = var_pop(x2)
    cov_x1_x2 = covar_pop(x1, x2)
    cov_x1_y = covar_pop(x1, y)
    cov_x2_y = covar_pop(x2, y)

    determinant = var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2
    determinant = when(
        has_multiple_values(x1)
        & has_multiple_values(x2)
        & (determinant > _COLLINEARITY_TOLERANCE * var_x1 * var_x2),
        determinant,
    )
    first_slope = (cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2) / determinant
    second_slope = (cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2) / determinant
    r_squared = try_divide(
        first_slope * cov_x1_y + second_slope * cov_x2_y,
        when(has_multiple_values(y), var_pop(y)),
    )
    intercept = avg(y) - first_slope * avg(x1) - second_slope * avg(x2)
    return LinearFit(intercept, first_slope, second_slope, clamp(r_squared, 0.0, 1.0))
