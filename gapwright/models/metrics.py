"""Aggregate expressions for regression metrics. Rows where either input is null are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(predicted: Column, actual: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(F.pow(predicted - actual, 2)))


def mae(predicted: Column, actual: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(predicted - actual))


def r_squared(predicted: Column, actual: Column) -> Column:
    """Return the coefficient of determination, or null for a constant target."""
    unexplained = F.try_divide(F.avg(F.pow(predicted - actual, 2)), F.var_pop(actual))
    return F.when(F.min(actual) < F.max(actual), 1 - unexplained)
