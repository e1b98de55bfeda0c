"""Range-partition a table's distinct values into slices that each fit in one task.

Slice boundaries are sample quantiles. They only affect load balancing, never the results.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwright.functions.splits import DEFAULT_SEED
from gapwright.functions.sql import constant_array
from gapwright.settings import ROWS_PER_TASK

_SAMPLES_PER_SLICE = 100


def with_range_slices(df: DataFrame, n_values: int) -> DataFrame:
    """Assign each of ``n_values`` rows a ``_slice`` ID, non-decreasing in its finite ``value``."""
    n_slices = math.ceil(2 * n_values / ROWS_PER_TASK.of(df.sparkSession))
    # Bucketizer requires at least one interior boundary. For small inputs, any value works.
    boundaries = (
        _estimate_slice_boundaries(df, n_values, n_slices) if n_slices > 1 else [0.0]
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="value", outputCol="_slice"
    )
    return bucketizer.transform(df)


def _estimate_slice_boundaries(
    df: DataFrame, n_values: int, n_slices: int
) -> list[float]:
    fraction = min(_SAMPLES_PER_SLICE * n_slices / n_values, 1.0)
    probabilities = constant_array((i / n_slices for i in range(1, n_slices)), "double")
    quantiles = F.percentile_approx(
        F.col("value").cast("double"), probabilities, 10 * n_slices
    )
    return sorted(set(df.sample(fraction, DEFAULT_SEED).agg(quantiles).first()[0]))
