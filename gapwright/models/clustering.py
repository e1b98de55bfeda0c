"""K-means clustering that verifies convergence and guarantees non-empty clusters."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwright.functions.splits import DEFAULT_SEED
from gapwright.session import cached

Point = Sequence[float]

# Relative distance below which two points are considered equal up to rounding error.
_DISTANCE_EPSILON = 1e-9


def cluster_points(
    df: DataFrame, column: str, k: int, tolerance: float = 1e-3
) -> DataFrame:
    """Cluster on ``column``, an array of finite doubles, and add cluster_no, centre and distance.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer. Each row is
    assigned to its nearest centre, and each centre is within ``tolerance`` of its cluster's mean.
    """
    with cached(df.select(column)) as points:
        if points.isEmpty():
            return _assign_clusters(df, column, [[0.0]])
        estimator = KMeans(k=k, tol=tolerance, maxIter=100, seed=DEFAULT_SEED)
        model = estimator.fit(
            points.select(array_to_vector(F.col(column)).alias("features"))
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]
        return _assign_clusters(
            df, column, _refine_centres(points, column, centres, k, tolerance)
        )


def _refine_centres(
    points: DataFrame, column: str, centres: list[Point], k: int, tolerance: float
) -> list[Point]:
    """Continue Lloyd's algorithm if MLlib stopped early or populated fewer than ``k`` clusters.

    A missing cluster is reseeded at the point farthest from its assigned centre. A single check is
    usually enough.
    """
    mean = F.array(*(F.avg(F.col(column)[axis]) for axis in range(len(centres[0]))))
    while True:
        clusters = (
            _assign_clusters(points, column, centres)
            .groupBy("cluster_no")
            .agg(mean.alias("mean"), F.max("distance").alias("radius"))
            .orderBy("cluster_no")
            .take(k)
        )
        can_split = (
            row.radius > _DISTANCE_EPSILON * math.hypot(*row.mean) for row in clusters
        )
        can_add_cluster = len(clusters) < k and any(can_split)
        max_shift = max(
            math.dist(row.mean, centres[row.cluster_no]) for row in clusters
        )
        if (
            len(clusters) == len(centres)
            and max_shift <= tolerance
            and not can_add_cluster
        ):
            return centres
        centres = [row.mean for row in clusters]
        if can_add_cluster:
            farthest = (
                _assign_clusters(points, column, centres)
                .orderBy(F.desc("distance"), column)
                .first()
            )
            centres.append(farthest[column])


def _assign_clusters(df: DataFrame, column: str, centres: Sequence[Point]) -> DataFrame:
    coordinates = [F.col(column)[axis] for axis in range(len(centres[0]))]
    distances = (
        F.sqrt(sum(F.pow(x - centre_x, 2) for x, centre_x in zip(coordinates, centre)))
        for centre in centres
    )
    nearest = (F.array_position("_distances", F.array_min("_distances")) - 1).cast(
        "int"
    )
    return df.withColumn("_distances", F.array(*distances)).select(
        *df.columns,
        nearest.alias("cluster_no"),
        F.get(F.lit([list(centre) for centre in centres]), nearest).alias("centre"),
        F.array_min("_distances").alias("distance"),
    )
