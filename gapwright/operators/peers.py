"""Exact k-nearest-neighbour search for all points in a low-dimensional space.

A k-d tree partitions the space into cells with roughly equal point counts. A point's own cell
bounds its search radius, and only cells within that radius are searched. The top levels are built
from a bounded sample; each deeper level is a table of medians computed on the executors.
The splits only affect load balancing, never the results.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.functions.splits import DEFAULT_SEED
from gapwright.operators.lookup import Lookup
from gapwright.session import register_module_by_value
from gapwright.storage.workspace import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

register_module_by_value(__name__)

_SAMPLED_LEVELS = 10
_SAMPLES_PER_CELL = 16
_MEDIAN_ACCURACY = 100
_QUERY_BATCH_SIZE = 256


def nearest_peers(
    points: DataFrame,
    key: str,
    coordinates: Sequence[str],
    k: int,
    cell_points: int = 1000,
) -> DataFrame:
    """Return peer_no, peer_key and distance for the ``k`` nearest neighbours of each point.

    Expects a unique string ``key`` and finite coordinates. At most ``k + 1`` points with identical
    coordinates are needed as neighbour candidates, so only those are searched.
    """
    axes = [f"_x{i}" for i in range(len(coordinates))]
    axes_schema = ", ".join(f"{axis} double" for axis in axes)
    positions = points.select(key, *(F.col(name) + 0.0 for name in coordinates))
    positions = materialize(positions.toDF("peer_key", *axes))
    row_number = F.row_number().over(Window.partitionBy(*axes).orderBy("peer_key"))
    candidates, metrics = materialize_with_metrics(
        positions.withColumn("no", row_number).filter(F.col("no") <= k + 1),
        n_points=F.count("*"),
    )
    depth = math.ceil(math.log2(max(metrics["n_points"] / cell_points, 1)))
    sampled_depth = min(depth, _SAMPLED_LEVELS)
    sample_size = _SAMPLES_PER_CELL * 2**sampled_depth
    fraction = sample_size / max(metrics["n_points"], sample_size)
    sample = (
        candidates.select(*axes).sample(fraction, DEFAULT_SEED).limit(2 * sample_size)
    )
    tree = _grow_tree(_to_coordinate_matrix(sample.toArrow(), axes), sampled_depth)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cell_ids = _find_cells_within_radius(
                tree, _to_coordinate_matrix(batch, axes), np.zeros(len(batch))
            )
            yield batch.take(rows).append_column("cell", pa.array(cell_ids))

    def route_queries(cell: pa.Table) -> pa.Table:
        cell_coords = _to_coordinate_matrix(cell, axes)
        query_coords = cell_coords[cell["no"].to_numpy() == 1]
        radii = _nearest(query_coords, cell_coords, k + 1)[1].max(axis=1) * (1 + 1e-12)
        radii += 0 if len(cell_coords) > k else np.inf
        rows, cell_ids = _find_cells_within_radius(tree, query_coords, radii)
        return pa.table(
            {
                **dict(zip(axes, query_coords[rows].T)),
                "reach": radii[rows],
                "cell": cell_ids,
            }
        )

    def search_cell(cell_queries: pa.Table, cell: pa.Table) -> pa.Table:
        indices, distances = _nearest(
            _to_coordinate_matrix(cell_queries, axes),
            _to_coordinate_matrix(cell, axes),
            k + 1,
        )
        pairs = cell_queries.select(axes).take(
            np.repeat(np.arange(len(indices)), indices.shape[1])
        )
        pairs = pairs.append_column("distance", pa.array(distances.ravel()))
        return pairs.append_column("peer_key", cell["peer_key"].take(indices.ravel()))

    cell_schema = f"peer_key string, {axes_schema}, no int, cell bigint"
    cells = materialize(candidates.mapInArrow(assign_cells, cell_schema))
    split_lookups: list[Lookup] = []
    for _ in range(sampled_depth, depth):
        split_lookups.append(Lookup(_median_splits(cells, axes), ["cell"]))
        parent_cells = cells
        cells = materialize(
            _assign_to_child_cells(cells, split_lookups[-1], axes, F.lit(0.0))
        )
        release_materialized(parent_cells)
    queries = cells.groupBy("cell").applyInArrow(
        route_queries, f"{axes_schema}, reach double, cell bigint"
    )
    for splits in split_lookups:
        queries = queries if splits.is_small else materialize(queries)
        queries = _assign_to_child_cells(queries, splits, axes, F.col("reach"))
    cogrouped = queries.groupBy("cell").cogroup(cells.groupBy("cell"))
    matches = cogrouped.applyInArrow(
        search_cell, f"{axes_schema}, distance double, peer_key string"
    )
    nearest = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "peer_key"))), 1, k + 1
    )
    peer_lookup = Lookup(
        matches.groupBy(*axes).agg(F.to_json(nearest).alias("_peers")), axes
    )

    parsed_peers = F.from_json(
        "_peers", "array<struct<distance: double, peer_key: string>>"
    )
    other_peers = F.slice(
        F.filter(parsed_peers, lambda peer: peer["peer_key"] != F.col("peer_key")), 1, k
    )
    peers = peer_lookup.attach(positions).select(
        F.col("peer_key").alias(key), F.posexplode(other_peers)
    )
    return peers.select(
        key, (F.col("pos") + 1).alias("peer_no"), "col.peer_key", "col.distance"
    )


def _to_coordinate_matrix(
    rows: pa.Table | pa.RecordBatch, axes: Sequence[str]
) -> np.ndarray:
    return np.stack([np.asarray(rows[axis], float) for axis in axes], axis=1)


def _grow_tree(sample: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a k-d tree as per-level axes and thresholds, using the most balanced median splits."""
    levels, nodes = [], [sample]
    for level in range(depth):
        axes, thresholds, children = [], [], []
        for points in nodes:
            medians = (
                np.sort(points, axis=0)[(len(points) - 1) // 2]
                if len(points)
                else points.sum(axis=0)
            )
            imbalance = np.abs(2 * (points <= medians).sum(axis=0) - len(points)) // (
                len(points) // 4 + 2
            )
            axis = (np.argmin(np.roll(imbalance, -level)) + level) % points.shape[1]
            axes.append(axis)
            thresholds.append(medians[axis])
            children += [
                points[points[:, axis] <= thresholds[-1]],
                points[points[:, axis] > thresholds[-1]],
            ]
        levels.append((np.array(axes), np.array(thresholds)))
        nodes = children
    return levels


def _median_splits(cells: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Choose a median split for each cell, on the axis with the largest spread above its median."""

    def build_split_candidate(axis_index: int) -> Column:
        quantiles = F.percentile_approx(
            axes[axis_index], [0.5, 0.75, 1.0], _MEDIAN_ACCURACY
        )
        median = quantiles[0]
        spreads = quantiles[1] - median, quantiles[2] - median
        return F.struct(*spreads, F.lit(axis_index).alias("axis"), median.alias("cut"))

    best_split = F.array_max(F.array(*map(build_split_candidate, range(len(axes)))))
    return (
        cells.groupBy("cell")
        .agg(best_split.alias("best"))
        .select("cell", "best.axis", "best.cut")
    )


def _assign_to_child_cells(
    df: DataFrame, splits: Lookup, axes: Sequence[str], radius: Column
) -> DataFrame:
    """Emit each row once for every child cell within its search radius."""
    offset = F.get(F.array(*axes), "axis") - F.col("cut")
    left_child = 2 * F.col("cell")
    children = F.array(
        F.when(offset <= radius, left_child), F.when(offset > -radius, left_child + 1)
    )
    return splits.attach(df).withColumn("cell", F.explode(F.array_compact(children)))[
        df.columns
    ]


def _find_cells_within_radius(
    tree: list[tuple[np.ndarray, np.ndarray]], points: np.ndarray, radii: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired row indices and cell IDs for all cells within each point's search radius."""
    rows = np.arange(len(points))
    nodes = np.zeros(len(points), np.int64)
    for axes, thresholds in tree:
        offsets = points[rows, axes[nodes]] - thresholds[nodes]
        left = offsets <= radii[rows]
        right = offsets > -radii[rows]
        rows = np.concatenate([rows[left], rows[right]])
        nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
    return rows, nodes


def _nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to ``k`` nearest points for each query point."""
    indices = np.empty((len(queries), min(k, len(points))), np.int64)
    for start in range(0, len(queries) if len(points) else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        distances = np.hypot.reduce(
            queries[batch].T[:, :, None] - points.T[:, None], initial=0
        )
        indices[batch] = np.argpartition(distances, indices.shape[1] - 1)[
            :, : indices.shape[1]
        ]
    return indices, np.hypot.reduce(
        queries[:, None] - points[indices], axis=2, initial=0
    )
