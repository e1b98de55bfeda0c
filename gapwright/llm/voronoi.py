"""Metric-space similarity join: one step and its in-task recursion (Jacox and Samet, 2008).

A region is a set of texts with pairs left to compare: either all pairs (a self-join) or those
between its left and right sides. Two texts are linked if they meet the similarity threshold. A step
compares a few pivots with every text, which resolves all pairs involving a pivot, and assigns each
remaining pair to at most one subregion.

Linked pivots form a site, and each text belongs to the Voronoi cell of its nearest site: to the
cell's core if it links to one of those pivots, otherwise to its rim. By the triangle inequality, a
text can link into another cell only if that site is at most two radii further away than its own,
and into a core only if it is within two radii of that site. It is replicated only to those windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gapwright.llm.arrays import mix64
from gapwright.llm.shingles import ShingleSets, SimilarityConfig

N_PIVOTS = 32
# Only the largest sites get a cell, which bounds the replication factor of each step.
N_SITES = 4

# Join sides: WHOLE pairs with every other text in the region; LEFT and RIGHT only with each other.
WHOLE, LEFT, RIGHT = 0, 1, 2

# Tolerance that widens the windows to cover rounding error and the tie-breaking noise for sites.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Replicas:
    """The row index, subregion and join side of each text replica produced by a step."""

    rows: np.ndarray
    regions: np.ndarray
    sides: np.ndarray


class RegionJoin:
    """Accumulates similarity links among rows of doc_id, text and copies.

    Unless ``count_links`` is set, pairs within a core are skipped because the pivots already
    connect them. This keeps the cost linear for large clusters of near-duplicates.
    """

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig, count_links: bool):
        self._sets = ShingleSets.of(rows["text"], similarity.width)
        self._ids = rows["doc_id"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._similarity = similarity
        self._count_links = count_links
        self._n_links = np.zeros(len(rows), np.int64)
        self._edges = [np.empty((2, 0), np.int64)]

    def links(self) -> pa.Table:
        """Return each row's doc_id, connected component ``root`` and n_links, counting copies."""
        roots = _connected_components(
            len(self._ids), np.concatenate(self._edges, axis=1)
        )
        return pa.table(
            {"doc_id": self._ids, "root": self._ids[roots], "n_links": self._n_links}
        )

    def join(self, members: np.ndarray, sides: np.ndarray) -> None:
        """Run the similarity join over all pairs in the region formed by ``members``."""
        permutation = np.argsort(mix64(self._ids[members].view(np.uint64)))
        regions = [(members[permutation], sides[permutation])]
        while regions:
            members, sides = regions.pop()
            if not _count_pairs(sides):
                continue
            on_smaller_side = sides == min(
                set(sides), key=lambda side: np.sum(sides == side)
            )
            pivots = np.flatnonzero(on_smaller_side)[:N_PIVOTS]
            replicas = self.step(members, sides, members[pivots], sides[pivots])
            region_masks = [
                replicas.regions == region for region in set(replicas.regions)
            ]
            subregions = [
                (replicas.rows[mask], replicas.sides[mask]) for mask in region_masks
            ]
            remaining = np.delete(members, pivots), np.delete(sides, pivots)
            # If partitioning prunes few pairs, it is cheaper to continue unsplit with new pivots.
            should_split = 2 * sum(
                _count_pairs(sides) for _, sides in subregions
            ) <= _count_pairs(remaining[1])
            regions += subregions if should_split else [remaining]

    def step(
        self,
        members: np.ndarray,
        sides: np.ndarray,
        pivots: np.ndarray,
        pivot_sides: np.ndarray,
    ) -> Replicas:
        """Record links between ``members`` and ``pivots``, and assign non-pivots to subregions.

        ``members`` may be a whole region or a subset of it.
        """
        sets = self._sets.take(members)
        pivot_sets = self._sets.take(pivots)
        distances, is_linked = self._compare(sets, pivot_sets)
        ids = self._ids[members, None]
        pivot_ids = self._ids[pivots]
        non_pivot = (ids != pivot_ids).all(axis=1)
        is_pair = (sides[:, None] != pivot_sides) | (pivot_sides == WHOLE)
        should_count = is_linked & is_pair & (non_pivot[:, None] | (ids < pivot_ids))
        self._n_links[members] += should_count @ self._copies[pivots]
        self._n_links[pivots] += self._copies[members] @ should_count
        if not non_pivot.any():
            self._connect(members, pivots, is_linked)
            return Replicas(members[non_pivot], members[non_pivot], sides[non_pivot])

        pivot_sites = _connected_components(
            len(pivots), np.argwhere(self._compare(pivot_sets, pivot_sets)[1]).T
        )
        sites, sizes = np.unique(pivot_sites, return_counts=True)
        sites = sites[np.argsort(-sizes, kind="stable")]
        in_core = np.stack(
            [is_linked[:, pivot_sites == site].any(axis=1) for site in sites], axis=1
        )
        self._connect(members, pivots[sites], in_core)
        site_dists = [
            distances[non_pivot][:, pivot_sites == site].min(axis=1)
            for site in sites[:N_SITES]
        ]
        noise = (
            mix64(mix64(ids[non_pivot].view(np.uint64)) + pivot_ids.view(np.uint64))
            / 2.0**64
        )
        site_dists = (
            np.stack(site_dists, axis=1) + noise[:, : len(site_dists)] * _EPSILON / 10
        )
        return self._replicate(
            members[non_pivot], sides[non_pivot], site_dists, in_core[non_pivot]
        )

    def _replicate(
        self,
        members: np.ndarray,
        sides: np.ndarray,
        site_dists: np.ndarray,
        in_core: np.ndarray,
    ) -> Replicas:
        """Replicate each member to the subregions where it may have links.

        A cell's rim is partition 2 * site and its core is partition 2 * site + 1. A subregion is a
        pair of partitions.
        """
        rows = np.arange(len(members))
        nearest_site = site_dists.argmin(axis=1)
        max_dist = 2 * self._similarity.radius + _EPSILON
        near_rim = site_dists - site_dists[rows, nearest_site, None] <= max_dist
        windows = np.stack(
            [near_rim, near_rim & (site_dists <= max_dist)], axis=2
        ).reshape(len(rows), -1)
        partitions = 2 * nearest_site + in_core[rows, nearest_site]
        if not self._count_links:
            windows[rows, partitions] &= ~in_core[rows, nearest_site]

        rows, target = np.nonzero(windows)
        source, sides = partitions[rows], sides[rows]
        sides = np.select(
            [sides != WHOLE, source < target, source > target],
            [sides, LEFT, RIGHT],
            WHOLE,
        )
        left, right = np.where(sides == RIGHT, [target, source], [source, target])
        return Replicas(members[rows], 2 * N_SITES * left + right, sides)

    def _compare(
        self, sets: ShingleSets, pivots: ShingleSets
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Jaccard distances and a link mask, thresholded using integer arithmetic."""
        intersection = sets.overlaps(pivots)
        union = sets.sizes[:, None] + pivots.sizes - intersection
        return (
            1 - intersection / union,
            100 * intersection >= self._similarity.percent * union,
        )

    def _connect(
        self, members: np.ndarray, targets: np.ndarray, is_linked: np.ndarray
    ) -> None:
        member_idx, target_idx = np.nonzero(is_linked)
        self._edges.append(np.stack([members[member_idx], targets[target_idx]]))


def _count_pairs(sides: np.ndarray) -> int:
    n_whole, n_left, n_right = np.bincount(sides, minlength=3).tolist()
    return n_whole * (n_whole - 1) // 2 + n_left * n_right


def _connected_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component. ``edges`` has shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
