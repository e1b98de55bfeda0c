"""Minimizer-based suffix sampling and repeat detection within a bucket of suffixes.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the position whose
next eight bytes have the smallest hash, among the positions that leave room for a full key.
Identical windows have their anchors at the same offset, so sorting only the suffixes at anchors
misses no repeats. Consecutive windows that share an anchor form a segment.

Windows and anchors are aligned to a unit: one byte, or the eight bytes of a word hash.
"""

from dataclasses import dataclass

import numpy as np

from gapwright.llm.arrays import sliding_uint64, duplicate_masks, is_run_start, mix64

# Number of windows scanned for anchors at a time, sized to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)
_BYTE_PLACE_VALUES = np.uint64(256) ** np.arange(8, dtype=np.uint64)


@dataclass(frozen=True)
class AnchoredSegments:
    """Buffer ranges, each with the anchor shared by all of its windows."""

    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


def key_length(window: int) -> int:
    """Return the key length: the number of bytes from an anchor that all its windows cover."""
    return max(window // 32, 1) * 8


def find_anchored_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, unit: int = 1
) -> AnchoredSegments:
    """Return the segments of the texts delimited by ``bounds``, in order. None spans two texts."""
    n_windows = (len(data) - window) // unit + 1
    n_candidates = (window - key_length(window)) // unit + 1
    if n_windows < 1:
        return AnchoredSegments(*np.empty((3, 0), np.int64))
    words = sliding_uint64(data)[::unit]
    run_starts = []
    anchors = []
    for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
        hashes = mix64(
            ~words[
                offset : min(offset + _WINDOW_BATCH_SIZE, n_windows) + n_candidates - 1
            ]
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = np.flatnonzero(is_run_start(minima))
        run_starts.append(offset + changes)
        anchors.append(offset + (minima[changes] & _POSITION_MASK).astype(np.int64))
    run_starts = unit * np.concatenate(run_starts)
    anchors = unit * np.concatenate(anchors)

    splits = np.concatenate(
        [run_starts[is_run_start(anchors)], bounds, bounds - window + unit]
    )
    splits = np.unique(splits.clip(0, unit * n_windows))
    starts = splits[:-1]
    ends = splits[1:] - unit + window
    in_bounds = ends <= bounds[np.searchsorted(bounds, starts, side="right")]
    segment_anchors = anchors[np.searchsorted(run_starts, starts, side="right") - 1]
    return AnchoredSegments(
        starts[in_bounds], segment_anchors[in_bounds], ends[in_bounds]
    )


def key_hashes(data: np.ndarray, anchors: np.ndarray, window: int) -> np.ndarray:
    """Return a 64-bit hash of the key at each anchor."""
    words = sliding_uint64(data)
    hashes = np.zeros(len(anchors), np.uint64)
    for offset in range(0, key_length(window), 8):
        hashes = mix64(hashes + words[anchors + offset])
    return hashes.view(np.int64)


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``max_depth`` bytes (Bentley and Sedgewick).

    Returns the sort order and the longest common prefix (LCP) array: the number of bytes each
    suffix shares with its predecessor, or -1 for the first. Each pass applies a three-way split
    to all unsorted partitions at once, treating eight bytes as one symbol. Suffixes equal to the
    pivot then advance to the next symbol. ``data`` is zero-padded at the end.
    """
    symbols = sliding_uint64(np.append(data, np.zeros(max_depth + 1, np.uint8))).view(
        ">u8"
    )
    order = np.arange(len(starts))
    split_depths = np.full(len(starts), max_depth)
    unsorted = order.copy()
    depths = np.zeros_like(order)
    is_start = order == 0
    rng = np.random.default_rng(0)
    while len(unsorted):
        part_starts = np.flatnonzero(is_start)
        part_ids = np.cumsum(is_start) - 1
        suffixes = order[unsorted]
        symbol = symbols[starts[suffixes] + depths].astype(np.uint64)
        pivot = symbol[
            part_starts + (rng.random() * np.bincount(part_ids)).astype(np.int64)
        ][part_ids]
        subpart_ids = 3 * part_ids + (symbol >= pivot) + (symbol > pivot)
        permutation = np.argsort(subpart_ids, kind="stable")
        order[unsorted] = suffixes[permutation]
        is_new_start = is_run_start(subpart_ids[permutation]) & ~is_start
        split_depths[unsorted[is_new_start]] = depths[is_new_start]
        is_start = is_start | is_new_start
        depths = depths + 8 * (symbol == pivot)[permutation]
        is_active = ~(is_start & np.roll(is_start, -1)) & (depths < max_depth)
        unsorted = unsorted[is_active]
        depths = depths[is_active]
        is_start = is_start[is_active]

    current, previous = (
        symbols[starts[idx] + split_depths] for idx in (order, np.roll(order, 1))
    )
    lcp = (
        split_depths
        + 8
        - np.searchsorted(_BYTE_PLACE_VALUES, current ^ previous, side="right")
    )
    lcp[:1] = -1
    return order, np.minimum(lcp, max_depth)


@dataclass(frozen=True)
class BucketRepeats:
    """Repeated ranges in a bucket's buffer, and windows that need a cross-bucket comparison.

    Boundary windows are the distinct windows with the bucket's first or last key, which may also
    occur in other buckets.
    """

    starts: np.ndarray
    ends: np.ndarray
    boundary_windows: np.ndarray


def find_bucket_repeats(
    data: np.ndarray, segments: AnchoredSegments, window: int, unit: int = 1
) -> BucketRepeats:
    """Find repeated windows by sorting the suffixes and the reversed prefixes at the anchors.

    Two windows with the same anchor offset are identical if their LCP covers that offset in the
    backward order and the rest of the window in the forward order.
    """
    order, forward_lcp = multikey_quicksort(data, segments.anchors, window)
    anchors = segments.anchors[order]
    n_before = anchors - segments.starts[order]
    n_after = segments.ends[order] - anchors
    max_offset = window - key_length(window)
    backward_order, backward_lcp = multikey_quicksort(
        data[::-1], len(data) - anchors, max_offset
    )
    backward_rank = np.argsort(backward_order)
    key_ids = np.cumsum(forward_lcp < key_length(window))
    at_boundary = (key_ids == key_ids[0]) | (key_ids == key_ids[-1])

    starts = anchors.copy()
    ends = anchors.copy()
    boundary_windows = []
    for offset in range(0, max_offset + 1, unit):
        candidates = np.flatnonzero((n_before >= offset) & (n_after >= window - offset))
        suffix_groups = np.cumsum(forward_lcp < window - offset)[candidates]
        prefix_groups = np.cumsum(backward_lcp < offset)[backward_rank[candidates]]
        is_duplicate, is_representative = duplicate_masks(
            suffix_groups << 32 | prefix_groups
        )
        matches = candidates[is_duplicate]
        starts[matches] = anchors[matches] - offset
        ends[matches] = np.maximum(ends[matches], starts[matches] + window)
        boundary_windows.append(
            anchors[candidates[is_representative & at_boundary[candidates]]] - offset
        )
    has_repeat = ends > starts
    return BucketRepeats(
        starts[has_repeat], ends[has_repeat], np.concatenate(boundary_windows)
    )
