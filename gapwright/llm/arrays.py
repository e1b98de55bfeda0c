"""NumPy and Arrow helpers for operators that process record batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all duplicated values, and one representative per distinct value."""
    order = np.argsort(values)
    is_start = is_run_start(values[order])
    is_duplicate, is_representative = np.empty((2, len(values)), bool)
    is_duplicate[order], is_representative[order] = (
        ~(is_start & np.roll(is_start, -1)),
        is_start,
    )
    return is_duplicate, is_representative


def bytes_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of ``texts``, which must not contain nulls."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offsets into them."""
    data, offsets = bytes_of(texts)
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    blocks = sliding_uint64(
        data | ((data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32))
    )
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_extra = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra)
        block_offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
        extra_blocks = (
            blocks[starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        block_hashes = mix64(extra_blocks ^ mix64(block_offsets.view(np.uint64)))
        hashes[long_idx] += np.add.reduceat(
            block_hashes, lengths_to_offsets(n_extra)[:-1]
        )
    return mix64(hashes + lengths.view(np.uint64)), np.searchsorted(starts, offsets)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each weighing at most ``limit`` plus its last item."""
    is_start = is_run_start(lengths_to_offsets(weights)[:-1] // limit)
    return pairwise([*np.flatnonzero(is_start).tolist(), len(weights)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``n_bytes`` of ``text`` each, to bound memory usage."""
    for batch in batches:
        for start, stop in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), n_bytes
        ):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, so a reused Python worker does not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's allocator, which NumPy and the tokenizer also use.
    pa.system_memory_pool().release_unused()


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of arrays per ``bucket`` to avoid shuffling a row per record."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(buckets[order]))
    offsets = np.append(starts, len(order)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, col[order])
        for name, col in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **arrays}
    )


def packed_schema(**element_types: str) -> str:
    """Return the Spark schema of ``pack_by_bucket`` output for the given element types."""
    return ", ".join(
        ["bucket bigint", *(f"{n} array<{t}>" for n, t in element_types.items())]
    )


def unpack_records(packed: pa.Table, *columns: str) -> list[np.ndarray]:
    """Flatten ``pack_by_bucket`` output into one array per requested column."""
    return [pc.list_flatten(packed[column]).to_numpy() for column in columns]


def assign_buckets(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash-partition 64-bit ids evenly into ``n_buckets``."""
    return (mix64(ids.view(np.uint64)) % np.uint64(n_buckets)).astype(np.int64)
