"""Pack examples into training sequences subject to multiple capacity limits.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011).
A piece's demand is its token count, one segment and its loss token count. Each sequence is filled
greedily with the piece that fits and maximizes the weighted dot product of its demand and the
remaining capacity.

Examples are distributed evenly across tasks, which tokenize and pack them one pool at a time. Token
IDs are never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapwright.llm.arrays import (
    lengths_to_offsets,
    split_by_weight,
    is_run_start,
    release_memory,
)
from gapwright.llm.corpus import get_shuffle_partitions
from gapwright.llm.expressions import text_or_empty
from gapwright.llm.tokenizing import Encoder, distribute_encoder

# Pools are sized to fit in memory while wasting under 0.1% of capacity in their final sequences.
# A fixed per-example byte overhead bounds the number of pieces the heuristic has to search.
_POOL_BYTES = 2**25
_EXAMPLE_BYTES = 2**11
_MIN_TASK_BYTES = 2**21
_ENCODE_BATCH_BYTES = 2**22
_SEQUENCES_PER_BATCH = 128

_PIECE_FIELDS = (
    "doc_id",
    "example_id",
    "start",
    "length",
    "offset",
    "n_loss",
    "doc_tokens",
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


class _Example(NamedTuple):
    doc_id: int | None
    ids: np.ndarray
    n_prompt: int


@dataclass(frozen=True)
class PackingLimits:
    """Per-sequence capacity limits, plus the end-of-example and padding token IDs."""

    max_tokens: int = 4096
    max_segments: int = 256
    max_loss_tokens: int = 4096
    end_id: int = 2
    padding_id: int = 0

    def __post_init__(self):
        if min(self.max_tokens, self.max_segments, self.max_loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str | Path,
    limits: PackingLimits = PackingLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Pack rows of doc_id and text into rows of sequence_id, n_tokens, input_ids and pieces.

    An example consists of the tokens of the optional ``prompt`` column, which are excluded from the
    loss, followed by the text tokens and the end token. It is split only if it exceeds a limit on
    its own. ``input_ids`` holds little-endian uint32 values, padded to ``max_tokens`` unless the
    token count is a power of two. Each piece covers ``length`` of an example's ``doc_tokens``
    tokens, beginning at ``start``, and is placed at ``offset`` in the sequence. Its last ``n_loss``
    tokens contribute to the loss.

    Every row is an example, even if its doc_id is null. Duplicate rows are packed separately and
    distinguished by ``example_id``. Null texts are treated as empty. Other columns are ignored.
    """
    examples = docs.select(
        F.col("doc_id").cast("bigint"),
        (text_or_empty(prompt) if prompt else F.lit("")).alias("prompt"),
        text_or_empty().alias("text"),
    )
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        example_ids = count(first_id)
        sequence_ids = count(first_id)
        for pool in _iter_pools(batches):
            encoded = _tokenize_examples(pool, get_encoder(), limits.end_id)
            yield from _build_sequence_batches(
                list(_split_examples(encoded, limits, example_ids)),
                limits,
                sequence_ids,
            )
        release_memory()

    # Sort by hash so each pool gets a mix of piece sizes and the order is deterministic on retry.
    repartitioned = examples.repartition(_estimate_task_count(examples))
    ordered = repartitioned.sortWithinPartitions(
        F.xxhash64(*examples.columns), *examples.columns
    )
    return ordered.mapInArrow(pack_pools, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token IDs and their CRC-32."""
    token_ids = F.expr("substring(input_ids, int(4 * offset + 1), int(4 * length))")
    return sequences.select("sequence_id", "input_ids", F.inline("pieces")).select(
        *("doc_id", "start", "length"),
        F.crc32(token_ids).alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "example_id"),
        token_ids.alias("input_ids"),
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Pack the rows of ``demands`` into bins of ``capacity``. Each row must fit in an empty bin.

    Dimensions are weighted by total demand relative to capacity, so the most constrained dominates.
    """
    weights = demands.sum(axis=0) / capacity.astype(float) ** 3
    demands_by_dim = demands.T.astype(float, order="C")
    is_unassigned = np.ones(len(demands), bool)
    # Empty bins all have the same capacity, so the order in which items open bins is precomputed.
    for first in np.argsort(
        -(weights * capacity) @ demands_by_dim, kind="stable"
    ).tolist():
        if not is_unassigned[first]:
            continue
        bin_items, remaining, is_unassigned[first] = (
            [first],
            capacity - demands_by_dim[:, first],
            False,
        )
        candidates = np.flatnonzero(
            is_unassigned & (demands_by_dim <= remaining[:, None]).all(axis=0)
        )
        while len(candidates):
            candidate_demands = demands_by_dim.take(candidates, axis=1)
            best = int(candidates[np.argmax((weights * remaining) @ candidate_demands)])
            bin_items.append(best)
            remaining, is_unassigned[best] = remaining - demands_by_dim[:, best], False
            candidates = candidates[
                (candidate_demands <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        yield bin_items


def _estimate_task_count(examples: DataFrame) -> int:
    size = F.octet_length("prompt").cast("bigint") + F.octet_length("text")
    (n_bytes,) = examples.agg(F.zeroifnull(F.sum(size))).first()
    return max(
        1,
        min(get_shuffle_partitions(examples.sparkSession), n_bytes // _MIN_TASK_BYTES),
    )


def _sizes(examples: pa.Table | pa.RecordBatch) -> np.ndarray:
    return sum(
        pc.binary_length(examples[column]).to_numpy() for column in ("prompt", "text")
    )


def _iter_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows into pools of about ``_POOL_BYTES``, independent of input batch boundaries."""

    def iter_pool_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            *offsets, total_bytes = total_bytes + lengths_to_offsets(
                _sizes(batch) + _EXAMPLE_BYTES
            )
            pool_ids = np.array(offsets) // _POOL_BYTES
            for start, stop in pairwise(
                [*np.flatnonzero(is_run_start(pool_ids)), len(batch)]
            ):
                yield pool_ids[start], batch.slice(start, stop - start)

    for _, slices in groupby(iter_pool_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch for _, batch in slices])


def _tokenize_examples(
    pool: pa.Table, encoder: Encoder, end_id: int
) -> Iterator[_Example]:
    end_token = np.array([end_id], np.uint32)
    for start, stop in split_by_weight(_sizes(pool), _ENCODE_BATCH_BYTES):
        batch = pool.slice(start, stop - start)
        token_ids, offsets = encoder.encode(
            pa.concat_arrays(batch["prompt"].chunks + batch["text"].chunks)
        )
        release_memory()
        encoded = np.split(token_ids, offsets[1:-1])
        for doc_id, prompt_ids, text_ids in zip(
            batch["doc_id"].to_pylist(), encoded, encoded[len(batch) :]
        ):
            yield _Example(
                doc_id,
                np.concatenate([prompt_ids, text_ids, end_token]),
                len(prompt_ids),
            )


def _split_examples(
    examples: Iterable[_Example], limits: PackingLimits, example_ids: Iterator[int]
) -> Iterator[dict]:
    """Split examples to fit the limits, yielding each piece's metadata and token ``ids``."""
    for (doc_id, token_ids, n_prompt), example_id in zip(examples, example_ids):
        start = 0
        while start < len(token_ids):
            loss_start = max(start, n_prompt)
            end = min(
                len(token_ids),
                start + limits.max_tokens,
                loss_start + limits.max_loss_tokens,
            )
            yield {
                "doc_id": doc_id,
                "example_id": example_id,
                "start": start,
                "length": end - start,
                "n_loss": max(end - loss_start, 0),
                "doc_tokens": len(token_ids),
                "ids": token_ids[start:end],
            }
            start = end


def _build_sequence_batches(
    pieces: list[dict], limits: PackingLimits, sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    def build_sequence(piece_indices: list[int], sequence_id: int) -> dict:
        bin_pieces = [pieces[i] for i in piece_indices]
        *offsets, n_tokens = lengths_to_offsets(
            [piece["length"] for piece in bin_pieces]
        ).tolist()
        n_padding = 0 if n_tokens.bit_count() == 1 else limits.max_tokens - n_tokens
        parts = [
            *(piece["ids"] for piece in bin_pieces),
            np.full(n_padding, limits.padding_id, "<u4"),
        ]
        return {
            "sequence_id": sequence_id,
            "n_tokens": n_tokens,
            "input_ids": np.concatenate(parts, dtype="<u4").tobytes(),
            "pieces": [
                piece | {"offset": offset} for piece, offset in zip(bin_pieces, offsets)
            ],
        }

    demands = np.array([(piece["length"], 1, piece["n_loss"]) for piece in pieces])
    capacity = np.array(
        [limits.max_tokens, limits.max_segments, limits.max_loss_tokens]
    )
    sequences = map(build_sequence, pack_bins(demands, capacity), sequence_ids)
    while rows := list(islice(sequences, _SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
