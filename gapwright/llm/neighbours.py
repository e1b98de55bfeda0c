"""Nearest neighbour search with randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is centred, rotated and quantized to sign bits plus two scalars: its norm and its cosine
with the sign vector. These give a query distance estimate with an error bound. Exact distances are
computed only for vectors that the bound cannot prune.

The index is partitioned into shards and the queries into blocks. Each task joins a shard and a block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwright.functions.splits import DEFAULT_SEED
from gapwright.llm.corpus import bounded_sample
from gapwright.storage.workspace import materialize_with_metrics

# Bits per component when quantizing a rotated query. Each bit position forms one bit plane.
_QUERY_BITS = 5
# Margin added to every cosine error bound to cover query quantization and scalar rounding.
_ROUNDING = 0.01


@dataclass(frozen=True)
class Quantizer:
    """A binary quantizer defined by a centre and a rotation with one output dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, min_bits: int, seed: int) -> "Quantizer":
        """Fit a quantizer centred on the sample median. More bits than dimensions tighten bounds."""
        dimension = sample.shape[1]
        n_bits = 64 * math.ceil(max(dimension, min_bits) / 64)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, dimension))
        )
        return cls(
            np.median(sample, axis=0) if len(sample) else np.zeros(dimension), basis.T
        )

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centre and rotate vectors, returning unit directions and distances from the centre."""
        rotated = (vectors - self.centre) @ self.rotation
        norms = np.linalg.norm(rotated, axis=1)
        return rotated / np.where(norms > 0, norms, 1)[:, None], norms

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed sign bits, norms, and each direction's cosine with its sign vector."""
        directions, norms = self.rotate(vectors)
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        return _pack_bits(directions > 0), norms, np.where(norms > 0, alignments, 1)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of vec_id, embedding, code, length and alignment, with its quantizer."""

    table: DataFrame
    n_vectors: int
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        min_bits: int = 256,
        max_sample: int = 2048,
        seed: int = DEFAULT_SEED,
    ) -> "VectorIndex":
        """Index valid vec_id and embedding rows, fitting the centre on up to ``max_sample`` rows.

        Rows with a null ID are skipped, as are vectors that are null, zero, not of the most common
        dimension, or contain a null or non-finite component. Other columns are ignored.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        size_counts = valid_vectors.groupBy(F.size("embedding").alias("size")).count()
        most_common = size_counts.orderBy(F.desc("count"), "size").first()
        dimension = most_common["size"] if most_common else 1
        valid_vectors = valid_vectors.filter(F.size("embedding") == dimension)
        sample = bounded_sample(valid_vectors, "vec_id", max_sample).toArrow()
        quantizer = Quantizer.fit(
            _to_matrix(sample["embedding"], dimension), min_bits, seed
        )
        input_schema = ", ".join(map(" ".join, valid_vectors.dtypes))
        schema = f"{input_schema}, code array<bigint>, length double, alignment float"
        encoded = valid_vectors.mapInArrow(partial(_encode_batches, quantizer), schema)
        table, metrics = materialize_with_metrics(encoded, n_vectors=F.count("*"))
        return cls(table, metrics["n_vectors"], quantizer)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 3.0,
        task_bytes: int = 2**23,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as query_id, 1-based rank, vec_id and score.

        The score is the exact Euclidean distance, with ties broken by the smaller ID. Error bounds
        are ``confidence`` standard errors wide; at 3, the miss rate is at most about 0.1%. Each
        shard and block holds about ``task_bytes`` of vectors.

        Queries have the same columns as the index input, and invalid queries return no results.
        Self-matches are excluded. Each (query_id, vec_id) pair appears at most once, even if either
        ID is duplicated. An empty index returns no rows.
        """
        quantizer = self.quantizer
        valid_queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == len(quantizer.centre)
        )
        vectors_per_task = max(1, task_bytes // quantizer.centre.nbytes)
        n_shards, n_blocks = (
            n // vectors_per_task + 1 for n in (self.n_vectors, valid_queries.count())
        )
        shards = self.table.withColumn("shard", _own(n_shards)).withColumn(
            "block", _explode_partition_ids(n_blocks)
        )
        blocks = valid_queries.withColumn(
            "shard", _explode_partition_ids(n_shards)
        ).withColumn("block", _own(n_blocks))

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(quantizer, shard, block, k, confidence)

        cogrouped = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)


def estimate_cosines(
    codes: np.ndarray, alignments: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Estimate the cosines between encoded vectors and a rotated direction using popcounts.

    ``codes`` has one row per 64-bit word and one column per vector.
    """
    low = direction.min()
    step = (direction.max() - low) / (2**_QUERY_BITS - 1) or 1.0
    levels = np.rint((direction - low) / step).astype(np.uint8)
    planes = _pack_bits(levels >> np.arange(_QUERY_BITS, dtype=np.uint8)[:, None] & 1)

    def popcount(words: np.ndarray) -> np.ndarray:
        return np.bitwise_count(words).sum(axis=0, dtype=np.int32)

    level_sums = sum(
        popcount(codes & plane[:, None]) << bit for bit, plane in enumerate(planes)
    )
    masked_sums = step * level_sums + low * popcount(codes)
    total_sum = step * int(levels.sum()) + low * len(levels)
    return (2 * masked_sums - total_sum) / (math.sqrt(len(levels)) * alignments)


def _search_shard(
    quantizer: Quantizer, shard: pa.Table, block: pa.Table, k: int, confidence: float
) -> pa.Table:
    dimension, n_bits = quantizer.rotation.shape
    ids, norms, alignments = (
        shard[c].to_numpy() for c in ("vec_id", "length", "alignment")
    )
    vectors, queries = (
        _to_matrix(rows["embedding"], dimension) for rows in (shard, block)
    )
    words = pc.list_flatten(shard["code"]).to_numpy().view(np.uint64)
    codes = words.reshape(-1, n_bits // 64).T.copy()
    error_bounds = (
        confidence * np.sqrt(np.maximum(alignments**-2.0 - 1, 0) / (n_bits - 1))
        + _ROUNDING
    )

    def find_top_k(
        query: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(np.square(vectors[indices] - query).sum(axis=1))
        order = np.lexsort((ids[indices], distances))
        top_k = order[np.sort(np.unique(ids[indices][order], return_index=True)[1])[:k]]
        return ids[indices][top_k], distances[top_k]

    results: dict[tuple[int, int], float] = {}
    for query_id, query, direction, query_norm in zip(
        block["vec_id"].to_pylist(), queries, *quantizer.rotate(queries)
    ):
        eligible = np.flatnonzero(ids != query_id)
        max_cosines = estimate_cosines(codes, alignments, direction) + error_bounds
        min_sq_distances = (
            norms**2 + query_norm**2 - 2 * norms * query_norm * max_cosines
        )[eligible]
        # Set the pruning threshold from exact distances to the vectors with the smallest lower bounds.
        shortlist = eligible
        if len(eligible) > 4 * k:
            shortlist = eligible[np.argpartition(min_sq_distances, 4 * k)[: 4 * k]]
        _, distances = find_top_k(query, shortlist)
        sq_threshold = distances[-1] ** 2 if len(distances) == k else np.inf
        # Bounds are probabilistic, so never prune a vector whose exact distance is already known.
        candidates = np.union1d(
            shortlist, eligible[min_sq_distances <= sq_threshold * (1 + 1e-9)]
        )
        for vec_id, distance in zip(*find_top_k(query, candidates)):
            results[query_id, vec_id] = min(
                distance, results.get((query_id, vec_id), np.inf)
            )
    query_ids, vec_ids = np.array(list(results), np.int64).reshape(-1, 2).T
    scores = np.array(list(results.values()), float)
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def _encode_batches(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_matrix(batch["embedding"], len(quantizer.centre))
        codes, norms, alignments = quantizer.encode(vectors)
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "code": pa.ListArray.from_arrays(offsets, codes.view(np.int64).ravel()),
                "length": norms,
                "alignment": alignments.astype(np.float32),
            }
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity. With no match, ``array_contains`` is null if any element is.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_complete = F.array_contains(
        "embedding", F.lit(math.nan).cast("float")
    ).isNotNull()
    is_valid = (
        F.isnotnull("vec_id") & is_complete & (max_abs > 0) & (max_abs < math.inf)
    )
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _own(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimension)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
