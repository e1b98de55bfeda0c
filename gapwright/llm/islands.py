"""Prefix filtering to partition a corpus for a similarity join, without generating any pairs.

Unrelated documents are all at Jaccard distance 1 from each other, so pivots cannot separate them.
Prefix filtering can: with every shingle set sorted rarest first, the prefixes of two similar sets
must overlap. Documents connected by such shingles form an island (a connected component), and no
similar pair spans two islands.

In a large corpus, unrelated documents occasionally share a rare shingle, which would merge most
islands into one. To prevent this, prefixes are extended slightly and each document drops its least
informative shingles.

Shingles are shuffled in packed arrays, at most once per batch, so frequent ones do not cause skew.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwright.llm.arrays import (
    lengths_to_offsets,
    assign_buckets,
    duplicate_masks,
    slice_batches,
    is_run_start,
    pack_by_bucket,
    packed_schema,
    release_memory,
    mix64,
    unpack_records,
)
from gapwright.llm.corpus import Corpus
from gapwright.llm.shingles import ShingleSets, SimilarityConfig

_BATCH_BYTES = 2**22
_BUCKET_BYTES = 2**24

# To find isolated documents, sample this multiple of the fraction of shingles in a prefix.
_HASH_CUTOFF_MARGIN = 1.6

# A document drops one shingle for every this many that it must share with any similar document.
_SPARE_ONE_IN = 16

# Columns shuffled per shingle. Over the hashed ids of the documents that contain the shingle,
# lead is the minimum and holders is the XOR.
_FINGERPRINT_COUNT_COLUMNS = ("fingerprint", "count", "lead", "holders", "sender")


def find_isolated_documents(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return doc_id and n_shingles for documents guaranteed to have no similar document.

    A document is isolated if a full prefix of its shingles occurs nowhere else. The check uses
    short fingerprints of the shingles with low hashes. If it is inconclusive, the document simply
    stays in the join.
    """
    n_buckets = corpus.n_parts(_BUCKET_BYTES)
    hash_cutoff = int(min(1.0, _HASH_CUTOFF_MARGIN * similarity.radius) * (2**32 - 1))

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BATCH_BYTES):
            sets = ShingleSets.of(batch["text"], similarity.width)
            sampled = np.flatnonzero(sets.values >> 32 <= hash_cutoff)
            is_duplicate, dedup_mask = duplicate_masks(sets.values[sampled])
            shingles = sets.values[sampled[dedup_mask]]
            doc_idx = sets.owners[sampled[dedup_mask]]
            yield pack_by_bucket(
                (shingles >> 32).astype(np.uint32) % n_buckets,
                fingerprint=shingles.astype(np.int32),
                is_shared=is_duplicate[dedup_mask],
                doc_id=batch["doc_id"].to_numpy()[doc_idx],
                size=sets.sizes.astype(np.int32)[doc_idx],
            )

    def count_unshared_shingles(bucket: pa.Table) -> pa.Table:
        fingerprints, is_shared, ids, sizes = unpack_records(
            bucket, "fingerprint", "is_shared", "doc_id", "size"
        )
        unshared = np.flatnonzero(~(is_shared | duplicate_masks(fingerprints)[0]))
        ids, first_idx, counts = np.unique(
            ids[unshared], return_index=True, return_counts=True
        )
        columns = {
            "doc_id": ids,
            "size": sizes[unshared[first_idx]],
            "count": counts.astype(np.int32),
        }
        return pa.table(pack_by_bucket(assign_buckets(ids, n_buckets), **columns))

    def filter_isolated(bucket: pa.Table) -> pa.Table:
        ids, sizes, counts = unpack_records(bucket, "doc_id", "size", "count")
        order = np.argsort(ids)
        starts = np.flatnonzero(is_run_start(ids[order]))
        ids = ids[order[starts]]
        sizes = sizes[order[starts]].astype(np.int64)
        is_isolated = np.add.reduceat(counts[order], starts) >= similarity.prefix_sizes(
            sizes
        )
        return pa.table({"doc_id": ids[is_isolated], "n_shingles": sizes[is_isolated]})

    schema = packed_schema(
        fingerprint="int", is_shared="boolean", doc_id="bigint", size="int"
    )
    return (
        corpus.texts.mapInArrow(sample_shingles, schema)
        .groupBy("bucket")
        .applyInArrow(
            count_unshared_shingles,
            packed_schema(doc_id="bigint", size="int", count="int"),
        )
        .groupBy("bucket")
        .applyInArrow(filter_isolated, "doc_id bigint, n_shingles bigint")
    )


def compute_prefix_anchors(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's doc_id, n_shingles and the anchors of its shared prefix shingles.

    An anchor is a blocking key: a digest of all documents that contain a shingle. Similar documents
    share an anchor, so a document without anchors has no matches. Shingles with colliding
    fingerprints are counted as one, which can only connect more documents.
    """
    n_partitions = corpus.n_parts(_BATCH_BYTES)
    chunk_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_partitions))
    chunks = corpus.texts.withColumn("chunk", chunk_id).groupBy("chunk")

    def compute_keys(sets: ShingleSets) -> np.ndarray:
        return _pack_uint64(assign_buckets(sets.values, n_partitions), sets.values)

    def compute_partial_stats(chunk: pa.Table) -> pa.Table:
        sets = ShingleSets.of(chunk["text"], similarity.width)
        keys = compute_keys(sets)
        order = np.argsort(keys)
        starts = np.flatnonzero(is_run_start(keys[order]))
        keys = keys[order[starts]]
        doc_hashes = mix64(chunk["doc_id"].to_numpy().view(np.uint64))[
            sets.owners[order]
        ]
        partial_stats = pack_by_bucket(
            keys >> 32,
            fingerprint=keys.astype(np.int32),
            count=np.diff(starts, append=len(order)).astype(np.int32),
            lead=np.minimum.reduceat(doc_hashes >> 32, starts).astype(np.int32),
            holders=np.bitwise_xor.reduceat(doc_hashes, starts).astype(np.int32),
            sender=np.full(len(keys), chunk["chunk"][0].as_py(), np.int32),
        )
        return pa.table(partial_stats)

    def aggregate_shared_shingles(bucket: pa.Table) -> pa.Table:
        fingerprints, counts, min_hashes, xor_hashes, chunk_ids = unpack_records(
            bucket, *_FINGERPRINT_COUNT_COLUMNS
        )
        order = np.argsort(fingerprints)
        is_start = is_run_start(fingerprints[order])
        starts = np.flatnonzero(is_start)
        run_ids = np.cumsum(is_start) - 1
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        shared = order[totals[run_ids] > 1]
        run_ids = run_ids[totals[run_ids] > 1]
        stats = pack_by_bucket(
            chunk_ids[shared],
            fingerprint=fingerprints[shared],
            count=np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)[run_ids],
            lead=np.minimum.reduceat(min_hashes[order].view(np.uint32), starts).view(
                np.int32
            )[run_ids],
            holders=np.bitwise_xor.reduceat(xor_hashes[order], starts)[run_ids],
            sender=np.full(len(run_ids), bucket["bucket"][0].as_py(), np.int32),
        )
        return pa.table(stats)

    def assign_anchors(chunk: pa.Table, stats: pa.Table) -> pa.Table:
        sets = ShingleSets.of(chunk["text"], similarity.width)
        fingerprints, counts, min_hashes, xor_hashes, bucket_ids = unpack_records(
            stats, *_FINGERPRINT_COUNT_COLUMNS
        )
        stats_idx = pc.index_in(
            compute_keys(sets), pa.array(_pack_uint64(bucket_ids, fingerprints))
        ).fill_null(-1)
        anchors = _select_anchors(
            sets,
            similarity,
            stats_idx.to_numpy(),
            counts,
            _pack_uint64(min_hashes, xor_hashes),
        )
        release_memory()
        return pa.table(
            {"doc_id": chunk["doc_id"], "n_shingles": sets.sizes, "anchors": anchors}
        )

    stats_schema = packed_schema(**dict.fromkeys(_FINGERPRINT_COUNT_COLUMNS, "int"))
    buckets = chunks.applyInArrow(compute_partial_stats, stats_schema).groupBy("bucket")
    stats_by_chunk = buckets.applyInArrow(
        aggregate_shared_shingles, stats_schema
    ).groupBy("bucket")
    return chunks.cogroup(stats_by_chunk).applyInArrow(
        assign_anchors, "doc_id bigint, n_shingles bigint, anchors array<bigint>"
    )


def _select_anchors(
    sets: ShingleSets,
    similarity: SimilarityConfig,
    stats_idx: np.ndarray,
    counts: np.ndarray,
    anchors: np.ndarray,
) -> pa.ListArray:
    """Return the distinct anchors of each shingle set.

    ``stats_idx`` holds each shingle's index into ``counts`` and ``anchors``, or -1 if unshared.

    Each prefix is extended by the combined number of shingles that the set and its largest possible
    match may drop. The prefixes of similar sets therefore still overlap, whichever shingles are
    dropped. A set drops those whose lead (minimum document hash) is least frequent among its shared
    shingles, since that suggests a chance overlap with an unrelated document.
    """
    n_to_drop = sets.sizes * similarity.percent // (100 * _SPARE_ONE_IN)
    prefix_sizes = similarity.prefix_sizes(sets.sizes)
    extended_sizes = prefix_sizes + n_to_drop + sets.sizes // _SPARE_ONE_IN
    anchors_per_set = []
    for i, (start, stop) in enumerate(pairwise(sets.bounds)):
        shared = stats_idx[start:stop][stats_idx[start:stop] >= 0]
        n_unshared = stop - start - len(shared)
        if n_unshared >= prefix_sizes[i]:
            anchors_per_set.append(anchors[:0])
            continue
        rarest = np.argsort(counts[shared], kind="stable")[
            : extended_sizes[i] - n_unshared
        ]
        _, lead_idx, lead_counts = np.unique(
            anchors[shared] >> 32, return_inverse=True, return_counts=True
        )
        selected = rarest[
            np.argsort(lead_counts[lead_idx[rarest]], kind="stable")[n_to_drop[i] :]
        ]
        anchors_per_set.append(np.unique(anchors[shared[selected]]))
    offsets = lengths_to_offsets(list(map(len, anchors_per_set))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(anchors_per_set))


def _pack_uint64(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Pack the low 32 bits of ``upper`` and ``lower`` into 64-bit integers."""
    return upper.astype(np.int64) << 32 | lower.astype(np.uint32)
