"""Exact substring deduplication of a corpus using a sparse suffix array.

Only suffixes that start at an anchor (see ``suffix_sort``) and have a duplicate key are kept; each
carries the text of its segment. They are range-partitioned into buckets on split points sampled
from their leading bytes, and each bucket is sorted with multikey quicksort. To limit skew, a split
point may fall between equal keys, which spreads a very frequent substring across tasks. Windows at
bucket boundaries are therefore compared again using 128-bit digests.

Word-level deduplication runs the same algorithm on word hashes.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gapwright.llm.arrays import (
    assign_buckets,
    bytes_of,
    duplicate_masks,
    hash_words,
    slice_batches,
    is_run_start,
    pack_by_bucket,
    packed_schema,
    unpack_records,
)
from gapwright.llm.corpus import Corpus
from gapwright.llm.expressions import WORD_PATTERN, floor_div, let
from gapwright.llm.suffix_sort import (
    AnchoredSegments,
    find_bucket_repeats,
    find_anchored_segments,
    key_hashes,
    key_length,
)
from gapwright.session import session_settings
from gapwright.storage.workspace import (
    materialize_with_metrics,
    materialize_with_cleanup,
)

_BATCH_BYTES = 2**21
_KEY_BUCKET_BYTES = 2**25
_DIGEST_BATCH_SIZE = 2**18

# Sentinel anchor for a segment that is a known duplicate and does not need sorting.
_RESOLVED = -1

# Size in bytes of each matching unit: a single byte or a word hash.
_BYTE, _WORD_HASH = 1, 8

# Without this, shuffle files stay on disk until JVM garbage collection happens to run.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, bucket_suffixes: int = 40_000
) -> DataFrame:
    """Remove every byte covered by a repeated substring of at least ``min_bytes`` bytes.

    Returns one row per document: doc_id, n_bytes, ``removed`` (maximal [start, end) runs, in UTF-8
    bytes), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD replacing
    any split character).

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Texts are searched in full regardless of length. Texts
    shorter than ``min_bytes`` are unchanged, and null is treated as empty. Ids and duplicate rows
    are handled as in ``Corpus.of``, other columns are ignored, and empty input returns no rows.
    ``bucket_suffixes`` controls task size and never affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    corpus = Corpus.of(docs)
    runs = _find_repeated_runs(corpus, min_bytes, _BYTE, bucket_suffixes)
    docs_with_runs = _cast_texts_to_binary(corpus).join(runs, "doc_id", "left")
    deduplicated = docs_with_runs.withColumn(
        "removed", F.coalesce("runs", F.array())
    ).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        "removed",
        _between(F.col("text"), F.col("removed")).alias("kept"),
    )
    return deduplicated.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, bucket_suffixes: int = 40_000
) -> DataFrame:
    """Remove every word covered by a repeated sequence of at least ``min_words`` words.

    This catches duplicates that byte-level matching misses: sequences of short words, and copies
    that differ in whitespace or case. Words are compared by 64-bit hash after lowercasing A-Z.

    Returns one row per document: doc_id, ``removed`` (maximal [start, end) runs, in words) and
    ``text`` (without those words and their trailing whitespace). Overlaps, nulls, ids and
    ``bucket_suffixes`` are handled as in ``remove_repeated_bytes``.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = Corpus.of(docs)
    find_runs = partial(
        _find_repeated_runs, corpus, min_words * _WORD_HASH, _WORD_HASH, bucket_suffixes
    )
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        runs = materialize_with_cleanup(find_runs)
    new_text = F.when(
        F.col("runs").isNotNull(), _words_outside_runs(F.col("text"), F.col("runs"))
    )
    return corpus.texts.join(runs, "doc_id", "left").select(
        "doc_id",
        F.coalesce("runs", F.array()).alias("removed"),
        F.coalesce(new_text, "text").alias("text"),
    )


def _find_repeated_runs(
    corpus: Corpus, window: int, unit: int, bucket_suffixes: int
) -> DataFrame:
    """Return doc_id and the maximal ``runs``, in units, for each text with a repeated window."""
    is_unresolved = F.col("anchor") != _RESOLVED
    segments, metrics = materialize_with_metrics(
        _find_candidate_segments(corpus, window, unit), n_open=F.count_if(is_unresolved)
    )
    n_buckets = metrics["n_open"] // bucket_suffixes + 1
    matches = _sort_and_compare(
        corpus, segments.filter(is_unresolved), window, unit, n_buckets
    )
    spans = matches.unionByName(segments.filter(~is_unresolved).drop("anchor"))
    endpoint_aggs = (
        F.sort_array(F.collect_list(floor_div(F.col(name), unit).cast("int"))).alias(
            f"{name}s"
        )
        for name in ("start", "end")
    )
    per_doc = spans.repartition("doc_id").groupBy("doc_id").agg(*endpoint_aggs)
    return per_doc.select(
        "doc_id", _merge_intervals(F.col("starts"), F.col("ends")).alias("runs")
    )


def _cast_texts_to_binary(corpus: Corpus) -> DataFrame:
    return corpus.texts.withColumn("text", F.col("text").cast("binary"))


def _encode_unit_batches(
    unit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches sliced by size, replacing each text with its word hashes in word mode."""
    for batch in slice_batches(batches, _BATCH_BYTES):
        if unit == _WORD_HASH:
            hashes, bounds = hash_words(batch["text"])
            buffers = [None, pa.py_buffer(unit * bounds), pa.py_buffer(hashes)]
            hashed = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers).cast(
                pa.binary()
            )
            batch = batch.set_column(
                batch.schema.get_field_index("text"), "text", hashed
            )
        yield batch


def _find_candidate_segments(corpus: Corpus, window: int, unit: int) -> DataFrame:
    """Return doc_id, start, anchor and end for segments whose key occurs more than once."""
    fields = {"doc_id": "bigint", "start": "int", "anchor": "int", "end": "int"}

    def filter_candidates(bucket: pa.Table) -> pa.Table:
        keys, is_duplicate, *columns = unpack_records(
            bucket, "key", "is_shared", *fields
        )
        is_duplicate = is_duplicate | duplicate_masks(keys)[0]
        return pa.table(
            [column[is_duplicate] for column in columns], names=list(fields)
        )

    # A segment's bucket depends on its batch, so a retried task must see the same row order.
    keyed = corpus.texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(
            _bucket_segments_by_key, window, unit, corpus.n_parts(_KEY_BUCKET_BYTES)
        ),
        packed_schema(key="bigint", is_shared="boolean", **fields),
    )
    return keyed.groupBy("bucket").applyInArrow(
        filter_candidates, ", ".join(map(" ".join, fields.items()))
    )


def _bucket_segments_by_key(
    window: int, unit: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket segments by key, flagging duplicate keys in a batch and salting all but the first."""
    for batch in _encode_unit_batches(unit, batches):
        data, bounds = bytes_of(batch["text"])
        segments = find_anchored_segments(data, bounds, window, unit)
        keys = key_hashes(data, segments.anchors, window)
        is_duplicate = duplicate_masks(keys)[0]
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(keys, return_index=True)[1]] = True
        doc_idx = np.searchsorted(bounds, segments.starts, side="right") - 1

        # Two identical segments per batch are enough to match each other and any copy elsewhere,
        # so further copies are resolved locally.
        is_resolved = np.zeros(len(keys), bool)
        digest_counts = Counter()
        text = data.tobytes()
        for i in np.flatnonzero(is_duplicate).tolist():
            digest = xxh3_128_digest(text[segments.starts[i] : segments.ends[i]])
            digest_counts[digest] += 1
            is_resolved[i] = digest_counts[digest] > 2 and not is_first[i]
        is_span_start = ~is_resolved | is_run_start(is_resolved) | is_run_start(doc_idx)

        ids, doc_starts = batch["doc_id"].to_numpy()[doc_idx], bounds[doc_idx]
        starts, ends = (
            (pos - doc_starts).astype(np.int32)
            for pos in (segments.starts, segments.ends)
        )
        yield pack_by_bucket(
            assign_buckets(np.where(is_first, keys, keys + ids + starts), n_buckets)[
                is_span_start
            ],
            key=keys[is_span_start],
            is_shared=is_duplicate[is_span_start],
            doc_id=ids[is_span_start],
            start=starts[is_span_start],
            anchor=np.where(
                is_resolved, _RESOLVED, segments.anchors - doc_starts
            ).astype(np.int32)[is_span_start],
            end=ends[np.roll(is_span_start, -1)],
        )


def _sort_and_compare(
    corpus: Corpus, segments: DataFrame, window: int, unit: int, n_buckets: int
) -> DataFrame:
    """Return (doc_id, start, end) spans that cover the repeated windows in ``segments``."""
    segment_list = F.collect_list(F.struct("start", "anchor", "end")).alias("stretches")
    per_doc = segments.repartition("doc_id").groupBy("doc_id").agg(segment_list)
    start, anchor = F.col("start"), F.col("anchor")
    candidate_docs = _cast_texts_to_binary(corpus).join(per_doc, "doc_id")
    if unit == _WORD_HASH:
        candidate_docs = candidate_docs.mapInArrow(
            partial(_encode_unit_batches, unit), candidate_docs.schema
        )
    suffixes = candidate_docs.select("doc_id", "text", F.inline("stretches")).select(
        F.substring("text", anchor + 1, key_length(window)).alias("key"),
        "doc_id",
        "start",
        (anchor - start).alias("offset"),
        F.substring("text", start + 1, F.col("end") - start).alias("stretch"),
    )
    buckets = suffixes.repartitionByRange(n_buckets, "key", "doc_id", "start").drop(
        "key"
    )
    hashed_spans = buckets.mapInArrow(
        partial(_sort_bucket, window, unit, n_buckets),
        packed_schema(
            high="bigint", low="bigint", doc_id="bigint", start="int", end="int"
        ),
    )
    return hashed_spans.groupBy("bucket").applyInArrow(
        _compare, "doc_id bigint, start int, end int"
    )


def _sort_bucket(
    window: int, unit: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans with digest 0, then its boundary windows with digests."""
    if not (batches := list(batches)):
        return
    bucket = pa.Table.from_batches(batches)
    data, bounds = bytes_of(bucket["stretch"])
    ids, starts, offsets = (
        bucket[name].to_numpy() for name in ("doc_id", "start", "offset")
    )
    segments = AnchoredSegments(bounds[:-1], bounds[:-1] + offsets, bounds[1:])
    repeats = find_bucket_repeats(data, segments, window, unit)

    def pack_spans(
        positions: np.ndarray, lengths: np.ndarray, digests: np.ndarray
    ) -> pa.RecordBatch:
        row = np.searchsorted(bounds, positions, side="right") - 1
        start, (high, low) = (starts[row] + positions - bounds[row]).astype(
            np.int32
        ), digests.T
        bucket_ids = assign_buckets(np.where(high | low, high, ids[row]), n_buckets)
        end = (start + lengths).astype(np.int32)
        return pack_by_bucket(
            bucket_ids, high=high, low=low, doc_id=ids[row], start=start, end=end
        )

    yield pack_spans(
        repeats.starts,
        repeats.ends - repeats.starts,
        np.zeros((len(repeats.starts), 2), np.int64),
    )
    text = memoryview(data)
    for batch_start in range(0, len(repeats.boundary_windows), _DIGEST_BATCH_SIZE):
        positions = repeats.boundary_windows[
            batch_start : batch_start + _DIGEST_BATCH_SIZE
        ]
        digests = b"".join(
            [xxh3_128_digest(text[i : i + window]) for i in positions.tolist()]
        )
        yield pack_spans(
            positions, window, np.frombuffer(digests, np.int64).reshape(-1, 2)
        )


def _compare(bucket: pa.Table) -> pa.Table:
    high, low, ids, starts, ends = unpack_records(
        bucket, "high", "low", "doc_id", "start", "end"
    )
    is_repeat = (high | low) == 0
    candidates = np.flatnonzero(duplicate_masks(high)[0] & ~is_repeat)
    digests = np.stack([high[candidates], low[candidates]], axis=1).view("V16").ravel()
    is_repeat[candidates] = duplicate_masks(digests)[0]
    return pa.table(
        {"doc_id": ids[is_repeat], "start": starts[is_repeat], "end": ends[is_repeat]}
    )


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted starts and ends.

    A new interval begins wherever a start is greater than the previous end.
    """
    run_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    run_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        run_starts, run_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )


def _between(data: Column, runs: Column) -> Column:
    """Return the bytes outside ``runs``.

    The slices are cast to strings, which Spark concatenates without decoding.
    """

    def slice_gaps(intervals: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), intervals["end"])
        ends = F.concat(intervals["start"], F.array(F.octet_length(data)))
        return F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
        )

    return F.array_join(let(runs, slice_gaps), "").cast("binary")


def _words_outside_runs(text: Column, runs: Column) -> Column:
    """Return the leading whitespace and each word outside ``runs`` with its trailing whitespace."""

    def slice_gaps(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), runs["end"])
        ends = F.concat(runs["start"], F.array(F.size(words)))
        return F.flatten(
            F.zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))
        )

    tokens = F.regexp_extract_all(text, F.lit(rf"{WORD_PATTERN}\s*"), 0)
    return F.concat(
        F.regexp_extract(text, r"^\s*", 0), F.array_join(let(tokens, slice_gaps), "")
    )
