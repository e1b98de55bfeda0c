"""Document quality scoring learned from pairwise preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of the difference in their strengths. Weights are
fitted on a bounded sample of pairs, and the threshold is a quantile of all document strengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.splits import DEFAULT_SEED
from gapwright.llm.arrays import (
    bytes_of,
    hash_words,
    slice_batches,
    is_run_start,
    mix64,
)
from gapwright.llm.corpus import bounded_sample
from gapwright.llm.expressions import text_or_empty
from gapwright.operators.distribution import Distribution
from gapwright.storage.workspace import materialize

# Each byte class gives one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "spaces": b" \t\x0b\x0c\r",
    "line_feeds": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "separators": b"|/\\_=~-",
    "symbols": b"#*$%&<>@^+",
    "brackets": b"()[]{}\"'`",
}
FEATURES = (
    *BYTE_CLASSES,
    "log_words",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)

# Round strengths to this many decimals to keep cardinality low when computing exact quantiles.
_DECIMALS = 3
_QUANTILES = 10_000


@dataclass(frozen=True)
class Ranker:
    """Linear Bradley-Terry model with one weight per entry in ``FEATURES``."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        preferred: np.ndarray,
        other: np.ndarray,
        votes: np.ndarray | None = None,
        penalty: float = 1e-3,
    ) -> "Ranker":
        """Minimise the logistic loss on pairwise feature differences using Newton's method.

        ``votes`` is the vote count for each pair and defaults to 1. ``penalty`` is the L2 penalty
        on the standardised weights. If there are no pairs, all weights are 0.
        """
        weights = np.zeros(len(FEATURES))
        if not len(preferred):
            return cls(tuple(weights.tolist()))
        votes = np.ones(len(preferred)) if votes is None else votes
        pair_weights = votes / votes.sum()
        scales = np.sqrt(pair_weights @ np.square(preferred - other)) + 0.05
        differences = (preferred - other) / scales
        for _ in range(50):
            residuals = (1 - np.tanh(differences @ weights / 2)) / 2
            neg_gradient = (
                differences.T @ (pair_weights * residuals) - penalty * weights
            )
            hessian = (
                differences.T * (pair_weights * residuals * (1 - residuals))
            ) @ differences
            step = np.linalg.solve(
                hessian + penalty * np.eye(len(weights)), neg_gradient
            )
            weights += step
            if np.abs(step).max() < 1e-9:
                break
        return cls(tuple((weights / scales).tolist()))

    def strength(self, features: Column) -> Column:
        """Return a document's strength as the rounded weighted sum of its features."""
        return F.round(
            sum(features[i] * w for i, w in enumerate(self.weights)), _DECIMALS
        )


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return doc_id and a ``features`` array of the full text's ``FEATURES`` (zeros if no text)."""
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        _extract_feature_batches, "doc_id bigint, features array<float>"
    )


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    score_threshold: float = 0.7,
    max_labelled: int = 20_000,
    pairs_per_doc: int = 8,
) -> DataFrame:
    """Return doc_id, strength, score (0 to 1) and predicted (1 or 0) for every row of ``docs``.

    Training samples up to ``max_labelled`` documents that have a quality in ``labels``, then draws
    ``pairs_per_doc`` times as many pairs, each preferring quality 1 to quality 0. The lowest-ranked
    ``reject_share`` of all documents score below ``score_threshold``. By default, that fraction is
    chosen to best match the sampled labels.

    Scores depend only on the text, so identical texts get the same score and prediction. Null text
    is treated as empty, and long text is not truncated. Duplicate rows and rows with a null id are
    scored normally. Labels containing a null are ignored; if a document has several labels, the
    lowest is used. Unless both classes are present, all documents score ``score_threshold``. Other
    columns are ignored, and empty input returns no rows.
    """
    features = materialize(extract_text_features(docs))
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    labelled = features.join(
        labels_by_doc.agg(F.min("quality").alias("quality")), "doc_id"
    )
    sample = bounded_sample(labelled, "doc_id", max_labelled).toArrow()
    matrix = _to_matrix(sample["features"])
    is_good = np.asarray(sample["quality"]) == 1
    ranker = Ranker.fit(
        *_sample_preference_pairs(matrix[is_good], matrix[~is_good], pairs_per_doc)
    )

    ranked = features.select(
        "doc_id", ranker.strength(F.col("features")).alias("strength")
    )
    if reject_share is None:
        threshold = _find_best_threshold(
            _quantile_thresholds(ranked)[1], matrix @ np.array(ranker.weights), is_good
        )
    else:
        threshold = _threshold_at_quantile(ranked, reject_share)
    return _with_scores(ranked, threshold, score_threshold)


def rank_by_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    score_threshold: float = 0.7,
    max_pairs: int = 160_000,
) -> DataFrame:
    """Score ``docs`` like ``rank_quality``, training on votes for preferred_id over other_id.

    Up to ``max_pairs`` distinct pairs are sampled and weighted by vote count. Conflicting votes
    are allowed. Votes with a null, an unknown id or the same id on both sides are ignored. For
    duplicate ids, training uses the row with the greatest feature array. If there are no votes,
    all documents score ``score_threshold``.
    """
    features = materialize(extract_text_features(docs))
    id_cols = ["preferred_id", "other_id"]
    votes = (
        preferences.filter(F.col("preferred_id") != F.col("other_id"))
        .groupBy(*id_cols)
        .count()
    )
    sampled_votes = materialize(
        bounded_sample(votes.withColumn("pair", F.array(*id_cols)), "pair", max_pairs)
    )
    sampled_ids = sampled_votes.select(F.explode("pair").alias("doc_id"))
    sampled_features = features.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    sampled_features = sampled_features.groupBy("doc_id").agg(F.max("features"))
    pairs = (
        sampled_votes.join(
            sampled_features.toDF("preferred_id", "preferred"), "preferred_id"
        )
        .join(sampled_features.toDF("other_id", "other"), "other_id")
        .toArrow()
        .sort_by([(name, "ascending") for name in id_cols])
    )
    pair_features = _to_matrix(pairs["preferred"]), _to_matrix(pairs["other"])
    ranker = Ranker.fit(*pair_features, np.asarray(pairs["count"]))
    ranked = features.select(
        "doc_id", ranker.strength(F.col("features")).alias("strength")
    )
    return _with_scores(
        ranked, _threshold_at_quantile(ranked, reject_share), score_threshold
    )


def _to_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(features), float).reshape(-1, len(FEATURES))


def _threshold_at_quantile(ranked: DataFrame, reject_share: float) -> float:
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be between 0 and 1")
    fractions, thresholds = _quantile_thresholds(ranked)
    return thresholds[np.searchsorted(fractions, reject_share, side="right") - 1]


def _with_scores(
    ranked: DataFrame, strength_threshold: float, score_threshold: float
) -> DataFrame:
    margin = F.col("strength") - float(strength_threshold)
    # Shifted logistic function, written so that a zero margin gives exactly ``score_threshold``.
    score = score_threshold / (1 + (1 - score_threshold) * F.expm1(-margin))
    scored = ranked.withColumn("score", F.least(score, F.lit(1.0)))
    return scored.withColumn(
        "predicted", (F.col("score") >= score_threshold).cast("int")
    )


def _sample_preference_pairs(
    good: np.ndarray, bad: np.ndarray, pairs_per_doc: int
) -> tuple[np.ndarray, np.ndarray]:
    n_pairs = pairs_per_doc * (len(good) + len(bad)) if len(good) and len(bad) else 0
    rng = np.random.default_rng(DEFAULT_SEED)
    return rng.choice(good, n_pairs), rng.choice(bad, n_pairs)


def _quantile_thresholds(ranked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending rejection fractions and the minimum accepted strength for each."""
    fraction = F.col("n_below") / F.col("n_total")
    buckets = (
        Distribution(ranked, "strength")
        .cumulative()
        .groupBy(F.floor(fraction * _QUANTILES))
    )
    quantiles = sorted(
        row[1:] for row in buckets.agg(F.min(fraction), F.min("value")).collect()
    )
    return tuple(np.array(quantiles or [(0.0, 0.0)]).T)


def _find_best_threshold(
    thresholds: np.ndarray, strengths: np.ndarray, is_good: np.ndarray
) -> float:
    """Return the midpoint of the first threshold interval that minimises classification errors."""
    strengths = strengths.round(_DECIMALS)
    false_negatives = np.searchsorted(np.sort(strengths[is_good]), thresholds)
    true_negatives = np.searchsorted(np.sort(strengths[~is_good]), thresholds)
    errors = false_negatives - true_negatives
    first = np.argmin(errors)
    last = first + np.argmax(np.append(errors[first:] > errors[first], True)) - 1
    return (thresholds[max(first - 1, 0)] + thresholds[last]) / 2


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    class_masks = np.array(
        [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
        float,
    )
    for batch in slice_batches(batches, 2**19):
        data, byte_offsets = bytes_of(batch["text"])
        word_hashes, word_offsets = hash_words(batch["text"])
        byte_counts = np.array(
            [np.bincount(data[a:b], minlength=256) for a, b in pairwise(byte_offsets)]
        )
        # Divide by at least 100 bytes so that a single character cannot dominate a very short text.
        byte_fractions = (
            byte_counts @ class_masks / np.maximum(np.diff(byte_offsets), 100)[:, None]
        )
        word_features = [
            _extract_word_features(word_hashes[a:b]) for a, b in pairwise(word_offsets)
        ]
        matrix = np.hstack([byte_fractions, word_features]).astype(np.float32)
        row_offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(FEATURES)
        features = pa.ListArray.from_arrays(row_offsets, matrix.ravel())
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})


def _extract_word_features(words: np.ndarray) -> list[float]:
    trigrams = mix64(words[:-2]) + 3 * words[1:-1] + words[2:]
    repeat_counts = [
        np.count_nonzero(~is_run_start(w))
        for w in (words, np.sort(words), np.sort(trigrams))
    ]
    return [
        math.log1p(len(words)),
        *(count / max(len(words), 20) for count in repeat_counts),
    ]
