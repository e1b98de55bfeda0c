"""Tests for the pairwise quality ranker on held-out documents and synthetic preferences."""

import numpy as np
import pytest

from gapwright.llm.quality_ranking import (
    FEATURES,
    Ranker,
    rank_by_preferences,
    rank_quality,
)
from gapwright.llm.queries import quality_scores
from gapwright.storage.workspace import create_literal_df
from tests.llm.made_up import (
    make_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def make_votes_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "preferred_id bigint, other_id bigint")
    )


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = (
        quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        predictions = [row.predicted for row in held_out if row.quality == quality]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
    assert all(row.predicted == (row.score >= 0.7) for row in held_out)


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(6)
    true_weights = rng.normal(size=len(FEATURES)) / 2
    a, b = rng.normal(size=(2, 50_000, len(FEATURES)))
    a_preferred = (rng.logistic(size=len(a)) < (a - b) @ true_weights)[:, None]
    ranker = Ranker.fit(
        np.where(a_preferred, a, b), np.where(a_preferred, b, a), penalty=1e-6
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.05)


def test_threshold_is_a_quantile_of_all_document_scores(spark):
    texts = [generate_text(n, 80) + " ###" * (n % 50) for n in range(200)]
    labels_df = make_labels_df(spark, [(n, int(n % 50 < 25)) for n in range(100)])
    ranked = rank_quality(
        documents(spark, texts), labels_df, reject_share=0.25
    ).collect()
    rejected_ids = [row.doc_id for row in ranked if not row.predicted]
    assert 48 <= len(rejected_ids) <= 50
    assert min(doc_id % 50 for doc_id in rejected_ids) >= 25


def test_preference_ranking_generalizes_to_unrated_documents(spark):
    rows = [(n, generate_text(n, 80) + " ###" * (n % 50), "web") for n in range(200)]
    votes = [(a, b) for a in range(100) for b in range(100) if a % 50 + 5 < b % 50]
    votes += [(49, 0), (None, 1), (2, 2), (3, 999), *20 * votes[:1]]
    docs_df = make_documents_df(spark, [*rows, rows[0]])
    ranked = rank_by_preferences(
        docs_df, make_votes_df(spark, votes), 0.2, max_pairs=500
    ).collect()
    rejected_noise_levels = [
        row.doc_id % 50 for row in ranked if row.doc_id >= 100 and not row.predicted
    ]
    assert (
        len(ranked) == 201
        and 15 <= len(rejected_noise_levels) <= 25
        and min(rejected_noise_levels) >= 33
    )


@pytest.mark.parametrize(
    ("votes", "passed"),
    [
        ([(0, 1), (0, 1), (1, 0)], [1, 0]),
        ([(0, 1), (1, 0), (1, 0)], [0, 1]),
        ([], [1, 1]),
    ],
)
def test_conflicting_votes_are_resolved_by_majority(spark, votes, passed):
    docs_df = documents(spark, [generate_text(1, 50), None])
    ranked_df = rank_by_preferences(
        docs_df, make_votes_df(spark, votes), reject_share=0.5
    )
    assert [row.predicted for row in ranked_df.orderBy("doc_id").collect()] == passed


def test_edge_case_scores_depend_only_on_text(spark):
    rows = [
        (n, generate_text(n, 60) if n % 2 else "buy!! " * (50 + n), "web")
        for n in range(20)
    ]
    rows += [(20, None, None), (21, "", "a"), (None, rows[1][1], None), rows[1]]
    rows += [(22, "x " * 10**6, "b")]
    edge_case_labels = [(0, 1), (None, 1), (20, None), (99, 0)]
    labels_df = make_labels_df(
        spark, [(n, n % 2) for n in range(20)] + edge_case_labels
    )
    ranked = rank_quality(make_documents_df(spark, rows), labels_df).collect()
    scores = {row.doc_id: row.score for row in ranked}
    assert len(ranked) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[20] == scores[21] and scores[None] == scores[1]
    assert [int(scores[n] >= 0.7) for n in range(20)] == [n % 2 for n in range(20)]


@pytest.mark.parametrize("texts", [[], ["a", None]])
def test_all_documents_tie_and_pass_without_preferences(spark, texts):
    ranked = rank_quality(
        documents(spark, texts), make_labels_df(spark, [(0, 1)])
    ).collect()
    assert [(row.score, row.predicted) for row in ranked] == [(0.7, 1)] * len(texts)
