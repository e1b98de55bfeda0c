"""Tests for the metric-space similarity join against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gapwright.llm import jaccard_join
from gapwright.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from gapwright.llm.shingles import SimilarityConfig
from gapwright.llm.voronoi import N_PIVOTS, RIGHT, WHOLE, RegionJoin
from gapwright.session import session_settings
from gapwright.settings import BROADCAST_BYTES
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.made_up import (
    make_documents_df,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts, shingle_size=5, threshold_percent=75):
    """Compare all pairs and return (index, n_shingles, component, n_links) for each text."""
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            min_label, max_label = sorted((components[a], components[b]))
            components = [
                min_label if component == max_label else component
                for component in components
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, n_links)
    )


def generate_near_duplicates(seed):
    """Generate randomly edited copies, a chain of sliding windows and texts sharing a prefix."""
    rng = random.Random(seed)
    chain_words = split_words(generate_text(seed + 1, 400))
    prefix = generate_text(seed + 2, 50)
    texts = [
        replace_random_words(generate_text(seed, 90), n, rng.randrange(5))
        for n in range(120)
    ]
    texts += [
        " ".join(chain_words[start : start + 60])
        for start in rng.sample(range(340), 90)
    ]
    texts += [
        f"{prefix} {generate_text(1000 + n, rng.randrange(6, 16))}" for n in range(90)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("percent", [50, 75, 90])
def test_recursive_join_within_task_matches_brute_force(seed, percent):
    texts = generate_near_duplicates(10 * seed)
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "copies": [1] * len(texts)}
    )
    _, _, components, n_links = zip(*brute_force(texts, 3, percent))
    for count_links in (False, True):
        region_join = RegionJoin(table, SimilarityConfig(3, percent), count_links)
        region_join.join(np.arange(len(texts)), np.full(len(texts), WHOLE))
        assert tuple(region_join.links()["root"].to_pylist()) == components
    assert tuple(region_join.links()["n_links"].to_pylist()) == n_links


def test_single_step_resolves_large_near_duplicate_cluster():
    texts = [replace_random_words(generate_text(1, 300), n, 2) for n in range(2000)]
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "copies": [1] * len(texts)}
    )
    region_join = RegionJoin(table, SimilarityConfig(), count_links=False)
    members = np.arange(2000)
    sides = np.full(2000, WHOLE)
    assignments = region_join.step(members, sides, members[:N_PIVOTS], sides[:N_PIVOTS])
    # All documents are in one core and the other join side is empty, so no candidate pairs remain.
    assert len(set(assignments.regions)) == 1 and set(assignments.sides) == {RIGHT}
    assert set(region_join.links()["root"].to_pylist()) == {0}


@pytest.mark.parametrize("count_links", [False, True])
def test_splitting_regions_across_tasks_preserves_links(spark, count_links):
    texts = generate_near_duplicates(7) + [
        generate_text(500 + n, 100) for n in range(30)
    ]
    docs_df = documents(spark, texts)
    clusters_df = cluster_near_duplicates(
        docs_df, count_links=count_links, task_shingles=1500
    )
    assert_rows(clusters_df, [row[: 3 + count_links] for row in brute_force(texts)])


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text(1, 80_000)
    words = split_words(generate_text(2, 12))
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "b a",
        "é",
        "É",
        "x" * 9 + "y",
        "x" * 9 + "z",
    ]
    texts += [
        " ".join(words[:7]),
        " ".join(words[:8]),
        " ".join(words[3:9]),
        " ".join(words[3:10]),
    ]
    texts += [
        "no " * 5,
        "no " * 500,
        "no " * 4,
        long_text,
        replace_random_words(long_text, 1, 100),
        long_text[: len(long_text) // 2],
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts), count_links=True)
    assert_rows(clusters_df, brute_force(texts))


def test_keeps_lowest_id_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text, "a"),
        (-3, replace_random_words(text, 1, 1), None),
        (None, "x", "a"),
        (8, None, "b"),
    ]
    docs_df = make_documents_df(spark, rows + 2 * [(7, "y", "c")] + [(7, "a", "d")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "source"), [(-3, None), (7, "c"), (8, "b")]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def spy_on_calls(monkeypatch, name):
    """Patch a ``jaccard_join`` function and return a list that records each call's arguments."""
    calls, original = [], getattr(jaccard_join, name)
    monkeypatch.setattr(
        jaccard_join, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_incidental_shared_phrase_does_not_merge_regions(spark, monkeypatch):
    texts = []
    for group in range(20):
        text = generate_text(group, 200)
        texts += [
            text,
            f"{text} {generate_text(100 + group, 5)}",
            f"{text} {generate_text(101 + group, 5)}",
        ]
    join_calls = spy_on_calls(monkeypatch, "_join_regions")
    clusters_df = cluster_near_duplicates(documents(spark, texts), count_links=True)
    assert_rows(clusters_df, brute_force(texts))
    assert_rows(join_calls[0][0].groupBy("region").count().select("count"), [(3,)] * 20)


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_prefix_filtering_preserves_links_at_threshold(spark, percent):
    texts = []
    for size in range(1, 400, 9):
        words = [f"{size}w{n}" for n in range(size)]
        n_common = -(-size * percent // 100)
        # The words shared by the first two texts are the most frequent ones.
        texts += [
            words,
            words[:n_common],
            words[n_common:],
            words[:n_common] + split_words(generate_text(size, 1500)),
        ]
    texts = [" ".join(text) for text in texts]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(1, percent), True
    )
    assert_rows(clusters_df, brute_force(texts, 1, percent))


def test_joining_tiles_in_multiple_waves_counts_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_MIN_WAVE_LOADS", 30)
    texts = (
        generate_near_duplicates(3)
        + generate_near_duplicates(13)
        + generate_near_duplicates(23)
    )
    materialize_calls = spy_on_calls(monkeypatch, "materialize")
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), count_links=True, task_shingles=1500
    )
    assert_rows(clusters_df, brute_force(texts))
    assert (
        sum("join_bundle" in get_physical_plan(df) for (df,) in materialize_calls) > 1
    )


def test_filtering_many_singletons_does_not_shuffle_texts(spark, monkeypatch):
    texts = [generate_text(n, 300) for n in range(200)] + [
        replace_random_words(generate_text(0, 300), 1, 1)
    ]
    materialize_calls = spy_on_calls(monkeypatch, "materialize")
    with session_settings(spark, {BROADCAST_BYTES.name: "2000"}):
        clusters_df = cluster_near_duplicates(documents(spark, texts), count_links=True)
    assert_rows(clusters_df, brute_force(texts))
    first_text_df = next(df for (df,) in materialize_calls if "text" in df.columns)
    assert "hashpartitioning" not in get_physical_plan(first_text_df)
