"""Tests for fuzzy matching, graph operators and school entity resolution against brute force."""

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from gapwright.jobs import enrichment
from gapwright.jobs.enrichment import school_scorecard
from gapwright.operators import keys, spelling
from gapwright.operators.graph import resolve_pointer_chains, with_connected_components
from gapwright.operators.spelling import nearest_names
from gapwright.plans.identity import school_identity_resolution
from gapwright.plans.schools import (
    school_spelling_clusters,
    unmatched_school_suggestions,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.made_up import ALL_DATASETS, write_dataset

LETTERS = "ab é大😀"


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def with_typos(rng: random.Random, name: str, n_typos: int) -> str:
    """Return a synthetic misspelling of `name` with up to `n_typos` random edits."""
    for _ in range(n_typos):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos] + rng.choice(["", *LETTERS[:3]]) + name[pos + rng.randrange(2) :]
        )
    return name


def expected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def write_test_datasets(data_dir, rows_by_dataset: dict[str, list[dict]]) -> str:
    for dataset in ALL_DATASETS:
        write_dataset(data_dir, dataset, rows_by_dataset.get(dataset.name, []))
    return str(data_dir)


@pytest.mark.parametrize("max_direct", [0, 3, 1000])
def test_nearest_names_matches_all_names_within_two_edits(spark, max_direct):
    rng = random.Random(11)
    candidates = {
        "".join(rng.choices(LETTERS, k=rng.randint(1, 16))) for _ in range(120)
    }
    candidates = sorted(candidates | {f"same long start {i}" for i in range(0, 200, 7)})
    queries = {
        with_typos(rng, rng.choice(candidates), rng.randint(0, 4)) for _ in range(400)
    }
    best = {
        name: min((edit_distance(name, other), other) for other in candidates)
        for name in queries
    }

    def make_names_df(names):
        return spark.createDataFrame([(name,) for name in names], "name string")

    expected = [
        (name, other, n_edits)
        for name, (n_edits, other) in best.items()
        if n_edits <= 2
    ]
    assert_rows(
        nearest_names(make_names_df(queries), make_names_df(candidates), max_direct),
        expected,
    )


def test_nearest_names_breaks_ties_between_numbered_names_lexicographically(spark):
    rng = random.Random(8)
    candidates = [f"no {i}" for i in range(100, 500)]
    queries = {
        with_typos(rng, rng.choice(candidates), rng.randint(1, 3)) for _ in range(300)
    }
    best = {
        name: min((edit_distance(name, other), other) for other in candidates)
        for name in queries
    }
    expected = [
        (name, other, n_edits)
        for name, (n_edits, other) in best.items()
        if n_edits <= 2
    ]
    dfs = (
        spark.createDataFrame(zip(names), "name string")
        for names in (queries, candidates)
    )
    assert_rows(nearest_names(*dfs), expected)


def test_nearest_names_handles_edits_at_both_ends_of_long_name(spark):
    name = "".join(random.Random(1).choices(LETTERS, k=3000))
    queries_df = spark.createDataFrame(
        [(f"x{name[:-1]}",), (f"xy{name}z",)], "name string"
    )
    matches_df = nearest_names(
        queries_df, spark.createDataFrame([(name,)], "name string")
    )
    assert_rows(matches_df, [(f"x{name[:-1]}", name, 2)])


def test_nearest_names_distinguishes_long_names_with_shared_prefix_and_suffix(spark):
    rng = random.Random(3)
    prefix, suffix = ("".join(rng.choices(LETTERS, k=700)) for _ in range(2))
    # Repeat each number three times so that any two candidates are at least three edits apart.
    candidates = [f"{prefix}{i}{i}{i}{suffix}" for i in range(100, 140)]
    first, second = candidates[3], candidates[7]
    queries = {f"X{first[1:-1]}Y": first, f"{second[:701]}XY{second[701:]}": second}
    dfs = (
        spark.createDataFrame(zip(names), "name string")
        for names in (queries, candidates)
    )
    assert_rows(
        nearest_names(*dfs), [(name, nearest, 2) for name, nearest in queries.items()]
    )


def test_nearest_names_handles_insertion_and_later_edit_in_shared_suffix(spark):
    suffix = "".join(random.Random(5).choices(ascii_lowercase, k=240))
    candidates = [f"{letter * 3}{suffix}" for letter in "ABC"]
    queries = {
        f"AAA{suffix[:5]}X{suffix[5:30]}Y{suffix[31:]}": candidates[0],
        f"BBB{suffix[:5]}X{suffix[5:30]}{suffix[31:]}": candidates[1],
    }
    dfs = (
        spark.createDataFrame(zip(names), "name string")
        for names in (queries, candidates)
    )
    matches_df = nearest_names(*dfs, max_direct=2)
    assert_rows(matches_df, [(name, nearest, 2) for name, nearest in queries.items()])


@pytest.mark.parametrize("max_direct", [0, 1000])
def test_nearest_names_handles_null_empty_and_duplicate_names(
    spark, any_lookup_size, max_direct
):
    queries = [None, "", "xy", "xy", "xya", "wxyz"]
    candidates = [None, "", "a", "a"]
    dfs = [
        spark.createDataFrame(zip(names), "name string")
        for names in (queries, candidates)
    ]
    assert_rows(
        nearest_names(*dfs, max_direct), [("", "", 0), ("xy", "", 2), ("xya", "a", 2)]
    )
    assert nearest_names(dfs[0], dfs[1].limit(0), max_direct).isEmpty()


@pytest.mark.parametrize(
    ("prefix", "n_own", "rows_per_name"),
    [
        ("", 30, 3),
        ("the royal college of ", 30, 5),
        ("the royal college of arts, site ", 4, 35),
    ],
)
def test_signature_count_per_name_is_bounded(
    spark, monkeypatch, prefix, n_own, rows_per_name
):
    captured_dfs = []
    with_remainders = spelling._with_remainders

    def with_remainders_spy(signatures):
        captured_dfs.append(with_remainders(signatures))
        return captured_dfs[-1]

    monkeypatch.setattr(spelling, "_with_remainders", with_remainders_spy)
    rng = random.Random(6)
    candidates = [
        prefix + "".join(rng.choices(ascii_lowercase, k=n_own)) for _ in range(500)
    ]
    queries = [f"{candidates[0]}x"]
    dfs = (
        spark.createDataFrame(zip(names), "name string")
        for names in (queries, candidates)
    )
    assert_rows(nearest_names(*dfs), [(queries[0], candidates[0], 1)])
    assert sum(df.count() for df in captured_dfs) // len(candidates) <= rows_per_name


def test_unmatched_schools_get_nearest_candidate_or_null(spark, tmp_path):
    rng = random.Random(4)
    candidates = [
        f"the royal and ancient college of applied arts and sciences {n}"
        for n in range(60)
    ]
    ranked_names = [
        with_typos(rng, rng.choice(candidates), rng.randrange(5)) for _ in range(60)
    ]
    ranked_names += [f" {name.upper()}" for name in ranked_names[:20]] + ["", None]
    counts = Counter(
        key for name in ranked_names if (key := (name or "").strip(" ").lower())
    )
    expected = []
    for name in counts.keys() - set(candidates):
        n_edits, nearest = min(
            (edit_distance(name, other), other) for other in candidates
        )
        suggestion = (nearest, n_edits) if n_edits <= 2 else (None, None)
        expected.append((name, counts[name], *suggestion))
    tables = {
        "award_rankings": [{"university_name": name} for name in ranked_names],
        "school_countries": [{"school_name": name.title()} for name in candidates * 2],
    }
    assert_rows(
        unmatched_school_suggestions(spark, write_test_datasets(tmp_path, tables)),
        expected,
    )


@pytest.fixture(params=["small", "large"])
def any_graph_size(request):
    """Run a test against both the single-task and the distributed graph code paths."""
    if request.param == "large":
        request.getfixturevalue("with_small_tasks")
        request.getfixturevalue("without_broadcasts")


def test_spellings_one_edit_apart_are_clustered_transitively(
    spark, tmp_path, any_graph_size
):
    rng, spellings = random.Random(2), ["ab", "ba", "q", "", " ", None]
    for _ in range(25):
        name = "".join(rng.choices(LETTERS, k=rng.choice([4, 9, 30])))
        for _ in range(rng.randrange(14)):
            name = with_typos(rng, name, rng.choice([1, 1, 1, 2]))
            spellings += [name, f" {name.upper()}"][: rng.randint(1, 2)]
    counts = Counter(
        key for name in spellings if (key := (name or "").strip(" ").lower())
    )
    edges = [
        (a, b) for a in counts for b in counts if a < b and edit_distance(a, b) == 1
    ]
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
        )
        for cluster in expected_components(counts, edges)
        for name in cluster
    ]
    tables = {
        "impact_rankings": [{"institution": name} for name in spellings[::2]],
        "school_countries": [{"school_name": name} for name in spellings[1::2]],
    }
    assert_rows(
        school_spelling_clusters(spark, write_test_datasets(tmp_path, tables)), expected
    )


def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, any_task_size
):
    edges = [(i, i + 1) for i in range(150)] + [(200, i) for i in range(200, 300)]
    nodes = [*range(151), *range(200, 300), 999]
    components_df = with_connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
    )
    members = defaultdict(set)
    for node, component in components_df.collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == expected_components(nodes, edges)


@pytest.mark.parametrize("links", [[], [(0, 1), (1, 2), (4, 3), (5, 5)]])
def test_connected_components_avoids_global_group_by_on_small_graph(
    spark, monkeypatch, links
):
    nodes_df = spark.range(7).toDF("node")
    original_group_by = type(nodes_df).groupBy

    def checked_group_by(df, *cols):
        assert cols
        return original_group_by(df, *cols)

    monkeypatch.setattr(type(nodes_df), "groupBy", checked_group_by)
    components_df = with_connected_components(
        nodes_df, spark.createDataFrame(links, "a bigint, b bigint")
    )
    members = defaultdict(set)
    for node, component in components_df.collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == expected_components(range(7), links)


@pytest.mark.parametrize("length", [0, 3, 4, 40])
def test_resolve_pointer_chains_finds_roots_and_flags_cycles(spark, length):
    chain = [(f"n{i + 1}", f"n{i}") for i in range(length)]
    cycles = [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("x", "y"), ("y", "x")]
    resolved_df = resolve_pointer_chains(
        spark.createDataFrame(chain + cycles, "node string, target string")
    )
    expected_chain = [(f"n{i}", "n0", i, False) for i in range(1, length + 1)]
    assert_rows(
        resolved_df, expected_chain + [(node, None, None, True) for node, _ in cycles]
    )


def test_identity_resolution_merges_variants_but_not_similarly_named_schools(
    spark, tmp_path
):
    # Synthetic school names with intentional misspellings.
    typos = ["Universty of Østby", "Unversty of Østby"]
    variants = ["THE UNIV. OF ØSTBY ", "University of Ostby", *typos]
    tables = {
        "impact_rankings": [
            {"institution": "University of Østby", "country": "Old Ara"}
        ]
        * 4
        + [{"institution": "University of Astby", "country": "Bel"}] * 3,
        "award_rankings": [{"university_name": name} for name in [*variants, "", None]],
        "school_countries": [{"school_name": "University of Østby", "country": "Dun"}],
        "school_profiles": [{"university_name": "Cod College"}],
        "country_aliases": [
            {"alias_name": "Old Ara", "country": "Ara Union"},
            {"alias_name": "Ara Union", "country": "Ara"},
        ],
    }
    resolved_df = school_identity_resolution(
        spark, write_test_datasets(tmp_path, tables)
    )
    assert resolved_df.select("school_id").distinct().count() == 3
    assert_rows(
        resolved_df.drop("school_id"),
        [
            ("University of Østby", 5, "University of Østby", 5, "ara", 2),
            *[(name, 1, "University of Østby", 5, "ara", 2) for name in variants],
            ("University of Astby", 3, "University of Astby", 1, "bel", 1),
            ("Cod College", 1, "Cod College", 1, None, 0),
        ],
    )


def test_scorecard_joins_rankings_across_name_variants(spark, tmp_path):
    # Synthetic spelling variants of one school name.
    canonical = "University of Éabury"
    variants = ("The Univ. of Eabury", "UNIVERSITY OF ÉABURRY")
    impact = [
        (canonical, 2010, 50.0),
        (canonical, 2010, 55.0),
        (canonical, 2011, 60.0),
        (" ", 2010, 1.0),
    ]
    tables = {
        "impact_rankings": [
            {"institution": name, "country": "Ara", "year": year, "score": score}
            for name, year, score in impact
        ],
        "award_rankings": [
            {"university_name": variants[0], "year": 2010, "total_score": 20.0}
        ],
        "teaching_rankings": [
            {"university_name": name, "year": 2010, "total_score": 30.0}
            for name in (variants[1], "Cod College", None)
        ],
    }
    scorecard_df = school_scorecard(
        spark, write_test_datasets(tmp_path / "in", tables), str(tmp_path)
    )
    assert scorecard_df.select("school_id").distinct().count() == 2
    assert_rows(
        scorecard_df.drop("school_id"),
        [
            (canonical, "ara", 2010, 20.0, 55.0, 30.0),
            (canonical, "ara", 2011, None, 60.0, None),
            ("Cod College", None, 2010, None, None, 30.0),
        ],
    )


def test_similarly_named_schools_keep_distinct_ids_and_variants(
    spark, tmp_path, any_graph_size
):
    # Synthetic school names with intentional misspellings.
    names = [f"University of Lyon {i}" for i in (1, 2, 3)] + ["Paris II", "Paris III"]
    names += ["Technical School of Aberg", "Technical School of Oberg"]
    spellings = {name: (name, name.replace("i", "", 1), name.upper()) for name in names}
    impact = [
        {
            "institution": variants[year == 2008],
            "country": "Ara",
            "year": year,
            "score": 50.0 + i,
        }
        for i, variants in enumerate(spellings.values())
        for year in range(2005, 2016)
    ]
    awards = [
        {"university_name": variants[2], "year": 2010}
        for variants in spellings.values()
    ]
    data_dir = write_test_datasets(
        tmp_path / "in", {"impact_rankings": impact, "award_rankings": awards}
    )
    scorecard_df = school_scorecard(spark, data_dir, str(tmp_path))
    expected = [(name, 50.0 + i) for i, name in enumerate(names)] * 11
    assert_rows(scorecard_df.select("school_name", "impact_score"), expected)
    assert scorecard_df.select("school_id").distinct().count() == len(names)


def test_school_id_is_stable_when_later_editions_are_added(spark, tmp_path):
    def write_and_resolve(name, years):
        rows = [{"institution": name, "year": year} for year in years]
        data_dir = write_test_datasets(tmp_path, {"impact_rankings": rows})
        resolved_df = school_identity_resolution(spark, data_dir)
        return set(resolved_df.select("school_id", "school_name").collect())

    ((first_id, _),) = write_and_resolve("Cod College", [2005])
    assert write_and_resolve("Cod Collage", [2006, 2007]) == {(first_id, "Cod Collage")}


def test_identity_resolution_plan_has_one_shuffle_and_scores_have_no_string_columns(
    spark, tmp_path, monkeypatch
):
    # Synthetic spelling variants of one school name.
    variants = [("Cod College", "Bel"), ("Cod Collage", "Ara"), ("Cod Collage", None)]
    rows = [
        {"institution": n, "country": c, "year": 2010, "score": 5.0}
        for n, c in variants
    ]
    captured_dfs = {}

    def spy_on(name):
        step = getattr(enrichment, name)
        monkeypatch.setattr(
            enrichment, name, lambda *args: captured_dfs.setdefault(name, step(*args))
        )

    spy_on("school_identity_resolution")
    spy_on("best_scores")
    data_dir = write_test_datasets(tmp_path / "in", {"impact_rankings": rows})
    scorecard_df = school_scorecard(spark, data_dir, str(tmp_path))
    assert_rows(
        scorecard_df.drop("school_id"), [("Cod Collage", "ara", 2010, None, 5.0, None)]
    )
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_physical_plan(captured_dfs["school_identity_resolution"]),
            )
        )
        == 1
    )
    assert "string" not in dict(captured_dfs["best_scores"].dtypes).values()


def test_key_hasher_retries_with_new_salt_on_collision(spark, monkeypatch):
    original_hash = keys._salted_hash
    monkeypatch.setattr(
        keys,
        "_salted_hash",
        lambda salt, text: F.length(text) if salt == 1 else original_hash(salt, text),
    )
    names_df = spark.createDataFrame([("ab",), ("ab",), ("cd",), ("e",)], "name string")
    assert (
        names_df.select(keys.build_key_hasher(names_df, ["name"])("name"))
        .distinct()
        .count()
        == 3
    )
