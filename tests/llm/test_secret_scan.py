"""Tests for secret scanning against a Python regex reference and on held-out tokens.

All keys, tokens and passwords in this file are synthetic test data.
"""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest

from gapwright.llm.queries import secret_spans
from gapwright.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from gapwright.storage.workspace import create_literal_df
from tests.comparing import get_physical_plan
from tests.llm.made_up import make_documents_df, documents, generate_text

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
)


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(spark, (generate_text(n, 50) for n in range(200)))
    return RandomnessModel.train(generate_labelled_samples(corpus_df))


def test_pattern_spans_match_reference_on_edge_cases(spark, model):
    texts = [
        None,
        "",
        f"😀é token = \"{'ab12' * 7}\" and API_KEY:'AKIA{'Q7' * 8}' passwd=short",
        "token:token:abcdefgh secret=token=abcdef ſecret=abcdefgh",
        f"{'f' * 23} {'f' * 24} AKIA{'A' * 15} xAKIAAKIA{'Z' * 12}",
        f"é password={'0' * 30}\n" * 3000,
    ]
    rows = [(None, text, None) for text in 2 * texts]
    scanned_df = find_secrets(
        make_documents_df(spark, rows).withColumnRenamed("kept", "secrets"), model
    )
    results = scanned_df.collect()
    assert [row.text for row in results] == 2 * texts
    for row in results:
        assert [tuple(s) for s in row.secrets if s.kind != "random"] == pattern_spans(
            row.text
        )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scanned_df))


def test_assignment_span_includes_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    text = f"é passwd = short token: '{'a' * 24}'"
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = secret_spans(spark, str(tmp_path)).collect()
    assert row.spans == "assign:17:49,hex:25:49"
    assert row[1:5] == (1, 0, 1, hashlib.sha256(row.spans.encode()).hexdigest())


def test_distinguishes_random_tokens_from_identifiers(spark, model):
    rng = random.Random(1)
    base32 = string.ascii_uppercase + "234567"
    alphabets = (string.ascii_letters + string.digits, "ABCDEF0123456789", base32)
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = [
        "AbstractSingletonProxyFactoryBean",
        "calculate_monthly_interest_rate",
        "MAXIMUM_CONNECTION_RETRY_COUNT",
        "src/main/resources/templates",
        "internationalization-guide-2024",
        "onBeforeUnloadEventListener",
    ]
    docs_df = documents(spark, (f"é {token}." for token in keys + identifiers))
    results = find_secrets(docs_df, model).collect()
    detections = [[tuple(span) for span in row.secrets] for row in results]
    assert detections[: len(keys)].count([("random", 2, 34)]) >= 0.95 * len(keys)
    assert not any(detections[len(keys) :])


def test_markov_chains_use_smoothed_counts_from_labelled_samples(spark):
    rows = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    trained_model = RandomnessModel.train(
        create_literal_df(spark, rows, "token string, is_random boolean")
    )
    tokens_df = create_literal_df(spark, [("abab",), ("aaaa",)], "token string")
    random_score, non_random_score = (
        row[0]
        for row in tokens_df.select(trained_model.score(tokens_df.token)).collect()
    )
    assert random_score > 0 > non_random_score


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_df = documents(spark, [])
    empty_model = RandomnessModel.train(generate_labelled_samples(empty_df))
    assert not any(empty_model.log_ratios)
    assert find_secrets(empty_df, empty_model).count() == 0


def test_sample_corpus_counts_and_hashes_match_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(docs["doc_id"], docs["text"]))
    for row in secret_spans(spark, sample_dir).collect():
        spans = pattern_spans(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert list(row[1:4]) == [
            sum(s[0] == rule[0] for s in spans) for rule in REFERENCE_PATTERNS
        ]
    assert not texts
