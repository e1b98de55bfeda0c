"""Tests for document statistics (against a brute-force reference) and per-host boilerplate removal."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from gapwright.llm.quality_rules import (
    QualityRules,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.made_up import make_documents_df, documents, generate_text, split_words

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(5)
    fragments = ["a", "b", "é😀", "#|", " ", " ", " ", "\n", "\n", "\r", "\x0b", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)]
    texts += [
        None,
        "",
        " \n\n ",
        "a a",
        "a a a",
        "a a a a",
        generate_text(1, 49),
        *2 * [generate_text(1, 50)],
    ]
    texts += [f"{generate_text(2, 30_000)}\n" * 2 + generate_text(3, 60_000)]
    evaluated_df = evaluate_quality_rules(
        make_documents_df(spark, [(None, text, None) for text in texts])
    )
    assert_rows(
        evaluated_df.select("document.text", *STATISTICS),
        [(t, *statistics(t)) for t in texts],
    )


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(
    spark, without_broadcasts
):
    footer = generate_text(0, 60)
    rows = [
        (n, f"{generate_text(n, 60)}\n\nPage {n}  of\t9 \n{footer}", None)
        for n in range(1, 6)
    ]
    rows += [(6, f"PAGE 77 OF 100\n{footer}\n{generate_text(6, 20)}", None)]
    other_host_rows = [
        (n, f"{generate_text(n, 60)}\n{footer}", "other") for n in range(10, 14)
    ]
    duplicates = [(n, generate_text(20, 60), "other") for n in range(20, 40)]
    docs_df = make_documents_df(spark, rows + other_host_rows + duplicates).withColumn(
        "n_chars", F.lit(0)
    )
    filtered_df = filter_by_quality_rules(docs_df)
    expected = [(n, generate_text(n, 60) + "\n") for n in range(1, 6)] + [
        r[:2] for r in other_host_rows + duplicates
    ]
    assert filtered_df.dtypes == docs_df.dtypes
    result_df = filtered_df.select("doc_id", "text", "n_chars", "kept")
    assert_rows(
        result_df, [(doc_id, text, len(text), "theirs") for doc_id, text in expected]
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(filtered_df))


def test_line_is_removed_only_above_frequency_threshold(spark):
    texts = [
        generate_text(n, 60) + "\nrare" * (n < 5) + "\ncommon" * (n < 6)
        for n in range(50)
    ]
    evaluated_df = evaluate_quality_rules(
        documents(spark, texts), rules=QualityRules(max_line_texts=5)
    )
    assert_rows(
        evaluated_df.select("clean_text"),
        [(text.replace("\ncommon", ""),) for text in texts],
    )


def test_line_frequency_threshold_is_independent_of_host_size(spark, any_lookup_size):
    frequent_line = generate_text(10, 60)
    rare_line = generate_text(11, 60)
    texts = [
        f"{generate_text(n, 10)}\n{frequent_line if n < 5 else rare_line}"
        for n in range(9)
    ]
    rows = [
        (n, text, host)
        for n, text in enumerate(texts)
        for host in ("small", "large", None)
    ]
    expected = [
        (n, host, n >= 5, text if n >= 5 else generate_text(n, 10))
        for n, text, host in rows
    ]
    rows += [
        (0, texts[0], "lone"),
        *((n, generate_text(n, 4), "large") for n in range(100, 6100)),
    ]
    evaluated_df = evaluate_quality_rules(make_documents_df(spark, rows)).filter(
        "document.doc_id < 100"
    )
    result_df = evaluated_df.select(
        "document.doc_id", "document.source", "kept", "clean_text"
    )
    assert_rows(result_df, [*expected, (0, "lone", True, texts[0])])


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality_rules(documents(spark, [])).count() == 0
