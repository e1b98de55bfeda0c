"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gapwright.llm.queries import repeated_passages
from gapwright.llm.suffix_dedup import remove_repeated_words, remove_repeated_bytes
from gapwright.llm.suffix_sort import multikey_quicksort
from tests.comparing import assert_rows
from tests.llm.made_up import (
    make_documents_df,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)


def brute_force(texts, window):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    for text in encoded_texts:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                mask[i : i + window] = b"x" * window
        remaining = b"".join(
            text[slice(*match.span())] for match in re.finditer(b"\0+", mask)
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], remaining


def duplicate_word_masks(texts, window):
    """Yield a mask for each text: ``x`` for words in a duplicated window, a zero byte otherwise."""
    tokenized_texts = [tuple((text or "").encode().lower().split()) for text in texts]
    counts = Counter(
        words[i : i + window]
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for words in tokenized_texts:
        mask = bytearray(len(words))
        for i in range(len(words) - window + 1):
            if counts[words[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        yield mask


def assert_exact(spark, texts, window, bucket_suffixes):
    results = remove_repeated_bytes(
        documents(spark, texts), window, bucket_suffixes
    ).collect()
    actual = [
        ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in sorted(results)
    ]
    assert actual == list(brute_force(texts, window))


def assert_exact_in_words(spark, texts, window, bucket_suffixes):
    results = remove_repeated_words(
        documents(spark, texts), window, bucket_suffixes
    ).collect()
    for row, text, mask in zip(
        sorted(results), texts, duplicate_word_masks(texts, window), strict=True
    ):
        assert list(map(tuple, row.removed)) == [
            match.span() for match in re.finditer(b"x+", mask)
        ]
        assert split_words(row.text) == [
            word
            for word, is_duplicate in zip(split_words(text), mask)
            if not is_duplicate
        ]


@pytest.mark.parametrize("depth", [0, 5, 24, 100])
def test_multikey_quicksort_sorts_suffixes_and_computes_lcp_array(depth):
    text = bytes(random.Random(depth).choices([1, 1, 1, 1, 200], k=400)) * 2
    suffix_array, lcp = multikey_quicksort(
        np.frombuffer(text, np.uint8), np.arange(len(text)), depth
    )
    suffixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert suffixes == sorted(suffixes) and sorted(suffix_array) == list(
        range(len(text))
    )
    common_prefixes = map(os.path.commonprefix, zip(suffixes, suffixes[1:]))
    assert lcp[1:].tolist() == list(map(len, common_prefixes))


@pytest.mark.parametrize("window", [8, 21, 64])
def test_byte_dedup_finds_overlapping_duplicates_across_buckets(spark, window):
    rng = random.Random(window)
    fragments = [generate_text(n, 1 + window // 20) for n in range(12)] + [
        "\0",
        "é",
        "ab" * 20,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(60)]
    assert_exact(spark, texts, window, bucket_suffixes=2000 // window)


def test_byte_dedup_handles_frequent_passages_and_edge_cases(spark):
    passage = generate_text(0, 200).replace("é", "e")
    long_text = generate_text(1, 60_000)
    texts = [
        f"{generate_text(10 + n, 40)}{passage[: 390 + n % 20]}{generate_text(90 + n, 40)}"
        for n in range(60)
    ]
    texts += [
        None,
        "",
        "z" * 400,
        "y" * 401,
        "né " * 5000,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    texts += (
        [passage[500:899]] * 2
        + [passage[800:1200]] * 5
        + [passage[450:700], passage[700:950]]
    )
    assert_exact(spark, texts, 400, bucket_suffixes=150)


def test_byte_dedup_returns_unique_ids_and_replaces_truncated_characters(spark):
    rows = [(1, "12345678é", None), (2, "12345678è", "a"), (None, "x", "a")]
    rows += 2 * [(3, "abcdefghij", "a")]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes=8
    ).select("doc_id", "text")
    assert_rows(result_df, [(1, "�"), (2, "�"), (3, "abcdefghij")])
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


@pytest.mark.parametrize("window", [1, 7, 50])
def test_word_dedup_finds_overlapping_duplicates_across_buckets(spark, window):
    rng = random.Random(window)
    fragments = [generate_text(n, 1 + window // 3) for n in range(8)] + [
        "\0",
        "É é",
        "ab AB " * 20,
    ]
    texts = [
        rng.choice(" \n\t").join(rng.choices(fragments, k=rng.randrange(25)))
        for _ in range(60)
    ]
    texts = [replace_random_words(text, n, 2) for n, text in enumerate(texts)]
    assert_exact_in_words(spark, texts, window, bucket_suffixes=1000 // window)


def test_word_dedup_handles_frequent_passages_and_edge_cases(spark):
    passage = split_words(generate_text(0, 200))
    long_text = generate_text(1, 60_000)
    shared_passages = (" ".join(passage[: 45 + n % 10]) for n in range(60))
    texts = [
        f"{generate_text(10 + n, 40)} {text} {generate_text(90 + n, 40)}"
        for n, text in enumerate(shared_passages)
    ]
    texts += [
        None,
        "",
        " \n",
        "z " * 50,
        "y " * 51,
        "né " * 5000,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    fragments = (
        [passage[60:109]] * 2 + [passage[150:]] * 5 + [passage[150:175], passage[175:]]
    )
    assert_exact_in_words(
        spark, texts + list(map(" ".join, fragments)), 50, bucket_suffixes=150
    )


def test_word_dedup_ignores_case_and_whitespace_and_preserves_remaining_text(spark):
    rows = [
        (1, " Up\tone two three\n\ndown  low\n", None),
        (2, "\nOne\nTWO  three on", "a"),
    ]
    rows += [(None, "a b c", "a"), (4, None, "a")] + 2 * [(3, "a b c", "a")]
    result_df = remove_repeated_words(
        make_documents_df(spark, rows), min_words=3
    ).select("doc_id", "text")
    assert_rows(
        result_df, [(1, " Up\tdown  low\n"), (2, "\non"), (3, "a b c"), (4, "")]
    )
    assert remove_repeated_words(documents(spark, [])).count() == 0


def test_sample_corpus_counts_and_hashes_match_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    sizes = [len(text.encode()) for text in docs["text"]]
    expected = [
        (
            doc_id,
            size,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, (spans, remaining) in zip(
            docs["doc_id"], sizes, brute_force(docs["text"], 400)
        )
    ]
    n_repeated = [mask.count(b"x") for mask in duplicate_word_masks(docs["text"], 50)]
    expected = [(*row, n_words) for row, n_words in zip(expected, n_repeated)]
    assert_rows(repeated_passages(spark, sample_dir), expected)


def test_fifty_word_duplicates_are_reported_even_below_byte_threshold(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{n}w{i}" for i in range(n)) for n in (50, 49)
    )
    texts = [
        f"a {at_threshold} b",
        f"c {at_threshold} d",
        f"e {below_threshold} f",
        f"g {below_threshold} h",
        generate_text(0, 200),
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(text),
            0,
            0,
            hashlib.sha256(text).hexdigest(),
            50 if doc_id < 2 else 0,
        )
        for doc_id, text in enumerate(encoded_texts)
    ]
    assert_rows(repeated_passages(spark, str(tmp_path)), expected)
