"""Tests for the pipeline stages on a corpus with injected defects. The email address is fake."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gapwright.storage.workspace import materialize, shared_folder
from tests.llm.made_up import (
    make_documents_df,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)

LONG_TEXT = generate_text(3, 60_000)
EDGE_CASE_ROWS = [
    (None, generate_text(9, 60), "web"),
    (1, None, "web"),
    (2, "", None),
    (3, LONG_TEXT, None),
    *2 * [(4, generate_text(4, 60), "web")],
    (5, generate_text(4, 60), "web"),
]


@pytest.fixture
def odd_docs(spark):
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "a.b": F.array(F.lit(1)),
        "Copies": F.lit(0),
    }
    return make_documents_df(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


def test_each_stage_processes_previous_stage_output(spark):
    texts = [f"{generate_text(n, 100)}\nAll rights reserved." for n in range(30)]
    texts[3] += "\nWrite to jo@example.org"
    texts += [
        texts[0],
        replace_random_words(texts[1], 1, 1),
        "spam " * 80,
        "too short",
        None,
    ]
    docs_df = make_documents_df(
        spark, [(n, text, "ab"[n % 2]) for n, text in enumerate(texts)]
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    filtered, deduplicated, pseudonymised, mixed, pieces = results

    assert sorted(row.doc_id for row in filtered) == list(range(32))
    assert sorted(row.doc_id for row in deduplicated) == list(range(30))
    assert [
        row.doc_id
        for row in pseudonymised
        if row.text != generate_text(row.doc_id, 100)
    ] == [3]
    assert not any("jo@example.org" in row.text for row in pseudonymised)
    n_before, n_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (pseudonymised, mixed)
    )
    assert abs(n_after - 1.5 * n_before) <= 1
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [0, 3, 4, 5, 6]),
        (corpus_pipeline.deduplicate, [1, 2, 3, 4]),
        (corpus_pipeline.pseudonymise, range(7)),
    ],
)
def test_cleaning_stage_leaves_retained_edge_case_rows_unchanged(
    spark, odd_docs, stage, kept
):
    input_rows = odd_docs.collect()
    result_df = stage(spark, odd_docs, "")
    assert result_df.dtypes == odd_docs.dtypes
    assert sorted(map(repr, result_df.collect())) == sorted(
        repr(input_rows[index]) for index in kept
    )


def test_mixing_deduplicates_rows_and_skips_empty_text_and_null_ids(spark, odd_docs):
    mixed_df = corpus_pipeline.mix_sources(spark, odd_docs, "")
    assert mixed_df.dtypes == odd_docs.dtypes
    # The small source is capped at twice its 120 words; the null source fills the 150% target.
    assert sorted(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    ) == [
        *[(3, 29_940), (3, 60_000)],
        *[(4, 60), (4, 60), (5, 60), (5, 60)],
    ]


def test_packing_includes_all_tokens_of_edge_case_rows(spark, odd_docs):
    token_counts = Counter()
    for piece in corpus_pipeline.pack(spark, odd_docs, "").collect():
        token_counts[piece.doc_id, piece.example_id, piece.doc_tokens] += piece.length
    assert Counter(doc_id for doc_id, _, _ in token_counts) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        n_packed == n_tokens for (_, _, n_tokens), n_packed in token_counts.items()
    )
    assert {doc_id for doc_id, _, n_tokens in token_counts if n_tokens == 1} == {1, 2}


def test_pipeline_handles_empty_corpus_and_removes_intermediate_tables(spark, tmp_path):
    def list_scratch_tables():
        return set(Path(shared_folder(spark)).glob("scratch-*/*"))

    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    tables_before = list_scratch_tables()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert len(list_scratch_tables() - tables_before) == 1


def test_deduplication_leaves_only_dropped_ids_on_disk(spark):
    def list_scratch_tables():
        return set(Path(shared_folder(spark)).glob("scratch-*/*"))

    docs_df = documents(
        spark,
        [
            generate_text(1, 100),
            replace_random_words(generate_text(1, 100), 1, 1),
            generate_text(2, 100),
        ],
    )
    tables_before = list_scratch_tables()
    deduplicated_df = corpus_pipeline.deduplicate(spark, docs_df, "")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    scratch_contents = [
        spark.read.parquet(str(table)).collect()
        for table in list_scratch_tables() - tables_before
    ]
    assert scratch_contents == [[(1,)]]
