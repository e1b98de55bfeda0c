"""Tests for source mixing: word targets, scheduling and output documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from gapwright.llm.mixing import Mix, MixPlan, golden_ratio_stride
from gapwright.session import session_settings
from tests.comparing import get_physical_plan
from tests.llm.made_up import make_documents_df, documents, generate_text, split_words

PLAN = MixPlan(weights=(3, 1, 2), scale=1.5, max_epochs=2, block_words=16)
SIZES = {"B": [5] * 20, "a": [100] * 30, "empty": [0, 0], "é": [1000], None: [30] * 30}
# The mix has 7,500 words. "B" and "é" hit the epoch cap first, followed by the null source.
TARGETS = {"B": 200, "a": 3500, "empty": 0, "é": 2000, None: 1800}


@pytest.fixture(scope="module")
def rows():
    doc_sizes = [(source, size) for source, sizes in SIZES.items() for size in sizes]
    return [
        (n, generate_text(n, size) or None, source)
        for n, (source, size) in enumerate(doc_sizes)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return Mix(make_documents_df(spark, [*rows, rows[0], (None, "no id", "a")]), PLAN)


def test_sources_meet_targets_without_exceeding_max_epochs(mix, rows):
    usage_df = mix.account()
    words_by_source = Counter()
    usage_rows = usage_df.collect()
    assert sorted(row.doc_id for row in usage_rows) == list(range(len(rows)))
    for row in usage_rows:
        _, text, source = rows[row.doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(text)),
            sum(SIZES[source]),
        )
        assert row.target == pytest.approx(TARGETS[source])
        assert row.size <= row.taken <= 2 * row.size
        words_by_source[source] += row.taken
    assert words_by_source == TARGETS
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(usage_df)
    )


def test_blocks_are_full_and_sources_are_interleaved_proportionally(mix):
    source_by_slot, words_by_slot = {}, Counter()
    for piece in sorted(mix.pieces.collect(), key=lambda piece: piece[:2]):
        assert piece.offset == words_by_slot[piece.slot]
        words_by_slot[piece.slot] += piece.n_words
        assert source_by_slot.setdefault(piece.slot, piece.source) == piece.source
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert sum(
        n_words != PLAN.block_words for n_words in words_by_slot.values()
    ) <= len(TARGETS)
    for source in TARGETS:
        source_mask = np.array(
            [slot_source == source for slot_source in source_by_slot.values()]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_documents_are_repeated_and_truncated_as_scheduled_for_any_input_order(
    spark, mix, rows
):
    mixed_rows = mix.documents().collect()
    words_by_source = Counter()
    for row in mixed_rows:
        assert rows[row.doc_id][1].startswith(row.text) and row.epoch == "theirs"
        words_by_source[row.source] += len(split_words(row.text))
    assert words_by_source == Counter(TARGETS)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_rows = (
            Mix(make_documents_df(spark, rows[::-1]), PLAN).documents().collect()
        )
    assert Counter(rerun_rows) == Counter(mixed_rows)


def test_account_reports_first_slot_per_document(mix, rows):
    first_slots = {}
    for piece in sorted(mix.pieces.collect(), key=lambda piece: piece[:2]):
        first_slots.setdefault(piece.doc_id, piece.slot)
    actual = {row.doc_id: row.first_slot for row in mix.account().collect()}
    assert actual == {doc_id: first_slots.get(doc_id) for doc_id, _, _ in rows}


def test_documents_are_written_in_schedule_order(spark, mix, tmp_path):
    pieces = sorted(mix.pieces.collect(), key=lambda piece: piece[:2])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix.documents().write.parquet(str(tmp_path / "mix"))
    part_files = sorted((tmp_path / "mix").glob("part-*"))
    written_ids = [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ]
    assert written_ids == [piece.doc_id for piece in pieces if piece.first_word == 0]
    assert len(part_files) > 1


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_input_without_words_produces_empty_mix(spark, texts):
    usage_rows = Mix(documents(spark, texts), PLAN).account().collect()
    assert [row[1:] for row in usage_rows] == [(0, 0, 0.0, 0, None)] * len(texts)


def test_golden_ratio_stride_is_coprime_with_size():
    assert all(
        math.gcd(golden_ratio_stride(n), n) == 1
        for n in [*range(1, 300), 510510, 4 * 10**10]
    )
