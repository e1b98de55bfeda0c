"""Tests that sequence packing includes every token exactly once and respects all limits."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gapwright.llm.packing import (
    PackingLimits,
    pack_bins,
    explode_pieces,
    pack_examples,
)
from gapwright.llm.queries import TOKENIZER, packed_pieces
from gapwright.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.made_up import make_documents_df, documents, generate_text


def expected_token_ids(texts, tokenizer_name=TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    rng = random.Random(8)
    fragments = [
        " ",
        " ",
        "\n",
        "\x1c",
        "\x85",
        "\xa0",
        "̌",
        "'s",
        "ΟΣ",
        "İ",
        "12",
        "a",
        "É",
    ]
    fragments += ["J", ".", ",", "<|endoftext|>", "<|ENDOFTEXT|>"]
    encoder = Encoder(resolve_tokenizer_path(name).read_text(), max_words=300)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(50)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected_token_ids(texts, name)


def test_dot_product_heuristic_pairs_complementary_items():
    demands = np.array([(7, 1), (7, 1), (3, 1), (3, 9), (3, 9)])
    bins = list(pack_bins(demands, np.array([10, 10])))
    assert sorted(map(sorted, bins)) == [[0, 3], [1, 4], [2]]


def test_edge_case_examples_round_trip_within_packing_limits(spark):
    limits = PackingLimits(max_tokens=100, max_segments=3, max_loss_tokens=40)
    rows = [
        (n, generate_text(n, n % 17), generate_text(-n, n % 11)) for n in range(1, 100)
    ]
    rows += [
        (None, None, None),
        (0, "", generate_text(1, 200)),
        (200, generate_text(2, 20_000), None),
    ]
    rows += 3 * rows[:1]
    examples_df = make_documents_df(spark, rows)
    packed_df = pack_examples(
        examples_df, resolve_tokenizer_path(TOKENIZER), limits, prompt="source"
    )
    pieces_by_example = defaultdict(list)
    for sequence in packed_df.collect():
        token_ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        offset = 0
        assert len(token_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert (
            len(sequence.pieces) <= 3
            and sum(piece.n_loss for piece in sequence.pieces) <= 40
        )
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            unpacked_piece = piece.start, token_ids[piece.offset : offset], piece.n_loss
            pieces_by_example[piece.example_id, piece.doc_id].append(unpacked_piece)
        assert offset == sequence.n_tokens
    actual = [
        (
            doc_id,
            [token_id for _, ids, _ in sorted(pieces) for token_id in ids],
            sum(n_loss for *_, n_loss in pieces),
        )
        for (_, doc_id), pieces in pieces_by_example.items()
    ]
    answers, prompts = (expected_token_ids([row[i] for row in rows]) for i in (1, 2))
    expected = [
        (row[0], [*p, *a, 2], len(a) + 1) for row, p, a in zip(rows, prompts, answers)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_example_and_sequence_ids_are_unique_across_pools_in_a_task(spark):
    docs_df = documents(spark, ["a b"] * 40_000)
    pieces = explode_pieces(
        pack_examples(docs_df, resolve_tokenizer_path(TOKENIZER))
    ).toPandas()
    assert (
        len(pieces) == pieces.example_id.nunique() == pieces.doc_id.nunique() == 40_000
    )
    assert not pieces.duplicated(["sequence_id", "offset"]).any()


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_examples(documents(spark, []), resolve_tokenizer_path(TOKENIZER)).count()
        == 0
    )


def test_sample_corpus_is_fully_packed_with_little_padding(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    tokens_by_doc = {
        doc.doc_id: [*token_ids, 2]
        for doc, token_ids in zip(docs, expected_token_ids(doc.text for doc in docs))
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(tokens_by_doc[piece.doc_id]),
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, tokens_by_doc.values()))
    assert n_tokens > 0.99 * 4096 * len({piece.sequence_id for piece in pieces})
