"""Tests for formatting and parsing conversations. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gapwright.llm.chat import (
    ChatTemplate,
    audit_formatted,
    format_conversations,
    parse_turns,
)
from gapwright.session import session_settings
from gapwright.storage.workspace import create_literal_df
from tests.comparing import assert_rows
from tests.llm.made_up import with_conflicting_columns

TEXT_FRAGMENTS = [
    "\\",
    "</turn>",
    "<turn>",
    "<|im_end|>",
    "<",
    "/turn>",
    "\n",
    "␛",
    "é😀",
    " ok",
    "$1",
]


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn int, role string, text string"
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def expected_digests(rows):
    def sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        )

    for conv_id, turns in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        yield conv_id, len(turns), next(digests), len(assistant_text), next(digests)


def test_formats_conversation_with_template(spark):
    rows = [(1, 1, "assistant", "é </turn> \\"), (1, 0, "user", "Hi")]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.text == "<turn>user\nHi</turn>\n<turn>assistant\né <\\/turn> \\\\</turn>\n"
    )
    assert [row.text.encode()[start:end].decode() for start, end in row.loss_spans] == [
        "é <\\/turn> \\\\"
    ]
    assert row.part is None


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>", "␛")]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(2)

    def random_text():
        return rng.choice(
            [None, "", *("".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in (1, 3, 9))]
        )

    conv_ids = [None, 0, 0, 0, 0, 0, 0, *range(30)]
    rows = [
        (
            *map(
                rng.choice,
                (conv_ids, [None, *range(-3, 25)], ["assistant", random_text()]),
            ),
            random_text(),
        )
        for _ in range(300)
    ]
    rows += 25 * rows[:1] + [(99, 0, "assistant", "é\\</turn>" * 100_000)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        formatted_df = format_conversations(
            make_turns_df(spark, rows), template, max_turns=10
        )
        assert_rows(
            audit_formatted(formatted_df, template).drop("formatted_chars"),
            expected_digests(rows),
        )
    parsed_rows = formatted_df.withColumn(
        "turns", parse_turns(formatted_df.text, template)
    ).collect()
    assert all(
        len(row.turns) == row.text.count(template.opener) <= 10 for row in parsed_rows
    )


@pytest.mark.parametrize(
    ("conv_id", "n_numbers", "n_texts"), [(None, 3, 600), (7, 1, 1)]
)
def test_skewed_conversation_is_split_across_partitions_despite_tied_turns(
    spark, conv_id, n_numbers, n_texts
):
    rows = [
        (conv_id, n % n_numbers, "assistant", f"reply {n % n_texts}")
        for n in range(600)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = format_conversations(make_turns_df(spark, rows), max_turns=10)
        turn_counts_df = formatted_df.select(
            F.spark_partition_id(), F.size(parse_turns(formatted_df.text))
        )
        turns_per_partition = [
            n
            for _, n in turn_counts_df.toDF("task", "n")
            .groupBy("task")
            .sum("n")
            .collect()
        ]
        assert (
            sum(turns_per_partition) == len(rows)
            and max(turns_per_partition) <= len(rows) / 4
        )
        assert_rows(
            audit_formatted(formatted_df).drop("formatted_chars"),
            expected_digests(rows),
        )


def test_empty_input_returns_no_conversations(spark):
    assert audit_formatted(format_conversations(make_turns_df(spark, []))).count() == 0


@pytest.mark.parametrize(
    "fields", [("###", "</s>"), ("<a>", "<a>b"), ("<a>", "</a>", "/"), ("<", ">>")]
)
def test_rejects_ambiguous_template(fields):
    with pytest.raises(ValueError):
        ChatTemplate(*fields)
