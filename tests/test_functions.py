"""Tests for column expressions: missing values, number and CSV parsing, and holdout splits."""

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from gapwright.functions import csv_text, text
from gapwright.functions.missing import (
    MissingKind,
    finite_or_null,
    is_finite,
    is_missing,
)
from gapwright.functions.splits import is_held_out


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


@pytest.mark.parametrize(
    ("kinds", "texts", "numbers"),
    [
        (MissingKind.NULL, [0], [0]),
        (MissingKind.GAP, [0], [0, 1]),
        (MissingKind.EMPTY, [1], []),
        (MissingKind.BLANK, [2], []),
        (MissingKind.ANY, [0, 1, 2], [0, 1]),
    ],
)
def test_missing_kinds_apply_only_to_compatible_types(spark, kinds, texts, numbers):
    rows = [(None, None), ("", math.nan), ("  ", math.inf), ("NaN", 0.0), ("\t", -1.0)]
    df = spark.createDataFrame(rows, "s string, d double")
    for column, expected in (("s", texts), ("d", numbers)):
        flags = [row[0] for row in df.select(is_missing(df, column, kinds)).collect()]
        assert flags == [i in expected for i in range(len(rows))]


def test_finite_excludes_null_nan_and_infinities(spark):
    values = [None, math.nan, math.inf, -math.inf, 1.7e308, -2.0]
    assert (
        evaluate(spark, lambda _: is_finite("x"), values, "double")
        == [False] * 4 + [True] * 2
    )
    assert (
        evaluate(spark, lambda _: finite_or_null("x"), values, "double")
        == [None] * 4 + values[4:]
    )


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (text.name_key, {" ÉCOLE X ": "école x", "  ": None, "\tA": "\ta", None: None}),
        (
            text.loose_name_key,
            {"St Øst's – Écoles": "st ost s ecoles", "大学": "大学", "--": None},
        ),
        (
            text.loose_name_key,
            {"E\N{COMBINING ACUTE ACCENT}a\N{NO-BREAK SPACE}b": "ea b"},
        ),
        (
            text.plain_number,
            {" -3.5 ": -3.5, "1e3": None, "1.": None, "7\n": None, "٣": None},
        ),
        (
            text.printed_points,
            {"51.9": 51.9, "-": None, "-1": None, "1234567890": None},
        ),
        (text.printed_count, {"15,434": 15434, " 7 ": 7, ", 5": None, "n/a": None}),
        (text.printed_percent, {"13%": 13.0, "2.5%": 2.5, "%": None, "13": None}),
        (
            text.ratio_first_part,
            {"52 : 48": 52, "52:48:00": 52, "52:48:01": None, "-": None},
        ),
        (
            lambda x: text.parse_rank_range(x)[0],
            {"=39": 39, "201–250": 201, "=1-2": None},
        ),
        (
            lambda x: text.parse_rank_range(x)[1],
            {"17": 17, "201-250": 250, "unranked": None},
        ),
    ],
)
def test_text_parsers_require_full_match(spark, read, expected):
    assert evaluate(spark, read, expected) == list(expected.values())


def test_csv_fields_round_trip_csv_writer_output(spark):
    rng = random.Random(3)
    rows = [
        [
            "".join(rng.choices('a," é$\\', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ]
    rows.append(['",' * 50_000, "x"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert evaluate(spark, csv_text.fields, buffer.getvalue().splitlines()) == rows


def test_csv_fields_are_null_for_malformed_quoting(spark):
    # Synthetic records with malformed quoting.
    malformed = ['a"b,c', '"open,c', '"a"b,c', ' "a",c', 'a,"b""', '"']
    assert evaluate(spark, csv_text.fields, malformed) == [None] * len(malformed)


def test_csv_records_split_on_any_line_ending(spark):
    files = [
        "\N{BYTE ORDER MARK}\nh\ra\r\n\nb",
        "h\r\n",
        "h",
        "\N{BYTE ORDER MARK}",
        None,
    ]
    assert evaluate(spark, csv_text.records, files) == [
        ["h", "a", "b"],
        ["h"],
        ["h"],
        [],
        [],
    ]
    assert evaluate(spark, csv_text.record_end, files) == [
        "LF",
        "CRLF",
        None,
        None,
        None,
    ]


def test_split_depends_on_key_and_seed_but_not_partitioning(spark):
    def get_holdout_ids(df, **options):
        return {row.id for row in df.filter(is_held_out("id", **options)).collect()}

    keys = spark.range(10_000)
    assert get_holdout_ids(keys) == get_holdout_ids(keys.repartition(3))
    assert get_holdout_ids(keys) != get_holdout_ids(keys, seed=7)
    assert len(get_holdout_ids(keys)) == pytest.approx(2000, abs=200)
