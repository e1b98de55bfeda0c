"""Tests for the values and shuffle behaviour of per-country means gathered for a join."""

import math
import re

import pytest

from gapwright.plans import countries
from gapwright.plans.investment import attainment_vs_score
from gapwright.session import session_settings
from gapwright.settings import BROADCAST_BYTES, HOT_KEYS, ROWS_PER_TASK
from tests.comparing import assert_rows, get_physical_plan

VALUES_SCHEMA = "country string, series string, x double"


def compute_country_means(spark, rows):
    aliases = spark.createDataFrame(
        [("Old Ara", "Ara")], "alias_name string, country string"
    )
    df = spark.createDataFrame(rows, VALUES_SCHEMA)
    resolver = countries.CountryResolver(aliases)
    return resolver.means(df, "country", ["x"], ["series"], "n_rows", gather=True)


def test_attainment_values_are_shuffled_once(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(attainment_vs_score(spark, sample_dir))
    shuffled = re.findall(r"^\(\d+\) Exchange\n(Input .*)", plan, re.MULTILINE)
    assert (
        sum(
            "country_key" in columns and "series_name" in columns
            for columns in shuffled
        )
        == 1
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {HOT_KEYS.name: "0"}, {ROWS_PER_TASK.name: "1"}, {BROADCAST_BYTES.name: "0"}],
)
def test_gathered_means_include_duplicates_and_ignore_non_finite_values(
    spark, settings
):
    rows = [
        *[
            ("Ara", "a", 1.0),
            (" ARA", "a", 1.0),
            ("Old Ara", "a", 4.0),
            ("Ara", "a", math.inf),
        ],
        *[("Ara", "b", math.nan), ("Ara", "b", None), ("Ara", None, 5.0)],
        *[(None, "a", 9.0), (" ", "a", 9.0)],
        *[("Bel", "a", 0.1)] * 3,
        *[("Dun", "a", 0.1)] * 50,
    ]
    expected = [
        *[("ara", "a", 4, 2.0), ("ara", "b", 2, None), ("ara", None, 1, 5.0)],
        *[("bel", "a", 3, 0.1), ("dun", "a", 50, 0.1)],
    ]
    with session_settings(spark, settings):
        assert_rows(compute_country_means(spark, rows), expected, tolerance=0)
        assert_rows(compute_country_means(spark, []), [])


def test_skewed_country_is_aggregated_before_repartitioning(spark, monkeypatch):
    row_counts, original_spread = [], countries.spread

    def spy_spread(df, by):
        row_counts.append(df.count())
        return original_spread(df, by)

    monkeypatch.setattr(countries, "spread", spy_spread)
    rows = [("Bel", "a", 7.0), *[("Ara", "a", 1.0), ("Old Ara", "a", 2.0)] * 500]
    assert_rows(
        compute_country_means(spark, rows),
        [("ara", "a", 1000, 1.5), ("bel", "a", 1, 7.0)],
    )
    assert row_counts == [2]
