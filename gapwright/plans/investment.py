"""Reports relating countries' spending and attainment to their university scores.

Both sides are aggregated to per-country means before joining, so countries are weighted equally.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.missing import is_finite
from gapwright.models.panel import fit_panel_regression
from gapwright.operators.correlation import correlate
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import unpivot_finite_values, column_name_to_year
from gapwright.operators.series import latest_non_null
from gapwright.plans.countries import CountryResolver
from gapwright.plans.rules import (
    ALL_PAYERS,
    DEGREE_SERIES,
    TERTIARY_LEVEL,
    with_trimmed_key,
)
from gapwright.sources.catalog import (
    ATTAINMENT,
    ATTAINMENT_YEARS,
    COUNTRY_ALIASES,
    EXPENDITURE,
    EXPENDITURE_YEARS,
    IMPACT_RANKINGS,
    TEACHING_RANKINGS,
)
from gapwright.sources.datasets import load

SPENDING_TYPE_COLUMNS = ("institute_type", "direct_expenditure_type")

# Row counts for a country's two means, used to bound the rounding error of each.
_ROW_COUNT_COLUMNS = ("n_figures", "n_scores")


def expenditure_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress countries' mean impact score on their spending, per spending type and year."""
    spending, scores = _spending_and_scores(spark, data_dir)
    same_year_scores = scores.filter(F.col("edition").isin(*EXPENDITURE_YEARS.values()))
    score_lookup = Lookup(
        same_year_scores.withColumnRenamed("edition", "year"), ["country_key", "year"]
    )
    pairs = score_lookup.attach(spending).dropna(subset="score")
    fitted = correlate(
        pairs, "value", "score", [*SPENDING_TYPE_COLUMNS, "year"], _ROW_COUNT_COLUMNS
    )
    return fitted.withColumnRenamed("n_pairs", "n_countries")


def expenditure_lagged_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress countries' mean impact score on spending in the same year and each earlier year.

    Spending takes years to affect a ranking. lag_years is the edition year minus the spending year.
    """
    spending, scores = _spending_and_scores(spark, data_dir)
    lag = F.col("edition") - F.col("year")
    # Intentional fan-out: each spending value pairs with its country's same-year and later editions.
    pairs = spending.join(scores, "country_key").filter(
        F.col("edition") >= F.col("year")
    )
    group_cols = [*SPENDING_TYPE_COLUMNS, "year", "edition", "lag_years"]
    fitted = correlate(
        pairs.withColumn("lag_years", lag),
        "value",
        "score",
        group_cols,
        _ROW_COUNT_COLUMNS,
    )
    return fitted.withColumnRenamed("n_pairs", "n_countries")


def attainment_vs_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate countries' latest known attainment with their mean teaching score, per series."""
    resolver = CountryResolver(load(spark, data_dir, COUNTRY_ALIASES))
    entries = load(spark, data_dir, TEACHING_RANKINGS).filter(
        F.col("year").isNotNull() & is_finite("total_score")
    )
    scores = resolver.means(entries, "country", ["total_score"], ["year"], "n_scores")

    attainment = load(spark, data_dir, ATTAINMENT).filter(
        F.col("series_name").isNotNull()
    )
    years = list(ATTAINMENT_YEARS)
    series = resolver.means(
        attainment, "country_name", years, ["series_name"], "n_figures", gather=True
    )
    # Intentional fan-out: each series pairs with every edition for the same country.
    latest_value = latest_non_null(ATTAINMENT_YEARS, as_of=F.col("year"))
    pairs = series.join(scores, "country_key").withColumn("figure", latest_value)
    fitted = correlate(
        pairs, "figure", "total_score", ["series_name", "year"], _ROW_COUNT_COLUMNS
    )
    return fitted.filter(F.col("n_pairs") > 0).select(
        "series_name", "year", F.col("n_pairs").alias("n_countries"), "correlation"
    )


def investment_panel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress scores on tertiary spending and the degree share, with and without fixed effects.

    The 'within' model controls for country and year fixed effects.
    """
    spending, scores = _spending_and_scores(spark, data_dir)
    level, payer = map(F.col, SPENDING_TYPE_COLUMNS)
    tertiary = spending.filter((level == TERTIARY_LEVEL) & (payer == ALL_PAYERS))
    degrees = load(spark, data_dir, ATTAINMENT).filter(
        F.col("series_name") == DEGREE_SERIES
    )
    resolver = CountryResolver(load(spark, data_dir, COUNTRY_ALIASES))
    observations = (
        tertiary.withColumnRenamed("value", "spending")
        .join(scores.withColumnRenamed("edition", "year"), ["country_key", "year"])
        .join(
            resolver.means(degrees, "country_name", list(ATTAINMENT_YEARS)),
            "country_key",
        )
        .withColumn(
            "attainment", latest_non_null(ATTAINMENT_YEARS, as_of=F.col("year"))
        )
        .dropna(subset="attainment")
    )
    regressors = ["spending", "attainment"]
    years = list(EXPENDITURE_YEARS.values())
    fitted = fit_panel_regression(
        observations, "score", regressors, "country_key", "year", years
    )
    return fitted.withColumnRenamed("n_entities", "n_countries")


def _spending_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each country's mean spending (value) per type and year, and mean score per edition."""
    resolver = CountryResolver(load(spark, data_dir, COUNTRY_ALIASES))
    expenditure = with_trimmed_key(
        load(spark, data_dir, EXPENDITURE).dropna(subset=SPENDING_TYPE_COLUMNS)
    )
    years = list(EXPENDITURE_YEARS)
    means = resolver.means(
        expenditure, "country", years, SPENDING_TYPE_COLUMNS, "n_figures"
    )
    unpivoted = unpivot_finite_values(
        means, years, keep=["country_key", *SPENDING_TYPE_COLUMNS, "n_figures"]
    )
    entries = load(spark, data_dir, IMPACT_RANKINGS).withColumnRenamed(
        "year", "edition"
    )
    scored = entries.filter(is_finite("score"))
    scores = resolver.means(scored, "country", ["score"], ["edition"], "n_scores")
    return column_name_to_year(unpivoted, EXPENDITURE_YEARS), scores
