"""Expenditure imputation and validation using the identity Combined = State + Household.

If two of the three values are known, the third can be derived without a model. If all three are
known, they can be validated. Conflicting values for a duplicate key are treated as missing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.functions.missing import finite_or_null
from gapwright.operators.fill import fill_missing
from gapwright.operators.lookup import Lookup
from gapwright.operators.reshape import alias_all
from gapwright.operators.series import is_decimal_shifted, row_median
from gapwright.plans.rules import has_expenditure_key, with_trimmed_key
from gapwright.sources.catalog import EXPENDITURE, EXPENDITURE_YEARS
from gapwright.sources.datasets import load

BUDGET_KEY = ("country", "institute_type")
PAYERS = ("State", "Household", "Combined")

# Maximum imbalance caused by rounding each of the three values to one decimal place.
ROUNDING_TOLERANCE = 0.15

# Sums are rounded to this many decimal places, which only removes floating-point noise.
_DECIMALS = 9


def expenditure_balance_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing expenditure values from the other two payers and add n_filled.

    Negative results indicate a bad input and are discarded. Inputs with a suspected decimal shift
    are also ignored, as are results that would look decimal-shifted in the target row.
    """
    expenditure = load(spark, data_dir, EXPENDITURE)
    expenditure = expenditure.withColumn("_typical", row_median(EXPENDITURE_YEARS))

    def null_if_shifted(value: Column) -> Column:
        return F.when(~is_decimal_shifted(value, F.col("_typical")), value)

    cleaned = expenditure.withColumns(
        {year: null_if_shifted(F.col(year)) for year in EXPENDITURE_YEARS}
    )
    budgets = Lookup(_pivot_budgets(cleaned), BUDGET_KEY)
    rows = budgets.attach(expenditure, on=list(map(F.trim, BUDGET_KEY)))
    payer = F.trim("direct_expenditure_type")

    def derive_value(column: str) -> Column:
        state, household, combined = _figures(column).values()
        value = (
            F.when(payer == "State", combined - household)
            .when(payer == "Household", combined - state)
            .when(payer == "Combined", state + household)
        )
        return F.when(value >= 0, F.round(value, _DECIMALS))

    derived = rows.withColumns(
        {f"_{year}": derive_value(year) for year in EXPENDITURE_YEARS}
    )
    filled = fill_missing(
        derived,
        {year: null_if_shifted(F.col(f"_{year}")) for year in EXPENDITURE_YEARS},
    )
    return filled.select(*EXPENDITURE.columns, "n_filled")


def expenditure_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years where Combined differs from State + Household beyond rounding tolerance."""
    year_structs = (
        F.struct(F.lit(year).alias("year"), *alias_all(_figures(column)))
        for column, year in EXPENDITURE_YEARS.items()
    )
    budgets = _pivot_budgets(load(spark, data_dir, EXPENDITURE))
    imbalance = F.col("combined") - F.col("state") - F.col("household")
    return (
        budgets.select(*BUDGET_KEY, F.inline(F.array(*year_structs)))
        .filter(F.abs(imbalance) > ROUNDING_TOLERANCE)
        .withColumn("imbalance", F.round(imbalance, _DECIMALS))
    )


def _pivot_budgets(expenditure: DataFrame) -> DataFrame:
    """Pivot to one row per country and education level, with a column for each year and payer."""

    def unique_value_or_null(column: str, payer: str) -> Column:
        value = F.when(
            F.col("direct_expenditure_type") == payer, finite_or_null(column)
        )
        return F.when(F.min(value) == F.max(value), F.min(value)).alias(
            f"{column}_{payer}"
        )

    keyed = with_trimmed_key(expenditure.filter(has_expenditure_key()))
    aggs = (
        unique_value_or_null(column, payer)
        for column in EXPENDITURE_YEARS
        for payer in PAYERS
    )
    return keyed.groupBy(*BUDGET_KEY).agg(*aggs)


def _figures(column: str) -> dict[str, Column]:
    return {payer.lower(): F.col(f"{column}_{payer}") for payer in PAYERS}
