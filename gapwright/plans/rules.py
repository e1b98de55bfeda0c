"""Cleaning rules that must stay consistent across reports, batch jobs and streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.missing import all_finite, all_of
from gapwright.sources.catalog import EXPENDITURE_KEY, EXPENDITURE_YEARS

# Placeholder published for an unknown gender ratio or country.
NOT_AVAILABLE = "Not Available"

# Expenditure years that are imputed before publishing if they are a row's only missing value.
REPAIRED_YEARS = ("y1995", "y2000", "y2010", "y2011")

# The spending type and attainment series that represent higher education.
TERTIARY_LEVEL = "Tertiary Level"
ALL_PAYERS = "Combined"
DEGREE_SERIES = "Share with a degree, adults, all"


def has_name_and_award() -> Column:
    """True where university_name and award are non-null. Empty names and NaN count as present."""
    return F.col("university_name").isNotNull() & F.col("award").isNotNull()


def validate_award_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split award entries into those with a name and award score, and rejects with a ``reason``."""
    accepted = entries.filter(has_name_and_award())
    rejected = entries.filter(~has_name_and_award())
    reason = (
        F.when(F.col("award").isNotNull(), "no_name")
        .when(F.col("university_name").isNotNull(), "no_award")
        .otherwise("both")
    )
    return accepted, rejected.withColumn("reason", reason)


def has_expenditure_key() -> Column:
    """True where all three key columns are non-null."""
    return all_of(F.col(column).isNotNull() for column in EXPENDITURE_KEY)


def with_trimmed_key(df: DataFrame) -> DataFrame:
    """Trim the expenditure key columns, which publishers may pad with spaces."""
    return df.withColumns({column: F.trim(column) for column in EXPENDITURE_KEY})


def filter_complete_expenditure(expenditure: DataFrame) -> DataFrame:
    """Return the rows usable for training: those with a non-null key and six finite year values."""
    return expenditure.filter(has_expenditure_key() & all_finite(EXPENDITURE_YEARS))


def validate_revisions(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return revisions with a non-null key (trimmed) and known year, and rejects with a ``reason``."""
    is_known_year = F.col("year").isNotNull() & F.col("year").isin(
        *EXPENDITURE_YEARS.values()
    )
    is_valid = has_expenditure_key() & is_known_year
    reason = F.when(has_expenditure_key(), "unknown_year").otherwise("null_key")
    rejected = revisions.filter(~is_valid).withColumn("reason", reason)
    return with_trimmed_key(revisions.filter(is_valid)), rejected
