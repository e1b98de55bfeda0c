"""Declared schemas of the datasets used by the reports and jobs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# Metadata columns added at ingestion. Neither appears in the publishers' source files.
STAMPED_COLUMNS = ("record_id", "received_at")


@dataclass(frozen=True)
class Dataset:
    """A table name and an ordered mapping of its columns to Spark SQL types."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return list(self.types)

    @property
    def published_columns(self) -> list[str]:
        """The columns supplied by the publisher, excluding ingestion metadata."""
        return [column for column in self.types if column not in STAMPED_COLUMNS]

    @property
    def header(self) -> str:
        """The expected header line of a source CSV file."""
        return ",".join(source_column_name(column) for column in self.published_columns)


def source_column_name(column: str) -> str:
    """Return a column's name in the source files, e.g. ``1995`` for ``y1995``."""
    year = column.removeprefix("y")
    return year if year.isdigit() else column


def year_columns(years: Iterable[int]) -> dict[str, int]:
    """Map each year column of a wide table to its year."""
    return {f"y{year}": year for year in years}


def _columns_of_type(data_type: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, data_type)


# Rank columns of the impact ranking, and the features used to impute a missing broad_impact.
IMPACT_INDICATORS = (
    "quality_of_education",
    "alumni_employment",
    "quality_of_faculty",
    "publications",
    "influence",
    "citations",
    "broad_impact",
    "patents",
)
IMPACT_MEASURES = (*IMPACT_INDICATORS, "score")
IMPACT_FEATURES = (
    *(name for name in IMPACT_MEASURES if name != "broad_impact"),
    "year",
)

# Indicator scores from which the other two rankings derive their total_score.
AWARD_INDICATORS = ("alumni", "award", "hici", "ns", "pub", "pcp")
AWARD_MEASURES = ("total_score", *AWARD_INDICATORS)
TEACHING_INDICATORS = ("teaching", "international", "research", "citations", "income")

EXPENDITURE_KEY = ("country", "institute_type", "direct_expenditure_type")

# Years covered by the two wide tables.
EXPENDITURE_YEARS = year_columns([1995, 2000, 2005, 2009, 2010, 2011])
ATTAINMENT_YEARS = year_columns(
    [*range(1985, 1988), *range(1990, 1994), *range(1995, 2014), 2015]
)

IMPACT_RANKINGS = Dataset(
    "impact_rankings",
    {
        "record_id": "bigint",
        **_columns_of_type("string", "institution", "country"),
        **_columns_of_type("int", *IMPACT_INDICATORS),
        "score": "double",
        "year": "int",
        "received_at": "timestamp_ntz",
    },
)

AWARD_RANKINGS = Dataset(
    "award_rankings",
    {
        "record_id": "bigint",
        **_columns_of_type("string", "world_rank", "university_name"),
        **_columns_of_type("double", *AWARD_MEASURES),
        "year": "int",
        "received_at": "timestamp_ntz",
    },
)

TEACHING_RANKINGS = Dataset(
    "teaching_rankings",
    {
        **_columns_of_type("string", "university_name", "world_rank", "country"),
        "teaching": "double",
        "international": "string",
        "research": "double",
        "citations": "double",
        "income": "string",
        "total_score": "double",
        "num_students": "string",
        "student_staff_ratio": "double",
        "international_students": "string",
        "female_male_ratio": "string",
        "year": "int",
    },
)

SCHOOL_PROFILES = Dataset(
    "school_profiles",
    {
        **_columns_of_type(
            "string", "university_name", "world_rank", "country", "scores_overall"
        ),
        **_columns_of_type(
            "double", "scores_teaching", "scores_research", "scores_citations"
        ),
        "stats_number_students": "string",
        "stats_student_staff_ratio": "double",
        "stats_pc_intl_students": "string",
        "stats_female_male_ratio": "string",
        "subjects_offered": "string",
    },
)

SCHOOL_COUNTRIES = Dataset(
    "school_countries", _columns_of_type("string", "school_name", "country")
)

COUNTRY_ALIASES = Dataset(
    "country_aliases", _columns_of_type("string", "alias_name", "country")
)

EXPENDITURE = Dataset(
    "expenditure",
    {
        "record_id": "bigint",
        **_columns_of_type("string", *EXPENDITURE_KEY),
        **_columns_of_type("double", *EXPENDITURE_YEARS),
    },
)

EXPENDITURE_REVISIONS = Dataset(
    "expenditure_revisions",
    {
        "revision_id": "bigint",
        **_columns_of_type("string", "origin", *EXPENDITURE_KEY),
        "year": "int",
        "amount": "double",
        **_columns_of_type("timestamp_ntz", "issued_at", "received_at"),
    },
)

ATTAINMENT = Dataset(
    "attainment",
    {
        "record_id": "bigint",
        **_columns_of_type("string", "country_name", "series_name"),
        **_columns_of_type("double", *ATTAINMENT_YEARS),
    },
)

LANDED_FILES = Dataset(
    "landed_files",
    {
        "file_id": "bigint",
        **_columns_of_type("string", "dataset", "file_name"),
        "received_at": "timestamp_ntz",
        "content": "string",
    },
)

# Datasets that are cleaned and published.
RAW_DATASETS = (
    SCHOOL_PROFILES,
    IMPACT_RANKINGS,
    EXPENDITURE,
    ATTAINMENT,
    SCHOOL_COUNTRIES,
    AWARD_RANKINGS,
    TEACHING_RANKINGS,
)

# Datasets delivered as whole CSV files in landed_files.
DELIVERED_DATASETS = (EXPENDITURE, AWARD_RANKINGS, SCHOOL_COUNTRIES)
