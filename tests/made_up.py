"""Generators for small test datasets. All names, numbers and malformed files are synthetic."""

import math
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gapwright.sources import catalog
from gapwright.sources.catalog import Dataset

ALL_DATASETS = (
    *catalog.RAW_DATASETS,
    catalog.COUNTRY_ALIASES,
    catalog.EXPENDITURE_REVISIONS,
    catalog.LANDED_FILES,
)
NOON = datetime(2016, 3, 26, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "NaN",
    'a "b", c\\',
    "x\r\ny\n",
    "\tq\N{NO-BREAK SPACE}",
    "😀",
]
_EDGE_CASE_DOUBLES = [
    None,
    None,
    None,
    math.nan,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    900.5,
]
_TOWNS = ("Ab", "Abb", "Ba", "Cod", "Éa")
_SCHOOLS = [f"{kind} {town}" for kind in ("École", "大学", "St") for town in _TOWNS]
_COUNTRIES = [
    "Ara",
    "  Ara",
    "ARA ",
    "Bel",
    "Öst",
    "ÖST",
    "Dun",
    "Old Dun",
    "Ey",
    "Fal",
    "Gor",
]
_FORMATTED_NUMBERS = [
    *(
        "17",
        "=39",
        " 201-250",
        "201–250",
        "-",
        "n/a",
        "51.9",
        "-3.5",
        "15,434",
        ", 5",
        "13%",
        "%",
    ),
    *("1234567890", "7\n", "٣", "1.", "1e3"),
]
_RATIOS = ["52 : 48", "52:48", "52:48:00", "52:48:01", " 7:93 ", "-"]
_STRINGS_BY_COLUMN = {
    **dict.fromkeys(
        ("institution", "university_name", "school_name"), [*_SCHOOLS, " ST AB "]
    ),
    **dict.fromkeys(("country", "country_name", "alias_name"), _COUNTRIES),
    **dict.fromkeys(("female_male_ratio", "stats_female_male_ratio"), _RATIOS),
    "institute_type": ["Tertiary Level ", "Tertiary Level", "School Level "],
    "direct_expenditure_type": ["Combined", " Combined", "State"],
    "series_name": ["Share with a degree, adults, all", "Mean years", "mean years"],
    "origin": ["ministry", "survey", "estimate", "Ministry"],
    "subjects_offered": [
        "Law,Art",
        "law , Law,,",
        'Études,"Film, Sound"',
        "Art\n,Zoology",
    ],
}
_RAW_CSV_FIELDS = [
    '""',
    '"3,7"',
    '"4.5"',
    '"a ""b"", c"',
    'a"b',
    '"open',
    '"a"b',
    " 1",
    "n/a",
    "1.",
    "é ",
]


def write_dataset(data_dir, dataset: Dataset, rows: list[dict]) -> str:
    """Append ``rows`` as a new Parquet file. IDs and timestamps get defaults; other missing fields are null."""
    defaults = {"received_at": NOON, "issued_at": NOON}
    rows_with_defaults = [
        {
            **defaults,
            **dict.fromkeys(("record_id", "revision_id", "file_id"), row_id),
            **row,
        }
        for row_id, row in enumerate(rows, start=1)
    ]
    schema = pa.schema(
        (col_name, _ARROW_TYPES[dtype]) for col_name, dtype in dataset.types.items()
    )
    table_dir = Path(data_dir) / f"{dataset.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename atomically so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, schema), table_dir / "_draft"
    )
    (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(data_dir)


def write_edge_case_datasets(data_dir, seed: int = 1) -> str:
    """Write every dataset as two files of rows from ``generate_edge_case_rows``."""
    for dataset in ALL_DATASETS:
        rows = generate_edge_case_rows(dataset, seed)
        write_dataset(data_dir, dataset, rows[::2])
        write_dataset(data_dir, dataset, rows[1::2])
    return str(data_dir)


def generate_edge_case_rows(dataset: Dataset, seed: int = 1) -> list[dict]:
    """Generate random low-cardinality rows so that ties, duplicates and conflicts are common."""
    rng = random.Random(f"{dataset.name}{seed}")
    row_count_overrides = {
        "country_aliases": 9,
        "school_countries": 25,
        "landed_files": 60,
    }
    n_rows = row_count_overrides.get(dataset.name, 400)
    rows = [
        {
            col_name: _random_value(rng, i, col_name, dtype)
            for col_name, dtype in dataset.types.items()
        }
        for i in range(n_rows)
    ]
    if dataset is catalog.LANDED_FILES:
        rows = [{**row, **_random_delivery(rng)} for row in rows]
    id_columns = [
        col_name for col_name in ("record_id", "file_id") if col_name in dataset.types
    ]
    duplicates = rng.choices(rows, k=n_rows // 5)
    rows += [
        {**row, **dict.fromkeys(id_columns, n_rows + i)}
        for i, row in enumerate(duplicates)
    ]
    rng.shuffle(rows)
    return rows


def _random_value(rng: random.Random, row_index: int, col_name: str, dtype: str):
    is_edge_case = rng.random() < 0.15
    if dtype == "bigint":
        return row_index
    if dtype == "timestamp_ntz":
        return NOON + timedelta(
            hours=7 * rng.randrange(8), microseconds=rng.randrange(2)
        )
    if dtype == "string":
        return rng.choice(
            _EDGE_CASE_STRINGS
            if is_edge_case
            else _STRINGS_BY_COLUMN.get(col_name, _FORMATTED_NUMBERS)
        )
    if dtype == "double":
        return (
            rng.choice(_EDGE_CASE_DOUBLES)
            if is_edge_case
            else round(rng.lognormvariate(3, 0.7)) / 4
        )
    if col_name == "year":
        return rng.choice(
            [None, 1980, 2004] if is_edge_case else [2005, 2009, 2010, 2011]
        )
    return None if is_edge_case and rng.random() < 0.4 else rng.randrange(1, 40)


def _random_delivery(rng: random.Random) -> dict:
    dataset = rng.choice(catalog.DELIVERED_DATASETS)
    n_columns = len(dataset.published_columns)

    def random_field() -> str:
        return rng.choice(
            _RAW_CSV_FIELDS
            if rng.random() < 0.08
            else ["", "7", "2011", "0012", "-0.25"]
        )

    records = [
        ",".join(
            random_field()
            for _ in range(rng.choice([n_columns] * 6 + [0, 1, n_columns + 1]))
        )
        for _ in range(rng.randrange(12))
    ]
    header = rng.choice(
        [dataset.header] * 6 + [dataset.header.upper(), 'a,"b', '"a,",,""""']
    )
    line_ending = rng.choice(["\r", "\n", "\r\n"])
    prefix = rng.choice(["", "", "\N{BYTE ORDER MARK}", "\n"])
    content = (
        prefix + line_ending.join([header, *records]) + rng.choice(["", line_ending])
    )
    return {
        "dataset": rng.choice([dataset.name] * 9 + ["unheard_of"]),
        "file_name": f"{rng.randrange(9)}.csv",
        "content": rng.choice([content] * 12 + [None, "", "\N{BYTE ORDER MARK}\r\n"]),
    }
