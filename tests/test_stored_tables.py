"""Tests for the load, patch and upsert jobs: output tables, reports and quarantined records."""

from datetime import timedelta

from gapwright.jobs.editions import impact_edition_upsert
from gapwright.jobs.enrichment import award_rankings_with_country
from gapwright.jobs.intake import expenditure_csv_load, teaching_text_to_numbers
from gapwright.jobs.revisions import expenditure_keyed_patch, expenditure_revision_merge
from gapwright.sources import catalog
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import NOON, write_dataset

SERIES = {
    "country": "Ara",
    "institute_type": "Every Level ",
    "direct_expenditure_type": "State",
}
EARLIER = NOON - timedelta(days=1)


def test_bad_records_and_files_are_quarantined_with_their_reason(spark, tmp_path):
    # Synthetic malformed records and files.
    bad_records = {
        'A"ra,a,b,,,,,,': "damaged_quoting",
        "Ara,a,b": "wrong_field_count",
        'Ara,a,b,,"3,7",,,,': "bad_number:y2000",
    }
    mixed_csv = "\r".join(
        [catalog.EXPENDITURE.header, '"Ara, Rep.",a ,"",1.5,,,,,-2', *bad_records]
    )
    files = [
        {"dataset": "expenditure", "file_name": "x.csv", "content": content}
        for content in (mixed_csv, "nation,level\nAra,a", None)
    ]
    data_dir = write_dataset(tmp_path / "in", catalog.LANDED_FILES, files)
    expenditure_csv_load(spark, data_dir, str(tmp_path))
    loaded_df = expenditure_csv_load(spark, data_dir, str(tmp_path))
    assert_rows(
        loaded_df, [(1, "Ara, Rep.", "a ", None, 1.5, None, None, None, None, -2.0)]
    )
    bad_records_df = spark.read.parquet(
        f"{tmp_path}/expenditure_delivered/outcome=quarantined_record"
    )
    expected = [(1, raw_text, reason) for raw_text, reason in bad_records.items()]
    assert_rows(bad_records_df.select("file_id", "raw_text", "reason"), expected)
    bad_files_df = spark.read.parquet(
        f"{tmp_path}/expenditure_delivered/outcome=quarantined_file"
    )
    assert_rows(
        bad_files_df.select("file_id", "reason"), [(2, "bad_header"), (3, "empty")]
    )


def test_unparseable_strings_are_counted_per_column(spark, tmp_path):
    rows = [{"income": "-"}, {"income": "5.5"}, {"income": ""}, {"world_rank": "=3"}]
    data_dir = write_dataset(tmp_path, catalog.TEACHING_RANKINGS, rows)
    teaching_text_to_numbers(spark, data_dir, str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/reports/unreadable_texts").filter(
        "n_texts > 0"
    )
    assert_rows(report_df, [("income", 3, 2), ("world_rank", 1, 0)])


def test_unmatched_and_ambiguous_country_lookups_are_counted(spark, tmp_path):
    write_dataset(
        tmp_path, catalog.AWARD_RANKINGS, [{"university_name": name} for name in "aab"]
    )
    lookup_rows = [
        {"school_name": "A ", "country": country} for country in ("Ara", "Bel")
    ]
    data_dir = write_dataset(tmp_path, catalog.SCHOOL_COUNTRIES, lookup_rows)
    award_rankings_with_country(spark, data_dir, str(tmp_path))
    assert_rows(spark.read.parquet(f"{tmp_path}/reports/country_matches"), [(3, 1, 2)])


def test_conflicting_revisions_are_reported(spark, tmp_path):
    write_dataset(tmp_path, catalog.EXPENDITURE, [SERIES])
    candidates = [("ministry", 1.0), ("ministry", 2.0), ("estimate", 3.0)]
    revisions = [
        {**SERIES, "year": 2000, "origin": origin, "amount": amount}
        for origin, amount in candidates
    ]
    data_dir = write_dataset(tmp_path, catalog.EXPENDITURE_REVISIONS, revisions)
    patched_df = expenditure_keyed_patch(spark, data_dir, str(tmp_path))
    assert_rows(patched_df.select("y2000", "n_patched"), [(3.0, 1)])
    conflicts_df = spark.read.parquet(f"{tmp_path}/reports/conflicting_repairs")
    assert_rows(
        conflicts_df, [("Ara", "Every Level", "State", 2000, "ministry", 1.0, 2.0)]
    )


def test_upsert_is_idempotent_and_independent_of_batching(spark, awkward_dir, tmp_path):
    for n_batches in (4, 1):
        result_df = impact_edition_upsert(spark, awkward_dir, str(tmp_path), n_batches)
        assert_matches_sql(result_df, impact_edition_upsert, awkward_dir)


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    def upsert_batch(name, rows):
        data_dir = write_dataset(tmp_path / name, catalog.IMPACT_RANKINGS, rows)
        return impact_edition_upsert(spark, data_dir, str(tmp_path)).select(
            "year", "record_id"
        )

    def get_2010_partition_mtimes():
        files = (tmp_path / "impact_current" / "year=2010").iterdir()
        return {file: file.stat().st_mtime_ns for file in files}

    upsert_batch(
        "first", [{"institution": "Ab", "year": year} for year in (2010, 2011, 2012)]
    )
    mtimes_before = get_2010_partition_mtimes()
    second_batch = [
        {"record_id": 4, "institution": " AB", "year": 2011},
        {"record_id": 5, "institution": "Ab", "year": 2012, "received_at": EARLIER},
        {"record_id": 6, "institution": " ", "year": 2010},
        {"record_id": 7, "institution": "Ab"},
    ]
    assert_rows(upsert_batch("second", second_batch), [(2010, 1), (2011, 4), (2012, 3)])
    assert get_2010_partition_mtimes() == mtimes_before
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/impact_entries")
    assert_rows(
        quarantined_df.select("record_id", "reason"), [(6, "no_school"), (7, "no_year")]
    )


def test_merge_ignores_stale_and_duplicate_revisions(spark, tmp_path):
    def merge_batch(name, revisions):
        base_rows = [{**SERIES, "y1995": 1.0, "y2000": 2.0}, {}]
        write_dataset(tmp_path / name, catalog.EXPENDITURE, base_rows)
        data_dir = write_dataset(
            tmp_path / name, catalog.EXPENDITURE_REVISIONS, revisions
        )
        merged_df = expenditure_revision_merge(spark, data_dir, str(tmp_path))
        return merged_df.select("country", "y1995", "y2000", "outcome")

    retraction = {**SERIES, "revision_id": 1, "year": 1995}
    new_series = {
        **SERIES,
        "revision_id": 2,
        "country": "Bel",
        "year": 2000,
        "amount": 5.0,
    }
    stale_revision = {
        **retraction,
        "revision_id": 3,
        "amount": 9.0,
        "issued_at": EARLIER,
    }
    unknown_year = {**SERIES, "revision_id": 4, "year": 1996}
    expected = [("Ara", None, 2.0, "revised"), ("Bel", None, 5.0, "inserted")]
    assert_rows(merge_batch("first", [retraction, new_series]), expected)
    assert_rows(
        merge_batch("second", [new_series, stale_revision, unknown_year]), expected
    )
    quarantine = f"{tmp_path}/quarantine"
    assert_rows(
        spark.read.parquet(f"{quarantine}/revisions").select("revision_id"), [(4,)]
    )
    assert_rows(
        spark.read.parquet(f"{quarantine}/expenditure_rows").select("record_id"), [(2,)]
    )
