"""Apply the cell-level revision feed to expenditure, to fill missing values or as an upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwright.errors import RowCountMismatchError
from gapwright.functions.missing import any_of, is_finite
from gapwright.operators.keys import latest_per_key
from gapwright.operators.missing import split_complete
from gapwright.operators.patch import apply_repairs, resolve_source_conflicts
from gapwright.operators.reshape import alias_all
from gapwright.plans.rules import validate_revisions, with_trimmed_key
from gapwright.session import run_concurrently
from gapwright.sources.catalog import (
    EXPENDITURE,
    EXPENDITURE_KEY,
    EXPENDITURE_REVISIONS,
    EXPENDITURE_YEARS,
)
from gapwright.sources.datasets import load
from gapwright.sources.keyed_table import KeyedTable
from gapwright.storage.workspace import output_folder, write_tables

# The origins allowed to fill a missing value, from most to least trusted.
TRUSTED_ORIGINS = ("ministry", "survey", "estimate")

# The table stores each amount alongside the revision that set it. Structs compare field by
# field, so the greater struct is the later revision.
_REVISION_TYPE = "struct<issued_at: timestamp_ntz, revision_id: bigint, amount: double>"
_REVISION_COLUMNS = {
    column: f"revision_{year}" for column, year in EXPENDITURE_YEARS.items()
}


def expenditure_keyed_patch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing amounts from the most trusted revision and write ``expenditure_patched/``.

    Existing values are preserved. An origin with conflicting amounts for a cell is skipped for that
    cell and listed in ``reports/conflicting_repairs``.
    """
    expenditure_df = load(spark, data_dir, EXPENDITURE)
    revisions_df, _ = validate_revisions(load(spark, data_dir, EXPENDITURE_REVISIONS))
    candidates_df = revisions_df.filter(is_finite("amount"))
    resolved_df, conflicts_df = resolve_source_conflicts(
        candidates_df, [*EXPENDITURE_KEY, "year"], "amount", "origin", TRUSTED_ORIGINS
    )
    amounts_by_year = {
        column: F.max(F.when(F.col("year") == year, F.col("amount")))
        for column, year in EXPENDITURE_YEARS.items()
    }
    repairs_df = resolved_df.groupBy(*EXPENDITURE_KEY).agg(*alias_all(amounts_by_year))
    patched_df = apply_repairs(
        expenditure_df,
        repairs_df,
        EXPENDITURE_KEY,
        on=list(map(F.trim, EXPENDITURE_KEY)),
    )
    tables = {
        "expenditure_patched": patched_df.withColumnRenamed("n_filled", "n_patched"),
        "reports/conflicting_repairs": conflicts_df,
    }
    rows_in, rows_out = run_concurrently(spark, expenditure_df.count, patched_df.count)
    if rows_out != rows_in:
        raise RowCountMismatchError(
            f"patching would turn {rows_in} expenditure rows into {rows_out}"
        )
    destination = output_folder(spark, output_dir, "expenditure-patch")
    return write_tables(tables, destination)["expenditure_patched"]


def expenditure_revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the revisions into ``expenditure_current/``, which is initialised from expenditure.

    A revision overwrites a cell, clears it with a null, or inserts a new series. outcome is 'kept',
    'revised' or 'inserted'. Rows and revisions without a valid key go to ``quarantine/``.
    """
    destination = output_folder(spark, output_dir, "expenditure-merge")
    valid_df, missing_key_df = split_complete(
        load(spark, data_dir, EXPENDITURE), EXPENDITURE_KEY
    )
    revisions_df, rejected_df = validate_revisions(
        load(spark, data_dir, EXPENDITURE_REVISIONS)
    )
    write_tables(
        {"expenditure_rows": missing_key_df, "revisions": rejected_df},
        f"{destination}/quarantine",
    )

    snapshot_df = build_initial_snapshot(valid_df)
    table = KeyedTable(
        spark, f"{destination}/expenditure_current", snapshot_df.schema, EXPENDITURE_KEY
    )
    if not table.exists():
        table.upsert(snapshot_df)
    table.upsert(compute_upserts(table.read(), revisions_df))
    return table.read().drop(*_REVISION_COLUMNS.values())


def build_initial_snapshot(expenditure_df: DataFrame) -> DataFrame:
    """Build the unrevised table, deduplicating by trimmed key and keeping the highest record_id."""
    latest_df = latest_per_key(
        with_trimmed_key(expenditure_df), EXPENDITURE_KEY, ["record_id"]
    )
    null_revisions = dict.fromkeys(
        _REVISION_COLUMNS.values(), F.lit(None).cast(_REVISION_TYPE)
    )
    return latest_df.drop("record_id").withColumns(
        {"outcome": F.lit("kept"), **null_revisions}
    )


def compute_upserts(current_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return the rows to upsert, one for each key with a newer revision than the stored one."""
    revision = F.struct("issued_at", "revision_id", "amount")
    latest_by_year = {
        f"new_{column}": F.max(F.when(F.col("year") == year, revision))
        for column, year in EXPENDITURE_YEARS.items()
    }
    incoming_df = revisions_df.groupBy(*EXPENDITURE_KEY).agg(*alias_all(latest_by_year))
    merged_revisions = {
        rev_col: F.greatest(rev_col, f"new_{column}")
        for column, rev_col in _REVISION_COLUMNS.items()
    }
    amounts = {
        column: F.when(F.col(rev_col).isNull(), F.col(column)).otherwise(
            F.col(rev_col)["amount"]
        )
        for column, rev_col in _REVISION_COLUMNS.items()
    }
    outcome = F.when(F.col("outcome").isin("kept", "revised"), "revised").otherwise(
        "inserted"
    )
    return (
        incoming_df.join(current_df, list(EXPENDITURE_KEY), "left")
        .filter(
            any_of(
                ~latest.eqNullSafe(F.col(rev_col))
                for rev_col, latest in merged_revisions.items()
            )
        )
        .withColumns(merged_revisions)
        .withColumns({**amounts, "outcome": outcome})
        .select(*current_df.columns)
    )
