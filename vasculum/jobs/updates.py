"""Jobs that merge incremental deliveries and claim changes into stored tables.

Each job can be interrupted and rerun, or run with new changes against the same ``output``. Changes are always
retained: if the base table is replaced, all previous changes are reapplied to the new one. Pass ``restart`` to
discard them instead, for example when a new download already includes them.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from vasculum.columns import TRIPLE_COLUMNS
from vasculum.operators import deliveries
from vasculum.operators.claim_changes import (
    CHANGE_VERSION,
    to_claim_edits,
    filter_invalid_changes,
)
from vasculum.plans.amendments import amend
from vasculum.plans.collection import Collection, Source
from vasculum.plans.concurrency import run_concurrently
from vasculum.plans.ledger import refresh
from vasculum.plans.linked_tables import TABLES, BuiltTable, LinkedTables, build
from vasculum.plans.merged import MergedTable
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import StoredTable, resolve_output_folder


def upsert_occurrences(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Upsert incremental deliveries into the stored specimens, keeping the latest exported line per specimen.

    Malformed lines are written to ``quarantine``. After the initial load, the source only needs the delivery lines.
    """
    specimens = _merge_deliveries(
        Collection.of(spark, source), resolve_output_folder(spark, output), restart
    )
    return deliveries.upsert_with_outcomes(
        specimens.starting_rows(), specimens.deciding_changes()
    )


def apply_claim_changes(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    restart: bool = False,
) -> DataFrame:
    """Update the stored claim dump with the latest change for each claim.

    Invalid changes are written to ``quarantine``. After the initial load, the source only needs the changes.
    """
    claims = _merge_claim_changes(
        Collection.of(spark, source), resolve_output_folder(spark, output), restart
    )
    return claims.read().select(*TRIPLE_COLUMNS, "change_id")


def refresh_attribution(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Update the stored specimen and trip attributions after claim changes, and return the changed attributions."""
    collection = Collection.of(spark, source)
    return refresh(
        collection,
        collection.inputs.read("claim_changes"),
        resolve_output_folder(spark, output),
    )


def refresh_linked_tables(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Apply deliveries and claim changes to the five linked tables, and return a row-level diff.

    ``output`` may point to a previous build or refresh, and can then be passed as ``built`` to any lookup. Only
    affected rows are recomputed and written. The diff is relative to the base tables, before any changes.
    """
    collection = Collection.of(spark, source)
    folder = resolve_output_folder(spark, output)
    build(collection, folder)
    merged_tables = run_concurrently(
        spark,
        lambda: _merge_deliveries(collection, f"{folder}/deliveries"),
        lambda: _merge_claim_changes(collection, f"{folder}/claim_changes"),
    )
    amend(collection, folder, *merged_tables)
    LinkedTables.open(spark, folder).register_views()
    changes = (
        BuiltTable(spark, folder, name)
        .changes()
        .selectExpr(f"'{name}' AS table_name", "*")
        for name in TABLES
    )
    return reduce(DataFrame.union, changes)


def _merge_deliveries(
    collection: Collection, folder: str, restart: bool = False
) -> MergedTable:
    spark = collection.spark
    inputs = collection.inputs
    specimens = MergedTable(
        spark, f"{folder}/specimens", ["gbifid"], deliveries.LINE_VERSION
    )

    def write_base_table() -> None:
        if "occurrences" in inputs:
            fingerprint = inputs.fingerprint("occurrences")
            specimens.begin(
                collection.specimens.select(*deliveries.FIELDS),
                fingerprint,
                forget_changes=restart,
            )

    lines_df = inputs.read("occurrence_lines")
    _, parsed_df = run_concurrently(
        spark, write_base_table, lambda: materialize(deliveries.parse_lines(lines_df))
    )
    run_concurrently(
        spark,
        lambda: specimens.merge(deliveries.filter_accepted_lines(parsed_df)),
        lambda: _quarantine_rows(deliveries.filter_rejected_lines(parsed_df), folder),
    )
    return specimens


def _merge_claim_changes(
    collection: Collection, folder: str, restart: bool = False
) -> MergedTable:
    claims = MergedTable(
        collection.spark, f"{folder}/claims", TRIPLE_COLUMNS, CHANGE_VERSION
    )
    changes_df = collection.inputs.read("claim_changes")

    def merge_changes() -> None:
        if "claims" in collection.inputs:
            claims.begin(
                collection.claim_dump,
                collection.inputs.fingerprint("claims"),
                forget_changes=restart,
            )
        claims.merge(to_claim_edits(changes_df))

    run_concurrently(
        collection.spark,
        merge_changes,
        lambda: _quarantine_rows(filter_invalid_changes(changes_df), folder),
    )
    return claims


def _quarantine_rows(rejected_df: DataFrame, folder: str) -> None:
    """Append rejected rows to the quarantine table, deduplicating across redeliveries and reruns."""
    quarantine = StoredTable(rejected_df.sparkSession, f"{folder}/quarantine")
    quarantine.append(
        rejected_df.subtract(quarantine.read())
        if quarantine.current()
        else rejected_df.distinct()
    )
