"""Incrementally update built tables without rebuilding or rewriting them.

Only rows that may be affected by deliveries and claim changes are recomputed. They are stored as an *amendment*
(a delta) alongside each table and override the base rows with the same keys on read. An amendment covers all
changes since the build, so it is idempotent and independent of how the changes were batched.
"""

from functools import partial

from pyspark.sql import DataFrame

from vasculum.columns import SURNAME, TRIP_ID, quoted
from vasculum.operators import attribution
from vasculum.operators.claims import COLLECTOR, filter_claims_by_role, verify_claims
from vasculum.operators.deliveries import FIELDS
from vasculum.plans.collection import Collection
from vasculum.plans.concurrency import run_concurrently
from vasculum.plans.linked_tables import TRIP_PEOPLE, VERIFIED, BuiltTable, draft_tables
from vasculum.plans.merged import MergedTable
from vasculum.scaling.joins import join_hot, prefilter_for_join
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import StoredTable


def amend(
    collection: Collection, folder: str, deliveries: MergedTable, claims: MergedTable
) -> None:
    """Incrementally update the build in ``folder`` to reflect the merged deliveries and claims."""
    delivery_changes = materialize(deliveries.deciding_changes().select(*FIELDS))
    claim_changes = filter_claims_by_role(
        claims.deciding_changes(), COLLECTOR, collection.addresses
    )
    changed_ids = _union_distinct_keys("gbifid", delivery_changes, claim_changes)

    old_specimens = materialize(_filter_by_keys(collection.specimens, changed_ids))
    new_specimens = materialize(_apply_corrections(old_specimens, delivery_changes))
    collector_claims = _filter_by_keys(
        filter_claims_by_role(claims.read(), COLLECTOR, collection.addresses),
        changed_ids,
    )
    base_claims = StoredTable(collection.spark, f"{folder}/{VERIFIED}").read()
    new_claims = verify_claims(
        collector_claims,
        new_specimens.select("gbifid", TRIP_ID, SURNAME),
        collection.profiles,
    )
    new_claims = materialize(new_claims.select(base_claims.columns))
    old_claims = materialize(_filter_by_keys(base_claims, changed_ids))

    trip_ids = _union_distinct_keys(TRIP_ID, old_claims, new_claims)
    person_ids = _union_distinct_keys("object", old_claims, new_claims)
    dataset_keys = _union_distinct_keys("datasetkey", old_specimens, new_specimens)
    unchanged_claims = join_hot(base_claims, changed_ids, "gbifid", "left_anti")
    unchanged_specimens = collection.specimens.select("gbifid", "datasetkey").join(
        changed_ids, "gbifid", "left_anti"
    )
    evidence = attribution.trip_evidence(
        new_claims.unionByName(_filter_by_keys(unchanged_claims, trip_ids))
    )
    consensus = materialize(attribution.trip_consensus(evidence, collection.names))

    # A person or dataset stays published as long as at least one unchanged row references it.
    drafts = draft_tables(
        collection,
        new_specimens.unionByName(
            _filter_and_deduplicate(unchanged_specimens, dataset_keys),
            allowMissingColumns=True,
        ),
        _filter_by_keys(collection.summaries, trip_ids),
        new_claims.unionByName(_filter_and_deduplicate(unchanged_claims, person_ids)),
        consensus=consensus,
    )
    drafts[TRIP_PEOPLE] = consensus
    affected_keys = {
        "occ": changed_ids,
        "reconcile_rb_rn_yr": changed_ids,
        "profile": person_ids,
        "dataset": dataset_keys,
    }
    affected_keys |= {"cluster": trip_ids, TRIP_PEOPLE: trip_ids}
    tables = {name: BuiltTable(collection.spark, folder, name) for name in drafts}
    run_concurrently(
        collection.spark,
        *(
            partial(tables[name].amend, affected_keys[name], df)
            for name, df in drafts.items()
        ),
    )


def _apply_corrections(specimens: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into specimens. Other columns are preserved on update and null on insert."""
    preserved_df = specimens.drop(*(name for name in FIELDS if name != "gbifid"))
    merged_df = specimens.join(corrections, "gbifid", "left_anti").unionByName(
        corrections.join(preserved_df, "gbifid", "left")
    )
    return merged_df.select(*map(quoted, specimens.columns))


def _union_distinct_keys(
    column: str, left_df: DataFrame, right_df: DataFrame
) -> DataFrame:
    return materialize(
        left_df.select(column).union(right_df.select(column)).dropna().distinct()
    )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return join_hot(
        prefilter_for_join(df, keys_df), keys_df, keys_df.columns, "left_semi"
    ).select(*map(quoted, df.columns))


def _filter_and_deduplicate(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return materialize(_filter_by_keys(df, keys_df).dropDuplicates(keys_df.columns))
