"""Incrementally maintain verified claims and attributions as claims are added and withdrawn."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, isnull

from vasculum.columns import IS_DELETED, TRIP_ID, TRIPLE_COLUMNS
from vasculum.operators import attribution
from vasculum.operators.claim_changes import CHANGE_VERSION, to_claim_edits
from vasculum.operators.claims import COLLECTOR, filter_claims_by_role, verify_claims
from vasculum.operators.cleaning import filter_clustered_rows, get_latest_per_key
from vasculum.plans.collection import Collection
from vasculum.plans.merged import MergedTable
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import StoredTable


class StoredLabels:
    """Specimen labels bucketed by id, so a small batch of claims can be verified without a full scan."""

    def __init__(self, collection: Collection, folder: str) -> None:
        self._addresses = collection.addresses
        self._profiles = collection.profiles
        self._labels = MergedTable(
            collection.spark, folder, ["gbifid"], bucket_by="gbifid"
        )
        if not self._labels.is_started(
            fingerprint := collection.inputs.fingerprint("occurrences")
        ):
            self._labels.begin(collection.labels, fingerprint)

    def verify(self, claims: DataFrame) -> DataFrame:
        """Filter raw claims to verified collector claims, each joined to its specimen's label."""
        collector_claims = filter_claims_by_role(
            claims, COLLECTOR, self._addresses
        ).drop("subject", "predicate")
        return verify_claims(
            collector_claims,
            self._labels.read(collector_claims.select("gbifid")),
            self._profiles,
        )


class ClaimLedger:
    """The current verified claims, keyed by the raw triple that change records use to identify them.

    Duplicate claims are stored as one row with a ``copies`` count.
    """

    def __init__(self, collection: Collection, folder: str) -> None:
        self._collection = collection
        self._labels = StoredLabels(collection, f"{folder}/labels")
        self._table = MergedTable(
            collection.spark,
            folder,
            ["gbifid", "claim"],
            CHANGE_VERSION,
            bucket_by="gbifid",
        )

    def begin(self) -> None:
        """Reset the ledger to the verified claims in the dump."""
        collection = self._collection
        claim_counts = _with_raw_triple(
            collection.claim_dump.groupBy(*TRIPLE_COLUMNS).agg(
                expr("count(*) AS copies")
            )
        )
        collector_claims = filter_claims_by_role(
            claim_counts, COLLECTOR, collection.addresses
        ).drop("subject", "predicate")
        self._table.begin(
            verify_claims(collector_claims, collection.labels, collection.profiles),
            forget_changes=True,
        )

    def verified_edits(self, edits: DataFrame) -> DataFrame:
        """Return the latest edit for each claim that passes verification. Only these can affect attributions."""
        verified_df = self._labels.verify(
            _with_raw_triple(get_latest_per_key(edits, TRIPLE_COLUMNS, CHANGE_VERSION))
        )
        return verified_df.groupBy(verified_df.columns).agg(expr("count(*) AS copies"))

    def merge(self, edits: DataFrame) -> None:
        self._table.merge(edits)

    def at_start(self) -> DataFrame:
        return self._table.starting_rows()

    def in_force(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Return the current verified claims, optionally limited to the specimens or trips in ``filter_df``."""
        return self._table.read(filter_df)


def _with_raw_triple(claims: DataFrame) -> DataFrame:
    return claims.withColumn("claim", array(*TRIPLE_COLUMNS))


def open_stored_attributions(collection: Collection, folder: str) -> MergedTable:
    """Open the table ``refresh`` maintains: one ``profile`` per ``level`` (specimen or trip) and attributed ``id``."""
    return MergedTable(collection.spark, f"{folder}/attributions", ["level", "id"])


def refresh(collection: Collection, changes: DataFrame, folder: str) -> DataFrame:
    """Update the stored attributions and return those that differ from the baseline before any changes.

    Only affected specimens and trips are recomputed. All changes are retained and replayed whenever
    the other inputs may have changed.
    """
    fingerprint = collection.inputs.fingerprint(
        "occurrences", "claims", "profiles", "person_payloads"
    )
    ledger = ClaimLedger(collection, f"{folder}/verified_claims")
    attribution_table = open_stored_attributions(collection, folder)

    def compute_attributions(
        specimen_claims: DataFrame, trip_claims: DataFrame
    ) -> DataFrame:
        specimens = attribution.specimen_people(specimen_claims, copies="copies")
        trips = attribution.trip_consensus(
            attribution.trip_evidence(trip_claims), collection.names
        )
        return specimens.selectExpr(
            "'specimen' AS level", "gbifid AS id", "profile_id AS profile"
        ).union(trips.selectExpr("'trip'", TRIP_ID, "profile_object"))

    if not attribution_table.is_started(fingerprint):
        ledger.begin()
        attribution_table.begin(
            compute_attributions(ledger.at_start(), ledger.at_start()),
            fingerprint,
            forget_changes=True,
        )

    change_log = StoredTable(collection.spark, f"{folder}/received_changes")
    change_log.append(to_claim_edits(changes))
    edits = materialize(
        ledger.verified_edits(
            to_claim_edits(changes)
            if attribution_table.has_changes
            else change_log.read()
        )
    )
    ledger.merge(edits)

    specimen_ids = edits.select("gbifid").distinct()
    trip_ids = filter_clustered_rows(edits).select(TRIP_ID).distinct()
    affected_keys = specimen_ids.selectExpr(
        "'specimen' AS level", "gbifid AS id"
    ).union(trip_ids.selectExpr("'trip'", TRIP_ID))
    recomputed_df = affected_keys.join(
        compute_attributions(ledger.in_force(specimen_ids), ledger.in_force(trip_ids)),
        ["level", "id"],
        "left",
    )
    attribution_table.merge(recomputed_df.withColumn(IS_DELETED, isnull("profile")))

    before_df = attribution_table.starting_rows().withColumnRenamed(
        "profile", "old_profile"
    )
    after_df = attribution_table.deciding_changes().withColumnRenamed(
        "profile", "new_profile"
    )
    return (
        after_df.join(before_df, ["level", "id"], "left")
        .filter("old_profile IS DISTINCT FROM new_profile")
        .selectExpr(
            "level",
            "id",
            "old_profile",
            "new_profile",
            """CASE WHEN old_profile IS NULL THEN 'gained' WHEN new_profile IS NULL THEN 'lost' ELSE 'changed' END
               AS outcome""",
        )
    )
