"""Streaming jobs for claims and claim changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from vasculum.columns import IS_DELETED, SURNAME, TRIP_ID
from vasculum.operators import attribution
from vasculum.operators.claim_changes import (
    ACTIVITY_KEY,
    to_claim_edits,
    count_daily_activity,
    to_dated_changes,
    filter_invalid_changes,
    filter_valid_changes,
)
from vasculum.plans.collection import Collection, Source
from vasculum.plans.concurrency import run_concurrently
from vasculum.plans.ledger import ClaimLedger, StoredLabels
from vasculum.plans.merged import MergedTable
from vasculum.scaling.joins import join_hot
from vasculum.sources.stored import StoredTable, resolve_output_folder
from vasculum.streaming.running import (
    AVAILABLE_NOW,
    Pace,
    run_stream,
    held,
    create_empty_df,
)

MAX_DELAY_HOURS = 7 * 24


def stream_verify_claims(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Verify collector claims as they arrive, and append them to a stored table."""
    collection = Collection.of(spark, source)
    folder = resolve_output_folder(spark, output)
    labels = StoredLabels(collection, f"{folder}/labels")
    verified_table = StoredTable(spark, f"{folder}/verified_claims")

    def process_batch(claims_df: DataFrame, stamp: str) -> None:
        verified_table.append(
            labels.verify(claims_df).select("gbifid", "object", TRIP_ID), stamp=stamp
        )

    run_stream(
        collection.inputs.feed("claims", pace.files_per_batch),
        process_batch,
        folder,
        pace,
    )
    return (
        verified_table.read()
        if verified_table.current()
        else create_empty_df(spark, f"gbifid bigint, object string, {TRIP_ID} bigint")
    )


def stream_specimen_attribution(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update specimen attributions as claims are added and removed.

    The latest change to a claim wins, regardless of arrival order. Invalid changes are written to ``quarantine``.
    """
    collection = Collection.of(spark, source)
    folder = resolve_output_folder(spark, output)
    ledger = ClaimLedger(collection, f"{folder}/verified_claims")
    attributions_table = MergedTable(spark, f"{folder}/attributions", ["gbifid"])
    quarantine_table = StoredTable(spark, f"{folder}/quarantine")
    if not attributions_table.exists:
        ledger.begin()
        attributions_table.begin(
            attribution.count_specimen_claims(ledger.at_start(), copies="copies")
        )

    def update_attributions(changes_df: DataFrame) -> None:
        with held(ledger.verified_edits(to_claim_edits(changes_df))) as edits_df:
            ledger.merge(edits_df)
            affected_ids_df = edits_df.select("gbifid").distinct()
            counts_df = attribution.count_specimen_claims(
                ledger.in_force(affected_ids_df), copies="copies"
            )
            attributions_table.merge(
                affected_ids_df.join(counts_df, "gbifid", "left").withColumn(
                    IS_DELETED, isnull("claim_count")
                )
            )

    def process_batch(changes_df: DataFrame, stamp: str) -> None:
        run_concurrently(
            spark,
            lambda: update_attributions(changes_df),
            lambda: quarantine_table.append(
                filter_invalid_changes(changes_df), stamp=stamp
            ),
        )

    run_stream(
        collection.inputs.feed("claim_changes", pace.files_per_batch),
        process_batch,
        folder,
        pace,
    )
    return attributions_table.read()


def stream_trip_consensus(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track whether each trip's evidence is still unanimous as claims arrive.

    State is stored as one count per trip, person and surname spelling, which avoids a single large state value
    per trip. Each micro-batch recomputes the consensus status only for the affected trips.
    """
    collection = Collection.of(spark, source)
    folder = resolve_output_folder(spark, output)
    vote_key = [TRIP_ID, "object", SURNAME]
    labels = StoredLabels(collection, f"{folder}/labels")
    names = collection.names
    votes_table = MergedTable(spark, f"{folder}/votes", vote_key, bucket_by=TRIP_ID)
    trips_table = MergedTable(spark, f"{folder}/trips", [TRIP_ID])
    if not trips_table.exists:
        empty_votes_df = create_empty_df(
            spark, f"{TRIP_ID} bigint, object string, {SURNAME} string, votes bigint"
        )
        votes_table.begin(empty_votes_df)
        trips_table.begin(attribution.compute_consensus_status(empty_votes_df, names))

    def process_batch(claims_df: DataFrame, stamp: str) -> None:
        evidence_df = attribution.trip_evidence(labels.verify(claims_df))
        with held(
            evidence_df.groupBy(vote_key).agg(expr("count(*) AS votes"))
        ) as new_votes_df:
            grouped_votes = new_votes_df.unionByName(
                votes_table.read(new_votes_df.select(vote_key))
            ).groupBy(vote_key)
            votes_table.merge(grouped_votes.agg(expr("sum(votes) AS votes")), stamp)
            trips_table.merge(
                attribution.compute_consensus_status(
                    votes_table.read(new_votes_df.select(TRIP_ID).distinct()), names
                )
            )

    run_stream(
        collection.inputs.feed("claims", pace.files_per_batch),
        process_batch,
        folder,
        pace,
    )
    return trips_table.read()


def stream_claim_activity(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_delay_hours: int = MAX_DELAY_HOURS,
) -> DataFrame:
    """Count the claims added and removed per person and day, deduplicating changes.

    Invalid changes, and those received more than ``max_delay_hours`` late, are written to ``set_aside``. Lateness is
    evaluated per row, so files may arrive in any order. The streaming query itself is stateless: counted changes are
    stored in a table partitioned by date, and each micro-batch reads only the affected partitions.
    """
    collection = Collection.of(spark, source)
    folder = resolve_output_folder(spark, output)
    counted_table, quarantine_table = (
        StoredTable(spark, f"{folder}/{name}") for name in ("counted", "set_aside")
    )
    activity_table = MergedTable(spark, f"{folder}/activity", ACTIVITY_KEY)
    if not activity_table.exists:
        activity_table.begin(
            create_empty_df(
                spark, "activity_date date, object string, added bigint, removed bigint"
            )
        )

    def update_activity(changes_df: DataFrame, stamp: str) -> None:
        valid_df = to_dated_changes(
            filter_valid_changes(changes_df, max_delay_hours), collection.addresses
        ).distinct()
        affected_dates = [
            date for (date,) in valid_df.select("activity_date").distinct().collect()
        ]

        def read_affected_partitions() -> DataFrame:
            return counted_table.read().filter(
                col("activity_date").isin(affected_dates)
            )

        new_df = (
            valid_df.join(read_affected_partitions(), "change_id", "left_anti")
            if counted_table.current()
            else valid_df
        )
        counted_table.append(
            new_df.hint("rebalance", "activity_date"),
            partition_by=["activity_date"],
            stamp=stamp,
        )
        affected_df = join_hot(
            read_affected_partitions(),
            valid_df.select(ACTIVITY_KEY).distinct(),
            ACTIVITY_KEY,
            "left_semi",
        )
        activity_table.merge(count_daily_activity(affected_df))

    def process_batch(changes_df: DataFrame, stamp: str) -> None:
        rejected_df = filter_invalid_changes(changes_df, max_delay_hours)
        run_concurrently(
            spark,
            lambda: update_activity(changes_df, stamp),
            lambda: quarantine_table.append(rejected_df, stamp=stamp),
        )

    run_stream(
        collection.inputs.feed("claim_changes", pace.files_per_batch),
        process_batch,
        folder,
        pace,
    )
    return activity_table.read()
