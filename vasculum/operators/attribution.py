"""Attribute specimens and trips to collectors using verified claims.

The two rules differ intentionally. A specimen requires exactly one verified claim *row*, so even a duplicate
claim leaves it unattributed. A trip requires its *evidence* (the verified claims on its specimens) to contain
one distinct person and one surname spelling, so duplicates do not affect trip attribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, zeroifnull

from vasculum.addresses import DEFAULT_URL_PREFIXES, Addresses
from vasculum.columns import SURNAME, TRIP_ID, quoted
from vasculum.functions.identifiers import extract_person_id
from vasculum.functions.text import names_match
from vasculum.operators.claims import COLLECTOR, join_on_matching_name
from vasculum.operators.cleaning import filter_clustered_rows
from vasculum.scaling.joins import join_hot, join_salted


def count_specimen_claims(
    verified_claims: DataFrame, within: Sequence[str] = (), copies: str = "1"
) -> DataFrame:
    """Return each claimed specimen's ``claim_count`` and, when that is 1, the claimed person as ``profile_id``.

    ``copies`` names a column holding the number of claims each row represents.
    """
    return verified_claims.groupBy(*within, "gbifid").agg(
        expr(f"sum({copies}) AS claim_count"),
        expr(f"IF(sum({copies}) = 1, min(object), NULL) AS profile_id"),
    )


def specimen_people(
    verified_claims: DataFrame, within: Sequence[str] = (), copies: str = "1"
) -> DataFrame:
    """Return the ``profile_id`` of every specimen that has exactly one verified claim."""
    return (
        count_specimen_claims(verified_claims, within, copies)
        .filter("claim_count = 1")
        .drop("claim_count")
    )


def with_specimen_person(
    specimens: DataFrame, verified_claims: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``profile_id`` to every specimen; it is null unless exactly one claim was verified."""
    specimens = specimens.drop("profile_id")
    joined = specimens.join(
        specimen_people(verified_claims, within), [*within, "gbifid"], "left"
    )
    return joined.selectExpr(*map(quoted, specimens.columns), "profile_id")


def classify_claim_multiplicity(verified_claims: DataFrame) -> DataFrame:
    """Classify each claimed specimen as ``single`` or ``multiple`` by its number of verified claims."""
    return verified_claims.groupBy("gbifid").agg(
        expr("count(*) AS claim_count"),
        expr("count(DISTINCT object) AS people"),
        expr("IF(count(*) = 1, 'single', 'multiple') AS multiplicity"),
    )


def trip_evidence(verified_claims: DataFrame) -> DataFrame:
    """Return the verified claims used for trip attribution: those on specimens with a valid trip and a surname."""
    return filter_clustered_rows(verified_claims).filter(f"{SURNAME} IS NOT NULL")


def trip_consensus(
    evidence: DataFrame, people: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the trips with unanimous evidence, each with its ``profile_object`` and the surname on its labels.

    The surname must also match one of the person's ``family`` names in ``people``.
    """
    return confirm_trip_votes(aggregate_trip_votes(evidence, within), people, within)


def aggregate_trip_votes(evidence: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate evidence to one row per trip. The person and surname are meaningful only if ``unanimous`` is true."""
    # Comparing min and max tests for a single distinct value and allows partial aggregation to one row per trip.
    return evidence.groupBy(*within, TRIP_ID).agg(
        expr("min(object) AS object"),
        expr(f"min({SURNAME}) AS {SURNAME}"),
        expr(
            f"min(object) = max(object) AND min({SURNAME}) = max({SURNAME}) AS unanimous"
        ),
    )


def confirm_trip_votes(
    trip_votes: DataFrame, people: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``trip_consensus`` from the output of ``aggregate_trip_votes``."""
    confirmed = join_on_matching_name(
        trip_votes.filter("unanimous"), people.select("object", "family").distinct()
    )
    return confirmed.selectExpr(
        *within, TRIP_ID, "object AS profile_object", SURNAME
    ).distinct()


def with_consensus_names(consensus: DataFrame, people: DataFrame) -> DataFrame:
    """Add the ``family`` and ``given`` name matching the label, preferring full names and then the first by sort order."""
    with_names = join_hot(
        consensus,
        people.selectExpr("object AS profile_object", "family", "given"),
        "profile_object",
    )
    preferred_name = expr("min(struct(given IS NULL, family, given)) AS name")
    best_matches = (
        with_names.filter(names_match(SURNAME, "family"))
        .groupBy(consensus.columns)
        .agg(preferred_name)
    )
    return best_matches.select(*consensus.columns, "name.family", "name.given")


def compute_consensus_status(votes: DataFrame, people: DataFrame) -> DataFrame:
    """Compute each trip's evidence counts and attribution status from ``votes`` per trip, person and spelling."""
    trip_stats = votes.groupBy(TRIP_ID).agg(
        expr("sum(votes) AS evidence_rows"),
        expr("count(DISTINCT object) AS people"),
        expr(f"count(DISTINCT {SURNAME}) AS surnames"),
    )
    with_consensus = with_trip_person(trip_stats, trip_consensus(votes, people))
    return with_consensus.withColumn(
        "status", expr("IF(profile_object IS NULL, 'conflict', 'attributed')")
    )


def with_trip_person(
    df: DataFrame, consensus: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the trip's attributed person as ``profile_object``. Trip ids in ``df`` must already be repaired."""
    df = df.drop("profile_object")
    joined = join_hot(
        df,
        consensus.select(*within, TRIP_ID, "profile_object"),
        [*within, TRIP_ID],
        "left",
    )
    return joined.selectExpr(*map(quoted, df.columns), "profile_object")


def conflicting_trips(evidence: DataFrame, people: DataFrame) -> DataFrame:
    """Return the trips that have evidence but no consensus, with the conflicting ids, names and spellings."""
    votes = evidence.select(TRIP_ID, "object", SURNAME).distinct()
    conflicting_votes = join_hot(
        votes, trip_consensus(votes, people).select(TRIP_ID), TRIP_ID, "left_anti"
    )
    with_names = join_hot(
        conflicting_votes,
        people.select("object", "family", "given").distinct(),
        "object",
        "left",
    )
    return with_names.groupBy(TRIP_ID).agg(
        _sorted_distinct_values("object").alias("objects"),
        _sorted_distinct_values("family").alias("families"),
        _sorted_distinct_values("given").alias("givens"),
        _sorted_distinct_values(SURNAME).alias("surnames"),
    )


def _sorted_distinct_values(column: str) -> Column:
    # collect_set drops nulls, so wrap each value in a struct to preserve them.
    return expr(f"sort_array(collect_set(named_struct('value', {column})).value)")


def summarise_collectors(evidence: DataFrame, people: DataFrame) -> DataFrame:
    """Aggregate evidence into trip counts, specimen counts and surname spellings for each person with a full name."""
    collector_stats = evidence.groupBy("object").agg(
        expr(f"count(DISTINCT {TRIP_ID}) AS trips"),
        expr("count(DISTINCT gbifid) AS specimens"),
        expr(f"sort_array(collect_list(DISTINCT {SURNAME})) AS surnames"),
    )
    return join_hot(
        people.select("object", "family", "given").dropna().distinct(),
        collector_stats,
        "object",
    )


def trip_claims(specimens: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build a collector claim for every specimen in a trip, using the trip's ``profile_object`` if it has one."""
    trip_specimens = filter_clustered_rows(specimens).select(TRIP_ID, "gbifid")
    joined = join_salted(
        trip_specimens, assignments.select(TRIP_ID, "profile_object"), TRIP_ID, "left"
    )
    return joined.selectExpr(
        TRIP_ID, "gbifid", f"'{COLLECTOR}' AS predicate", "profile_object AS profile"
    )


def propose_claims(
    specimens: DataFrame,
    claims: DataFrame,
    verified_claims: DataFrame,
    consensus: DataFrame,
) -> DataFrame:
    """Propose claims for unverified specimens in attributed trips, with a surname match flag and existing claim count."""
    trips = consensus.selectExpr(
        TRIP_ID, "profile_object AS profile", f"{SURNAME} AS trip_surname"
    )
    trip_specimens = join_hot(
        specimens.select("gbifid", TRIP_ID, SURNAME), trips, TRIP_ID
    )
    unverified_specimens = trip_specimens.join(
        verified_claims.select("gbifid").distinct(), "gbifid", "left_anti"
    )
    return unverified_specimens.join(
        claims.groupBy("gbifid").count(), "gbifid", "left"
    ).select(
        "gbifid",
        TRIP_ID,
        "profile",
        names_match(SURNAME, "trip_surname").alias("surname_agrees"),
        zeroifnull("count").alias("unverified_claims"),
    )


def compute_publisher_agreement(
    attributed_specimens: DataFrame,
    profiles: DataFrame,
    url_prefixes: Addresses = DEFAULT_URL_PREFIXES,
) -> DataFrame:
    """Count, per dataset, how often the attributed person matches the id supplied by the publisher.

    An ORCID and a Wikidata id are treated as the same person when one profile contains both.
    """
    pair_counts = (
        attributed_specimens.filter("recordedbyid IS NOT NULL")
        .groupBy(
            "datasetkey",
            extract_person_id("recordedbyid", url_prefixes).alias("supplied_id"),
            "profile_id",
        )
        .agg(expr("count(*) AS specimens"))
    )
    aliases = profiles.selectExpr(
        "stack(2, orcid, wikidata, wikidata, orcid) AS (supplied_id, profile_id)",
        "true AS is_alias",
    )
    joined = join_hot(
        pair_counts, aliases.dropna().distinct(), ["supplied_id", "profile_id"], "left"
    )
    is_same_person = "(supplied_id = profile_id OR is_alias IS TRUE)"
    return joined.groupBy("datasetkey").agg(
        expr("sum(specimens) AS supplied"),
        expr(f"sum(IF({is_same_person}, specimens, 0)) AS same_person"),
        expr(f"sum(IF(NOT {is_same_person}, specimens, 0)) AS other_person"),
        expr("sum(IF(profile_id IS NULL, specimens, 0)) AS unattributed"),
    )
