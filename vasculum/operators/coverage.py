"""Attribution coverage metrics by stage, by trip, and by country and decade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, inline, lit

from vasculum.columns import NOISE_CLUSTER_ID, TRIP_ID
from vasculum.functions.geometry import has_coordinates
from vasculum.functions.numbers import decade
from vasculum.operators.attribution import with_trip_person
from vasculum.operators.cleaning import filter_clustered_rows, valid_trip_id
from vasculum.scaling.joins import join_hot

STAGES = (
    "collector_claims",
    "in_download",
    "verified",
    "single_claim",
    "trip_evidence",
    "trip_consensus",
)


def compute_attribution_funnel(
    claims: DataFrame,
    specimens: DataFrame,
    verified_claims: DataFrame,
    consensus: DataFrame,
) -> DataFrame:
    """Count the claim rows, specimens and people that pass each attribution stage.

    Duplicate claims are pre-aggregated. Each row then gets one flag per stage, so all stages can be counted in a
    single aggregation.
    """
    row_count = expr("count(*) AS copies")
    downloaded_ids = specimens.selectExpr("gbifid", "true AS in_download").distinct()
    claim_counts = join_hot(
        claims.groupBy("gbifid", "object").agg(row_count),
        downloaded_ids,
        "gbifid",
        "left",
    )
    single_claim_flags = verified_claims.groupBy("gbifid").agg(
        expr("count(*) = 1 AS single_claim")
    )
    verified_with_consensus = with_trip_person(
        verified_claims.groupBy("gbifid", "object", TRIP_ID).agg(row_count), consensus
    )
    verified_flags = join_hot(
        verified_with_consensus, single_claim_flags, "gbifid"
    ).selectExpr(
        "gbifid",
        "object",
        "copies",
        "true AS verified",
        "single_claim",
        f"{TRIP_ID} <> {NOISE_CLUSTER_ID} AS trip_evidence",
        "profile_object IS NOT NULL AS trip_consensus",
    )
    stage_aggs = [f"sum(IF({stage}, copies, 0)) AS {stage}" for stage in STAGES]
    counts_by_id = (
        claim_counts.withColumn("collector_claims", lit(True))
        .unionByName(verified_flags, allowMissingColumns=True)
        .groupingSets([["gbifid"], ["object"]], "gbifid", "object")
        .agg(expr("grouping(object) = 0 AS by_person"), *map(expr, stage_aggs))
    )
    stage_metrics_sql = ", ".join(
        f"""named_struct(
            'stage_no', {stage_number}L,
            'stage', '{stage}',
            'claim_rows', coalesce(sum(IF(by_person, {stage}, 0)), 0),
            'specimens', count_if({stage} > 0 AND gbifid IS NOT NULL),
            'people', count_if({stage} > 0 AND object IS NOT NULL))"""
        for stage_number, stage in enumerate(STAGES, start=1)
    )
    return counts_by_id.selectExpr(f"array({stage_metrics_sql}) AS stages").select(
        inline("stages")
    )


def compute_claim_coverage(
    specimens: DataFrame, claims: DataFrame, verified_claims: DataFrame
) -> DataFrame:
    """Count the specimens per trip that are claimed, verified, or linked to related records by the portal."""
    claim_flags = claims.selectExpr("gbifid", "false AS verified").union(
        verified_claims.selectExpr("gbifid", "true")
    )
    claimed_specimens = claim_flags.groupBy("gbifid").agg(
        expr("bool_or(verified) AS verified")
    )
    counts_by_trip = (
        filter_clustered_rows(specimens)
        .join(claimed_specimens, "gbifid", "left")
        .groupBy(TRIP_ID)
        .agg(
            expr("count(*) AS specimens"),
            expr("count_if(isincluster) AS linked_specimens"),
            expr("count(verified) AS claimed_specimens"),
            expr("count_if(verified) AS verified_specimens"),
        )
    )
    return counts_by_trip.selectExpr(
        "*",
        "100D * linked_specimens / specimens AS linked_pct",
        "100D * verified_specimens / specimens AS verified_pct",
    )


def compute_coverage_by_country(attributed_specimens: DataFrame) -> DataFrame:
    """Compute trip, attribution and coordinate coverage per country and decade, per country, and overall."""
    count_columns = ("specimens", "in_trip", "attributed", "located")
    counts_by_trip = attributed_specimens.groupBy(
        "countrycode", decade("year").alias("decade"), valid_trip_id().alias("trip")
    ).agg(
        expr("count(*) AS specimens"),
        count(valid_trip_id()).alias("in_trip"),
        expr("count(profile_id) AS attributed"),
        count_if(has_coordinates()).alias("located"),
    )
    rollup_counts = counts_by_trip.rollup("countrycode", "decade").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'decade' WHEN 1 THEN 'country' ELSE 'total' END AS level"
        ),
        *(F.sum(name).alias(name) for name in count_columns),
        expr("count(DISTINCT trip) AS trips"),
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total.
    empty_total = attributed_specimens.sparkSession.range(0, 1, 1, 1).selectExpr(
        "'total' AS level"
    )
    return (
        rollup_counts.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", "countrycode", "decade")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in (*count_columns, "trips")
            )
        )
    )
