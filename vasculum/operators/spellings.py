"""Cluster spelling variants of collector surnames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from vasculum.columns import SURNAME
from vasculum.functions.text import phrase
from vasculum.graphs.components import connected_components, with_component
from vasculum.operators.cleaning import valid_trip_id
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize

# Below this length, a one-character difference is more likely a different name than a typo.
MIN_FUZZY_MATCH_LENGTH = 4


def unify_spellings(specimens: DataFrame) -> DataFrame:
    """Map each surname to its canonical spelling, the variant in its group with the most specimens.

    Surnames are grouped if they match ignoring case, accents and punctuation, or are one edit apart within a trip.
    """
    grouped = specimens.dropna(subset=SURNAME).groupBy(
        col(SURNAME).alias("surname"), valid_trip_id().alias("trip")
    )
    variant_counts = materialize(grouped.count().withColumn("plain", phrase("surname")))
    # A surname with no letters or digits gets its own node, which cannot collide with a normalized form.
    surnames = variant_counts.groupBy(
        "surname", expr("IF(plain = '', surname, plain) AS node")
    )
    totals = surnames.agg(F.sum("count").alias("specimens"))
    clustered = materialize(
        with_component(
            totals, "node", connected_components(_build_typo_edges(variant_counts))
        )
    )
    component_stats = clustered.groupBy("component").agg(
        expr("min(struct(-specimens, surname)).surname AS standard_surname"),
        expr("count(*) AS spellings"),
        expr("sum(specimens) AS group_specimens"),
    )
    return join_hot(clustered, component_stats, "component").drop("component", "node")


def _build_typo_edges(variant_counts: DataFrame) -> DataFrame:
    """Build edges connecting a trip's normalized surnames at edit distance 1, without pairwise comparison.

    Each form is expanded into patterns by substituting or inserting one wildcard. Distinct forms share a pattern
    if and only if they are one edit apart, so it is enough to link each to the first form with that pattern.
    """
    forms = (
        variant_counts.filter(
            f"trip IS NOT NULL AND length(plain) >= {MIN_FUZZY_MATCH_LENGTH}"
        )
        .select("trip", "plain")
        .distinct()
    )
    forms = materialize(forms.withColumn("form", monotonically_increasing_id()))
    pattern_sql = (
        "left(plain, place DIV 2) || '*' || substring(plain, (place + 1) DIV 2 + 1)"
    )
    patterns = forms.selectExpr(
        "*", "explode(sequence(0, 2 * length(plain))) AS place"
    ).selectExpr("form", f"unhex(md5(trip || ' ' || {pattern_sql})) AS pattern")
    pattern_stats = patterns.groupBy("pattern").agg(
        F.min("form").alias("first"), count("*").alias("forms")
    )
    id_pairs = (
        join_hot(patterns, pattern_stats.filter("forms > 1"), "pattern")
        .select("form", "first")
        .distinct()
    )
    edges = id_pairs.join(forms.selectExpr("form", "plain AS a"), "form")
    return join_hot(edges, forms.selectExpr("form AS first", "plain AS b"), "first")
