"""Compute the cardinality of set unions without materializing them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vasculum.scaling.joins import join_hot


def compute_union_sizes(owner_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``size`` and ``lowest`` member of the union of each owner's sets.

    ``owner_sets`` has distinct rows ``(owner, set_id)`` and ``members`` has distinct rows ``(set_id, member)``.
    Each owner's largest set is counted without being expanded, and its other sets are anti-joined against it.
    A large set shared by many owners therefore costs one row per owner instead of one per owner-member pair.
    """
    set_stats = members.groupBy("set_id").agg(
        expr("count(*) AS size"), expr("min(member) AS lowest")
    )
    largest_sets = (
        join_hot(owner_sets, set_stats, "set_id")
        .groupBy("owner")
        .agg(
            expr("max(struct(size, set_id)) AS largest"), expr("min(lowest) AS lowest")
        )
    )
    other_sets = join_hot(owner_sets, largest_sets, "owner").filter(
        "set_id <> largest.set_id"
    )
    other_members = join_hot(other_sets, members, "set_id").select(
        "owner", "largest.set_id", "member"
    )
    extra_counts = (
        join_hot(other_members, members, ["set_id", "member"], "left_anti")
        .groupBy("owner")
        .agg(expr("count(DISTINCT member) AS further"))
    )
    return largest_sets.join(extra_counts, "owner", "left").selectExpr(
        "owner", "largest.size + coalesce(further, 0) AS size", "lowest"
    )
