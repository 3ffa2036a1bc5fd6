"""Process the change feed of claims added and removed since the dump. All functions support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from vasculum.addresses import DEFAULT_URL_PREFIXES, Addresses
from vasculum.columns import IS_DELETED, TRIPLE_COLUMNS
from vasculum.functions.identifiers import extract_person_id

# Changes to the same claim are ordered by these columns. The highest version applies, regardless of arrival order.
CHANGE_VERSION = ("changed_at", "change_id")

ACTIVITY_KEY = ["activity_date", "object"]


def _rejection_reason(max_delay_hours: int | None) -> Column:
    invalid_reason = expr(
        """
        CASE WHEN (change_kind IN ('add', 'remove')) IS NOT TRUE THEN 'unknown_kind'
             WHEN changed_at IS NULL THEN 'missing_time'
             WHEN subject IS NULL OR predicate IS NULL OR object IS NULL THEN 'incomplete_claim' END"""
    )
    if max_delay_hours is None:
        return invalid_reason
    late_reason = expr(
        f"IF(received_at > changed_at + INTERVAL {max_delay_hours:d} HOURS, 'too_late', NULL)"
    )
    return coalesce(invalid_reason, late_reason)


def filter_valid_changes(
    changes: DataFrame, max_delay_hours: int | None = None
) -> DataFrame:
    """Return timestamped additions and removals of complete claims, optionally dropping late arrivals."""
    return changes.filter(_rejection_reason(max_delay_hours).isNull())


def filter_invalid_changes(
    changes: DataFrame, max_delay_hours: int | None = None
) -> DataFrame:
    """Return the changes rejected by ``filter_valid_changes``, each with its rejection ``reason``."""
    return changes.withColumn("reason", _rejection_reason(max_delay_hours)).filter(
        "reason IS NOT NULL"
    )


def to_claim_edits(changes: DataFrame) -> DataFrame:
    """Convert valid changes to upserts and deletes for a claims table: the raw triple, version and deletion flag."""
    return filter_valid_changes(changes).selectExpr(
        *TRIPLE_COLUMNS, *CHANGE_VERSION, f"change_kind = 'remove' AS {IS_DELETED}"
    )


def to_dated_changes(
    changes: DataFrame, url_prefixes: Addresses = DEFAULT_URL_PREFIXES
) -> DataFrame:
    """Select each change's id, kind, activity date and person id without its URL prefix."""
    activity_date = expr("date(changed_at) AS activity_date")
    return changes.select(
        "change_id",
        "change_kind",
        activity_date,
        extract_person_id("object", url_prefixes).alias("object"),
    )


def count_daily_activity(dated_changes: DataFrame) -> DataFrame:
    """Count claims added and removed per day and person. Expects valid, deduplicated ``to_dated_changes`` output."""
    return dated_changes.groupBy(ACTIVITY_KEY).agg(
        expr("count_if(change_kind = 'add') AS added"),
        expr("count_if(change_kind = 'remove') AS removed"),
    )
