"""Column name constants shared across jobs."""

TRIP_ID = "cluster_stage1_id"
SURNAME = "recordedby_first_familyname"
RECORD_NUMBER = "recordnumber_mainnumber"
DAY_OFFSET = "eventdate_day_offset"
MIN_DAY_OFFSET = "eventdate_day_offset_min"
MAX_DAY_OFFSET = "eventdate_day_offset_max"
LATITUDE = "decimallatitude"
LONGITUDE = "decimallongitude"
MATCH_KEY = "reconciliation_backend_key"
TRIPLE_COLUMNS = ("subject", "predicate", "object")

# Tombstone flag: marks a change record that deletes its key from a table.
IS_DELETED = "is_deleted"

# Trip ID for specimens that clustering could not assign to a trip.
NOISE_CLUSTER_ID = -1


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
