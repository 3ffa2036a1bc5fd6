"""Parse, validate and upsert raw lines from specimen deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, transform

from vasculum.columns import LATITUDE, LONGITUDE, RECORD_NUMBER, SURNAME, TRIP_ID
from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.fields import field_text, split_raw_fields
from vasculum.functions.numbers import decimal_number, truth_value, whole_number

# Input fields in file order, mapped to their parsers.
FIELDS = {
    "gbifid": whole_number,
    TRIP_ID: whole_number,
    "recordedby": col,
    SURNAME: col,
    RECORD_NUMBER: col,
    "eventdate": col,
    "year": whole_number,
    "countrycode": col,
    "locality": col,
    LATITUDE: decimal_number,
    LONGITUDE: decimal_number,
    "hascoordinate": truth_value,
    "scientificname": col,
    "datasetkey": col,
}

# Deduplication keeps each specimen's latest line by these columns, regardless of arrival order.
LINE_VERSION = ("exported_at", "line_id")

ACCEPTED = "ok"
IGNORED_STATUSES = ("blank", "header")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each raw ``line`` into a ``status`` and typed fields. Fields are null unless the status is ``ok``.

    Spark's CSV parser silently repairs malformed quoting, so lines are split with a regex that stops at the error.
    Short lines are padded with nulls.
    """
    split_lines = lines.withColumn(
        "_raw", prevent_inlining(split_raw_fields("line", "\t"))
    )
    string_fields = split_lines.withColumn(
        "_texts", transform("_raw", field_text)
    ).selectExpr(
        "*", *(f"get(_texts, {index}) AS {name}" for index, name in enumerate(FIELDS))
    )
    typed_fields = string_fields.withColumns(
        {name: parser(name) for name, parser in FIELDS.items()}
    )
    status_sql = rf"""CASE WHEN line IS NULL OR line = '' THEN 'blank'
                       WHEN substring_index(line, '\t', 1) = 'gbifid' THEN 'header'
                       WHEN array_join(_raw, '\t') <> line THEN 'bad_quoting'
                       WHEN size(_raw) > {len(FIELDS)} THEN 'too_long'
                       WHEN gbifid IS NULL THEN 'bad_id'
                       ELSE '{ACCEPTED}' END"""
    return typed_fields.withColumn(
        "status", prevent_inlining(expr(status_sql))
    ).selectExpr(
        *lines.columns,
        "status",
        *(f"IF(status = '{ACCEPTED}', {name}, NULL) AS {name}" for name in FIELDS),
    )


def filter_accepted_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the typed fields and version columns of valid lines."""
    return parsed_lines.filter(col("status") == ACCEPTED).select(*FIELDS, *LINE_VERSION)


def filter_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return malformed lines with their text, file name and ``reason``. Headers and blank lines are ignored."""
    malformed = parsed_lines.filter(~col("status").isin(ACCEPTED, *IGNORED_STATUSES))
    return malformed.selectExpr("line_id", "file_name", "line", "status AS reason")


def upsert_with_outcomes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert deduplicated ``updates`` into ``target`` on ``gbifid``, returning all specimens with their ``outcome``."""
    value_columns = [name for name in FIELDS if name != "gbifid"]
    before = target.select("gbifid", struct(value_columns).alias("before"))
    after = updates.select("gbifid", struct(value_columns).alias("after"), "line_id")
    # Avoid a full outer join, which would shuffle the entire target table even for a small batch.
    inserts = after.join(target.select("gbifid"), "gbifid", "left_anti")
    combined = before.join(after, "gbifid", "left").unionByName(
        inserts, allowMissingColumns=True
    )
    merged = combined.selectExpr(
        "gbifid",
        "coalesce(after, before) AS latest",
        "CASE WHEN before IS NULL THEN 'inserted' WHEN before <> after THEN 'updated' ELSE 'unchanged' END AS outcome",
        "line_id",
    )
    return merged.select("gbifid", "latest.*", "outcome", "line_id")
