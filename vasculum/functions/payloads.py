"""Parse stored JSON responses from web registries."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, from_json, lit, size, transform, when

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(column: str, schema: str) -> Column:
    """Parse a JSON object using ``schema`` (``name: type, ...``). Return null for invalid JSON.

    Spark's parser stops at the end of the first value. Wrapping the payload in an outer object, followed
    by a sentinel field, lets it detect trailing content and truncation. The payload is also nested in a
    single-element array so that trailing members cannot be parsed as fields of the wrapper.
    """
    wrapped_json = concat(lit('{"answer":['), column, lit('],"complete":true}'))
    parsed = from_json(
        wrapped_json,
        f"answer array<struct<{schema}>>, complete boolean",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_payload(wrapper: Column) -> Column:
        return when(
            wrapper["complete"] & (size(wrapper["answer"]) == 1), wrapper["answer"][0]
        )

    return transform(array(parsed), unwrap_payload)[0]
