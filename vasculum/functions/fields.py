"""Parse lines of delimited text into fields.

A field that starts with a double quote may contain separators and must end with its closing quote. Quotes elsewhere
are treated as literal characters.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_OPEN_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'


def _build_field_pattern(separator: str) -> str:
    """Build a regex that matches one field (captured as group 1) and its trailing separator."""
    escaped_separator = re.escape(separator)
    return f'({_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^{escaped_separator}]*+){escaped_separator}'


def split_raw_fields(line: Column | str, separator: str) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first field with invalid quoting."""
    return regexp_extract_all(
        concat(line, lit(separator)), lit(rf"\G{_build_field_pattern(separator)}"), 1
    )


def has_valid_quoting(line: Column, separator: str) -> Column:
    return concat(line, lit(separator)).rlike(
        rf"^(?:{_build_field_pattern(separator)})*+\z"
    )


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether a line has valid quoting except for a missing closing quote in its last field."""
    return line.contains('"') & line.rlike(
        rf"^(?:{_build_field_pattern(separator)})*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def parse_fields(line: Column, separator: str) -> Column:
    """Parse a line into field values, or null if its quoting is invalid. Only unquoted empty fields become null."""
    raw_fields = when(~line.contains('"'), split(line, re.escape(separator))).when(
        has_valid_quoting(line, separator), split_raw_fields(line, separator)
    )
    return transform(raw_fields, lambda field: when(field != "", _unquote(field)))


def field_text(field: Column) -> Column:
    """Unquote a raw field. Return null for an empty field, quoted or not."""
    return when(~field.isin("", '""'), _unquote(field))


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
