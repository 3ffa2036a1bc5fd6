"""Parse numbers stored as strings, often by tools that write 191 as ``191.0``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from vasculum.columns import quoted

# Matches a decimal number. Capture groups: sign, integer digits, fractional digits and exponent.
_DECIMAL_PATTERN = (
    r"r'^ *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z'"
)


def whole_number(column: str) -> Column:
    """Parse a decimal number as a 64-bit integer. Return null if it is malformed, fractional or out of range.

    ``191``, ``191.0`` and ``1910e-1`` all parse to 191. The decimal point is shifted with string operations,
    which avoids floating-point precision loss and rounding of fractional values.
    """
    text = f"CAST({quoted(column)} AS STRING)"
    digits = (
        f"TRIM(TRAILING '0' FROM regexp_replace({text}, {_DECIMAL_PATTERN}, '$1$2$3'))"
    )
    exponent = f"coalesce(try_cast(regexp_extract({text}, {_DECIMAL_PATTERN}, 4) AS DOUBLE), 0)"
    decimal_position = (
        f"length(regexp_replace({text}, {_DECIMAL_PATTERN}, '$1$2')) + {exponent}"
    )
    return expr(rf"""
        CASE WHEN {text} RLIKE r'^-?[0-9]{{1,18}}(?:\.0)?\z'
               THEN CAST(substring_index({text}, '.', 1) AS BIGINT)
             WHEN {text} IS NULL OR {text} NOT RLIKE {_DECIMAL_PATTERN} THEN NULL
             WHEN {digits} IN ('', '+', '-') THEN 0
             WHEN {decimal_position} - length({digits}) BETWEEN 0 AND 18
               THEN try_cast(rpad({digits}, CAST({decimal_position} AS INT), '0') AS BIGINT)
        END""")


def decimal_number(column: str) -> Column:
    """Parse a decimal number as a double. Return null for non-numeric strings, ``NaN`` and ``Infinity``."""
    text = quoted(column)
    return expr(
        f"CASE WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN try_cast({text} AS DOUBLE) END"
    )


def truth_value(column: str) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean. Return null for any other value."""
    text = f"CAST({quoted(column)} AS STRING)"
    return expr(
        rf"CASE WHEN {text} RLIKE r'^(?i:true|false)\z' THEN CAST({text} AS BOOLEAN) END"
    )


def main_number(column: str) -> Column:
    """Normalize a record number string: ``12.0`` becomes ``12``, while ``12a`` and ``012`` are unchanged."""
    text = quoted(column)
    return expr(
        rf"IF({text} RLIKE r'^[0-9]++\.0\z', substring_index({text}, '.', 1), {text})"
    )


def parse_record_number(column: str) -> Column:
    """Parse a record number as an integer. Return null unless it is 1 to 18 digits with an optional ``.0`` suffix."""
    return expr(
        rf"CAST(nullif(regexp_extract({quoted(column)}, r'^([0-9]{{1,18}})(?:\.0)?\z'), '') AS BIGINT)"
    )


def decade(column: str) -> Column:
    """Round a year down to a multiple of ten."""
    year = quoted(column)
    return expr(f"try_subtract({year}, pmod({year}, 10))")


def floor_divide(column: str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    value = quoted(column)
    return expr(f"{value} DIV {divisor:d} - IF({value} % {divisor:d} < 0, 1, 0)")
