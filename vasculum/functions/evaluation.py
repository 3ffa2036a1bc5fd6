"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Spark inlines an ordinary column's expression into every filter and join condition that references
    it. Generator output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    return explode(array(expression))
