"""Deterministic train/test split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

HOLDOUT_MODULUS = 5


def is_held_out(column: str) -> Column:
    """Return true where an integer column is a multiple of ``HOLDOUT_MODULUS``. Nulls evaluate to false.

    Splitting by trip or collector number keeps duplicate specimens from one collecting event in the same split.
    """
    return expr(f"({column} % {HOLDOUT_MODULUS} = 0) IS TRUE")
