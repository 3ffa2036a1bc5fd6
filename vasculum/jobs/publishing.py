"""Jobs that build and query the linked tables."""

from pyspark.sql import DataFrame, SparkSession

from vasculum.plans.collection import Collection, Source
from vasculum.plans.editions import build_editions
from vasculum.plans.linked_tables import LinkedTables, build
from vasculum.sources.stored import resolve_output_folder


def build_linked_tables(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Build the five linked tables from the raw inputs and return a summary of each.

    ``occ``, ``cluster``, ``profile``, ``dataset`` and ``reconcile_rb_rn_yr`` are registered as views.
    A rerun with the same output only recomputes stages that are incomplete or whose inputs changed.
    """
    tables = build(Collection.of(spark, source), resolve_output_folder(spark, output))
    tables.register_views()
    return tables.describe()


def build_country_editions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    country: str | None = None
) -> DataFrame:
    """Build the linked tables for each country, or only for ``country``, and return counts per edition.

    A cross-border trip appears in each country's edition and is attributed using only that country's evidence.
    """
    return build_editions(
        Collection.of(spark, source), resolve_output_folder(spark, output), country
    )


def expand_references(
    spark: SparkSession, source: Source, *, built: str | None = None
) -> DataFrame:
    """Denormalise the linked tables to one row per specimen. ``built`` is the output path of a previous build."""
    return _get_linked_tables(spark, source, built).flattened()


def orphan_references(
    spark: SparkSession, source: Source, *, built: str | None = None
) -> DataFrame:
    """Find orphaned foreign keys in the linked tables. ``built`` is the output path of a previous build."""
    return _get_linked_tables(spark, source, built).orphans()


def _get_linked_tables(
    spark: SparkSession, source: Source, built: str | None
) -> LinkedTables:
    return (
        LinkedTables.open(spark, built)
        if built
        else LinkedTables.derive(Collection.of(spark, source))
    )
