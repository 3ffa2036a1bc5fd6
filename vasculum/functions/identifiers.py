"""Parse person IDs and build links from IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace, struct, to_json, when

from vasculum.addresses import Addresses


def remove_prefixes(column: Column | str, *prefixes: str) -> Column:
    """Remove each literal prefix wherever it occurs. URL variants that do not match exactly are left unchanged."""
    for prefix in prefixes:
        column = replace(column, lit(prefix))
    return column


def extract_person_id(column: Column | str, url_prefixes: Addresses) -> Column:
    """Extract the ORCID or Wikidata ID from a person's URL."""
    return remove_prefixes(column, url_prefixes.orcid, url_prefixes.wikidata)


def is_orcid(column: str) -> Column:
    """Check whether an ID matches the ORCID format. The check digit is not validated."""
    return col(column).rlike(r"^[0-9X]{4}(?:-[0-9X]{4}){3}\z")


def is_wikidata(column: str) -> Column:
    """Check whether an ID starts with ``Q`` and should be looked up as a Wikidata ID."""
    return col(column).startswith("Q")


def id_scheme(column: str) -> Column:
    """Classify an ID as ``wikidata``, ``orcid`` or ``other`` based on its format."""
    return (
        when(is_wikidata(column), "wikidata")
        .when(is_orcid(column), "orcid")
        .otherwise("other")
    )


def url(prefix: str, column: Column | str) -> Column:
    """Return the URL for an ID, or null if the ID is null."""
    return concat(lit(prefix), column)


def link(prefix: str, column: str) -> Column:
    """Build a link as a JSON string with ``href`` and ``label``. A numeric ID stays a JSON number."""
    fields = struct(url(prefix, column).alias("href"), col(column).alias("label"))
    return to_json(fields, {"ignoreNullFields": "false"})
