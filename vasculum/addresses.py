"""URL prefixes used to parse inputs and build output links."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Recognised licence URLs mapped to their display labels.
LICENCE_LABELS = {"http://licences.example/by-nc/4.0/legalcode": "CC BY-NC 4.0"}


@dataclass(frozen=True)
class Addresses:
    """Prefixes for building URLs from bare IDs. Override them to match your data portal."""

    specimen: str = "https://specimens.example/occurrence/"
    term: str = "http://terms.example/dwc/iri/"
    orcid: str = "https://orcid.example/"
    wikidata: str = "http://wikidata.example/entity/"
    dataset: str = "https://specimens.example/dataset/"
    person: str = "https://people.example/"
    trip: str = "/cluster/"
    doi: str = "https://doi.example/"
    licence_labels: Mapping[str, str] = field(default_factory=LICENCE_LABELS.copy)


DEFAULT_URL_PREFIXES = Addresses()
