"""Schemas of the input tables."""

from dataclasses import dataclass


class InputError(ValueError):
    """Raised when an input is missing, lacks a required column or is inconsistent."""


@dataclass(frozen=True)
class TableSchema:
    """A table's column types and required columns.

    An input may omit other declared columns as long as the job does not use them. Undeclared
    columns pass through unchanged.
    """

    ddl: str
    required: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))


_PAYLOAD_SCHEMA = TableSchema("id string, payload string", required=("id", "payload"))

SCHEMAS = {
    "occurrences": TableSchema(
        """gbifid bigint, institutionid string, basisofrecord string, catalognumber string,
        recordnumber string, recordnumber_contains_numerals boolean, recordnumber_contains_year boolean,
        recordedby string, recordedby_has_personal_name boolean, recordedbyid string,
        georeferenceverificationstatus string, othercatalognumbers string, fieldnumber string,
        fieldnumber_contains_numerals boolean, eventdate string, eventdate_day_offset bigint,
        year bigint, month bigint, day bigint, verbatimeventdate string, habitat string,
        fieldnotes string, eventremarks string, countrycode string, locality string,
        verbatimlocality string, decimallatitude double, decimallongitude double,
        scientificname string, datasetkey string, elevation double, elevationaccuracy double,
        nontaxonomicissue string, mediatype string, v_associatedmedia string, hascoordinate boolean,
        hasgeospatialissues boolean, issequenced boolean, institutionkey string, collectionkey string,
        isincluster boolean, recordnumber_mainnumber string, recordedby_first_familyname string,
        recordedby_team_familynames string, eventdate_eligible boolean, recordnumber_eligible boolean,
        recordedby_eligible boolean, cluster_stage1_id string""",
        required=("gbifid", "cluster_stage1_id", "recordedby_first_familyname"),
    ),
    "trip_summaries": TableSchema(
        """cluster_stage1_id string, recordedby_first_familyname string, num_records bigint,
        recordedby_unique bigint, recordnumber_unique bigint, eventdate_unique bigint,
        eventdate_day_offset_min bigint, eventdate_day_offset_max bigint, year_min bigint,
        year_max bigint, countrycode_unique bigint, duration_days bigint, hascoordinate_count bigint,
        hascoordinate_pct double, days_active_pct double, habitat string, itinerary string,
        collecting_areas string, placenames string, regional_units string""",
        required=("cluster_stage1_id",),
    ),
    "claims": TableSchema(
        "subject string, predicate string, object string",
        required=("subject", "predicate", "object"),
    ),
    "profiles": TableSchema(
        "family string, given string, orcid string, wikidata string",
        required=("family", "given", "orcid", "wikidata"),
    ),
    "person_payloads": _PAYLOAD_SCHEMA,
    "dataset_payloads": _PAYLOAD_SCHEMA,
    "download_payloads": _PAYLOAD_SCHEMA,
    "occurrence_lines": TableSchema(
        "line_id bigint, file_name string, exported_at timestamp_ntz, delivered_at timestamp_ntz, line string",
        required=("line_id", "file_name", "exported_at", "line"),
    ),
    "claim_changes": TableSchema(
        """change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, change_kind string,
        subject string, predicate string, object string""",
        required=(
            "change_id",
            "changed_at",
            "change_kind",
            "subject",
            "predicate",
            "object",
        ),
    ),
    "lookup_requests": TableSchema(
        """request_id bigint, requested_at timestamp_ntz, service string, query_text string,
        max_results bigint, collector_surname string, record_number string, year bigint, cluster_id string""",
        required=("request_id", "service"),
    ),
    "trip_assignments": TableSchema(
        "cluster_stage1_id string, profile string",
        required=("cluster_stage1_id", "profile"),
    ),
    # Outputs of upstream jobs. When supplied, they are used instead of being recomputed.
    "verified_claims": TableSchema(
        "subject bigint, predicate string, object string, family_name_agreement boolean",
        required=("subject", "predicate", "object", "family_name_agreement"),
    ),
    "people": TableSchema(
        "object string, family string, given string",
        required=("object", "family", "given"),
    ),
}
