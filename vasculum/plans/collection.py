"""Input tables for a run and the DataFrames derived from them, each defined once and evaluated lazily."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from vasculum.addresses import DEFAULT_URL_PREFIXES, Addresses
from vasculum.columns import SURNAME, TRIP_ID, TRIPLE_COLUMNS
from vasculum.operators import attribution, claims, cleaning, datasets, keys, people
from vasculum.sources.inputs import Inputs, Locations
from vasculum.sources.schemas import SCHEMAS
from vasculum.sources.scratch import materialize


class Collection:
    """A specimen collection with its trips, claims and people.

    Every job accepts an instance in place of a folder, which lets callers override ``addresses``. An instance
    sees the input files as they were on first access, so create a new one after they change.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        addresses: Addresses = DEFAULT_URL_PREFIXES,
    ) -> None:
        self.spark = spark
        self.inputs = Inputs(spark, locations)
        self.addresses = addresses
        self._verified_once = False

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Collection":
        return source if isinstance(source, Collection) else cls(spark, source)

    @cached_property
    def occurrences(self) -> DataFrame:
        """Raw specimen records."""
        return self.inputs.read("occurrences")

    @cached_property
    def specimens(self) -> DataFrame:
        """Specimen records with repaired trip ids."""
        return cleaning.repair_ids(self.occurrences)

    @cached_property
    def labels(self) -> DataFrame:
        """Specimen columns needed for verification and attribution: id, trip id and collector surname."""
        return self.specimens.select("gbifid", TRIP_ID, SURNAME)

    @cached_property
    def summaries(self) -> DataFrame:
        """All trip summaries, with repaired ids."""
        return cleaning.repair_ids(self.inputs.read("trip_summaries"))

    @cached_property
    def trips(self) -> DataFrame:
        """Valid trip summaries: those with a unique, non-null id."""
        return cleaning.filter_unique_keys(self.summaries, TRIP_ID)

    @cached_property
    def profiles(self) -> DataFrame:
        return self.inputs.read("profiles")

    @cached_property
    def claim_dump(self) -> DataFrame:
        return self.inputs.read("claims").select(*TRIPLE_COLUMNS)

    @cached_property
    def role_claims(self) -> DataFrame:
        return claims.assign_claim_roles(self.claim_dump, self.addresses)

    @cached_property
    def collector_claims(self) -> DataFrame:
        return claims.filter_claims_by_role(
            self.claim_dump, claims.COLLECTOR, self.addresses
        )

    def verified_on(self, specimens: DataFrame) -> DataFrame:
        """Return verified claims joined to ``specimens``, using the ``verified_claims`` input if supplied."""
        if "verified_claims" not in self.inputs:
            return claims.verify_claims(
                self.collector_claims.drop("subject"), specimens, self.profiles
            )
        precomputed_df = self.inputs.read("verified_claims").filter(
            "family_name_agreement"
        )
        return claims.join_claims_to_specimens(
            precomputed_df.selectExpr("subject AS gbifid", "predicate", "object"),
            specimens,
        )

    @cached_property
    def verified(self) -> DataFrame:
        """Verified claims with ``gbifid``, ``predicate``, ``object`` and the surname on the label."""
        return self.verified_on(self.occurrences.select("gbifid", SURNAME))

    @cached_property
    def verified_with_trip(self) -> DataFrame:
        return self.verified_on(self.labels)

    def verify_once(self) -> "Collection":
        """Materialize the verified claims for jobs that reuse them."""
        if not self._verified_once:
            self.verified = self.verified_with_trip = materialize(
                self.verified_with_trip
            )
            self._verified_once = True
        return self

    def verified_counts(self, per_trip: bool = False) -> DataFrame:
        """Count verified ``claims`` by person and surname, for jobs that only need aggregates."""
        group_cols, specimens = (
            ([TRIP_ID], self.specimens) if per_trip else ([], self.occurrences)
        )
        if "verified_claims" in self.inputs:
            return self.verified_with_trip.groupBy(*group_cols, "object", SURNAME).agg(
                expr("count(*) AS claims")
            )
        return claims.count_verified(
            self.collector_claims,
            specimens.select("gbifid", SURNAME, *group_cols),
            self.profiles,
            group_cols,
        )

    @cached_property
    def evidence(self) -> DataFrame:
        """People and surnames in the verified claims for each valid trip id."""
        verified_df = (
            self.verified_with_trip
            if self._verified_once
            else self.verified_counts(per_trip=True)
        )
        return attribution.trip_evidence(verified_df)

    @cached_property
    def directory(self) -> DataFrame:
        """Lookup table of names by person id, built from profiles and the person registry."""
        return people.build_name_directory(
            self.profiles, self.inputs.read("person_payloads")
        )

    @cached_property
    def names(self) -> DataFrame:
        """Lookup table of names by person id, read from the ``people`` input if supplied."""
        return self.inputs.read("people") if "people" in self.inputs else self.directory

    @cached_property
    def consensus(self) -> DataFrame:
        """The consensus person for each trip that has one."""
        return attribution.trip_consensus(self.evidence, self.names)

    @cached_property
    def attributed_specimens(self) -> DataFrame:
        return attribution.with_specimen_person(self.specimens, self.verified)

    @cached_property
    def attributed_trips(self) -> DataFrame:
        """Valid trip summaries with their attributed person."""
        return attribution.with_trip_person(self.trips, self.consensus)

    @cached_property
    def event_keys(self) -> DataFrame:
        return keys.event_keys(self.specimens)

    @cached_property
    def dataset_registry(self) -> DataFrame:
        return datasets.parse_provenance(
            self.inputs.read("dataset_payloads"), self.addresses
        )

    def requests(self, service: str, **parameters: object) -> DataFrame:
        """Return the stored requests for a service, or a single request built from ``parameters`` if any is set."""
        if all(value is None for value in parameters.values()):
            return self.inputs.read("lookup_requests").filter(col("service") == service)
        column_types = SCHEMAS["lookup_requests"].types
        parameter_cols = (
            lit(value).cast(column_types[name]).alias(name)
            for name, value in parameters.items()
        )
        return self.spark.range(0, 1, 1, 1).select(
            col("id").alias("request_id"), *parameter_cols
        )


Source = Locations | Collection
