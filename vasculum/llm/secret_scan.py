"""Detect credentials and distinguish likely live secrets from examples by how many owners share them.

Regex patterns produce the candidates. A real credential belongs to one owner, however many of their repositories
contain it, while a key from a tutorial appears under many owners. Candidates are therefore hashed and counted by
distinct repositories and owners across the corpus. Secrets are never shuffled or stored in plaintext.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vasculum.llm.frames import evaluate_once, checkpoint_and_clean_shuffle
from vasculum.scaling.joins import join_hot


@dataclass(frozen=True)
class Detector:
    """A regex-based detector for one kind of secret.

    Candidates are the leftmost non-overlapping matches of ``pattern`` whose capture ``group`` has at least
    ``min_length`` characters. The group captures the secret and must end the match. A ``speculative`` pattern is
    prone to false positives, so its candidates are reported only if classified as live. A candidate's span covers
    the secret, or the entire match including the text before the secret if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    speculative: bool = False
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

BASE_DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, 2, 12, whole_match=True),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
DETECTORS = (
    *BASE_DETECTORS,
    # Documented token prefixes of code hosting, chat and payment services.
    Detector(
        "service_token", r"(?:gh[opusr]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{20,}"
    ),
    Detector(
        "private_key",
        r"BEGIN [A-Z ]*PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]+[A-Za-z0-9+/=])",
        1,
        40,
    ),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6, speculative=True),
    Detector("opaque", r"[A-Za-z0-9+/_-]{32,}={0,2}", speculative=True),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxxxx|123456|abcdefg"
)
_MIN_DISTINCT_CHARS = 6


def scan_secrets(
    docs: DataFrame,
    *,
    owner: str = "owner",
    repository: str = "repository",
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
) -> DataFrame:
    """Return the ``doc_id`` and ``findings`` of each row of ``docs``, with findings sorted by start, then detector.

    A finding has the detector's ``kind``, its span's ``start`` and exclusive ``end`` in code points, the
    ``secret_sha256``, the counts of ``repositories`` and ``owners`` that have the secret, and a ``verdict``:

    - ``example``: it appears under at least ``example_owners`` owners;
    - ``placeholder``: it lacks letters, digits or enough distinct characters, or matches a placeholder pattern;
    - ``shared``: it looks real and has more than one owner;
    - ``live``: it looks real and has one owner.

    ``owner`` and ``repository`` are column names; all nulls count as a single owner or repository. Null or empty
    text has no findings. Duplicate rows get the same findings and do not inflate the counts.
    """
    matches = concat(
        *(
            _extract_matches(col("text"), index, detector)
            for index, detector in enumerate(detectors)
        )
    )
    scanned = checkpoint_and_clean_shuffle(
        docs.select(
            monotonically_increasing_id(), "doc_id", owner, repository, matches
        ).toDF("row", "doc_id", "owner", "repository", "matches")
    )
    candidates = checkpoint_and_clean_shuffle(
        _resolve_candidate_spans(scanned, detectors)
    )
    secret_counts = (
        candidates.select("secret_sha256", "owner", "repository")
        .distinct()
        .groupBy("secret_sha256", "owner")
        .count()
        .groupBy("secret_sha256")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(~col("looks_real"), "placeholder")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    finding = struct(
        "kind", "start", "end", "secret_sha256", "repositories", "owners", "verdict"
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", finding.alias("finding")))
    )
    findings = (
        join_hot(candidates, secret_counts, "secret_sha256")
        .withColumn("verdict", verdict)
        .filter("verdict = 'live' OR NOT speculative")
        .groupBy("row")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _extract_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return each match's secret hash and length, span width, and end offset relative to the previous match's end."""

    def to_match_struct(parts: Column) -> Column:
        secret = parts["secret"]
        looks_real = (
            secret.rlike("[A-Za-z]")
            & secret.rlike("[0-9]")
            & (size(array_distinct(split(secret, ""))) >= _MIN_DISTINCT_CHARS)
            & ~secret.rlike(_PLACEHOLDER_PATTERN)
        )
        return struct(
            lit(detector_index).alias("detector"),
            (length(parts["gap"]) + length(parts["match"])).alias("advance"),
            length(secret).alias("length"),
            length(parts["match"] if detector.whole_match else secret).alias("width"),
            sha2(secret, 256).alias("secret_sha256"),
            looks_real.alias("looks_real"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        secrets = regexp_extract_all(text, lit(detector.pattern), detector.group)
        parts = arrays_zip(gaps, matches, secrets).cast(
            "array<struct<gap: string, match: string, secret: string>>"
        )
        return when(size(matches) > 0, transform(parts, to_match_struct)).otherwise(
            array()
        )

    return evaluate_once(
        regexp_extract_all(text, lit(detector.pattern), 0), build_match_array
    )


def _resolve_candidate_spans(
    scanned: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per candidate with its span, dropping speculative candidates contained in another span."""

    def get_detector_attr(name: str) -> Column:
        return lit([getattr(detector, name) for detector in detectors])[col("detector")]

    span_window = Window.partitionBy("row").orderBy("start", desc("end"), "detector")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        scanned.select(
            "row", "owner", "repository", posexplode("matches").alias("place", "match")
        )
        .select("row", "owner", "repository", "place", "match.*")
        .repartition("row")
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy("row", "detector").orderBy("place")
            ),
        )
        .filter(col("length") >= get_detector_attr("min_length"))
        .withColumns(
            {
                "start": expr("end - width"),
                "kind": get_detector_attr("kind"),
                "speculative": get_detector_attr("speculative"),
            }
        )
        .withColumn("covered_to", max_previous_end)
        .filter("NOT speculative OR end > coalesce(covered_to, 0)")
    )
