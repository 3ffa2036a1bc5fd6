"""Generate a small dataset in which nearly every row is an edge case.

All names, ids and texts are synthetic, and malformed values are intentional. Values are drawn from small pools,
so duplicate keys and ties are common and the data is skewed towards one trip, person and surname.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import claim

NAN = float("nan")
INFINITY = float("inf")
LARGEST = 2**63 - 1

ORCIDS = [f"9000-0002-0000-000{digit}" for digit in "12345X"]
WIKIDATA_IDS = ["Q1", "Q2", "Q3", "Q4"]
SURNAMES = [
    "Arn",
    "ARN",
    " Arn\t",
    "Arn-",
    "-Bel",
    "Bel",
    "van Arn",
    "de\N{NO-BREAK SPACE}Wit",
    "Müller",
    "Muller",
]
SURNAMES += [
    "Жуков",
    "O'Brien",
    "",
    "de la van der Berg-Holt",
    "A\N{MATHEMATICAL BOLD SMALL A}n",
    None,
]
TRIP_IDS = [
    "-1",
    "-1.0",
    " 2.0 ",
    "30e-1",
    "+4",
    "0",
    "-7",
    "1.5",
    "nan",
    "",
    "9007199254740993",
    "1e30",
    None,
]
NUMBERS = [
    "12",
    "12.0",
    "012",
    "12a",
    "13",
    "15.0",
    "20",
    "36",
    "41",
    "70",
    "1.5.0",
    "9" * 18,
    "9" * 19,
    "",
    None,
]
YEARS = [1964, 1964, 1964, 1965, 1966, 1899, 0, -5, 9999, None]
DATES = [
    "1964-03-02",
    "1964-03-02",
    "1964-03-03",
    "1964",
    "1964-03-02T10:00",
    "1964-03-02/1964-03-04",
    "",
    None,
]
COORDINATES = [
    0.0,
    0.0,
    -0.0,
    1.5,
    -1.5,
    2.25,
    3.0000004,
    3.0000006,
    90.0,
    -90.0,
    179.9,
    180.0,
    200.0,
    NAN,
    INFINITY,
    None,
]
PLACE_WORDS = [
    "Río",
    "rio",
    "Alto",
    "ridge",
    "RIDGE",
    "camp",
    "5",
    "km",
    "of",
    "Жук",
    "old",
    "mount",
    "łąka",
    "north",
]
TEXTS = [
    "",
    " ",
    "NA",
    "null",
    '"',
    '"quoted" start',
    "a\tb",
    "a,b",
    "two\nlines",
    "cr\ronly",
    "cr\r\nlf",
    "back\\",
]
TEXTS += ["#hash", " padded ", "\N{ZERO WIDTH NO-BREAK SPACE}mark", "--", '""', None]
COUNTRIES = ["XA", "XA", "XA", "XB", "NA", "xa", "", "X/Y", None]
DATASETS = ["d1", "d1", "d2", "d3", "D3", "unknown", "", None]
FLAGS = [True, True, False, None]
START_TIME = datetime(2026, 1, 1, 23)


def tables(seed: int, num_specimens: int = 600) -> dict[str, list[dict]]:
    rng = Random(seed)
    gbifids = [*range(1, num_specimens - 2), -3, 2**53 + 1, LARGEST]
    occurrences = [_make_occurrence(rng, gbifid, num_specimens) for gbifid in gbifids]
    claims = [_make_claim(rng, gbifids) for _ in range(num_specimens)]
    claims += rng.sample(claims, num_specimens // 20)
    changes = [
        _make_claim_change(rng, change_id, claims, gbifids)
        for change_id in range(num_specimens // 2)
    ]
    return {
        "occurrences": occurrences,
        "trip_summaries": [
            _make_trip_summary(rng, trip_id)
            for trip_id in [*map(str, range(1, 50)), "7.0", "99", *TRIP_IDS[1:]]
        ],
        "claims": claims,
        "profiles": _profiles(),
        "person_payloads": _make_person_payloads(),
        "dataset_payloads": _make_metadata_payloads(),
        "download_payloads": _make_metadata_payloads(),
        "occurrence_lines": [
            _make_occurrence_line(rng, line_id, occurrences)
            for line_id in range(num_specimens // 2)
        ],
        "claim_changes": changes + rng.sample(changes, num_specimens // 20),
        "lookup_requests": [
            _make_lookup_request(rng, request_id, occurrences)
            for request_id in range(num_specimens // 2)
        ],
    }


def _words(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(TEXTS)
    return rng.choice([" ", ", ", "-"]).join(
        rng.choices(PLACE_WORDS, k=rng.randint(1, 9))
    )


def _make_occurrence(rng: Random, gbifid: int, num_specimens: int) -> dict:
    choice = rng.choice
    other_catalog_numbers = [
        choice([f"C{rng.randrange(num_specimens)}", f" C{gbifid - 1} ", "s.n.", ""])
        for _ in range(choice([1, 2]))
    ]
    team_surnames = [
        choice([choice(SURNAMES) or " ", f" n{rng.randrange(900)}"])
        for _ in range(choice([1, 2, 4]))
    ]
    return {
        "gbifid": gbifid,
        "cluster_stage1_id": choice(
            [
                "1.0",
                "-1",
                f"{rng.randrange(2, 55)}.0",
                str(gbifid % 55),
                choice(TRIP_IDS),
            ]
        ),
        "recordedby_first_familyname": choice(["Arn", "Arn", choice(SURNAMES)]),
        "recordedby": choice(
            ["A. Arn", "Arn, A.; Bel", "B. Arn & Müller", choice(TEXTS)]
        ),
        "recordedbyid": choice(
            [
                None,
                claim(0, choice(ORCIDS + WIKIDATA_IDS))["object"],
                choice(["Q1", "", "nobody"]),
            ]
        ),
        "recordedby_team_familynames": choice([None, ";".join(team_surnames)]),
        "recordnumber": choice(TEXTS),
        "recordnumber_mainnumber": choice(NUMBERS),
        "year": choice(YEARS),
        "eventdate": choice(DATES),
        "eventdate_day_offset": choice(
            [None, rng.randint(-3, 3), rng.randint(-60, 60), rng.randint(-60, 60)]
        ),
        "countrycode": choice(COUNTRIES),
        "locality": _words(rng),
        "habitat": _words(rng),
        "fieldnotes": choice(TEXTS),
        "decimallatitude": choice([choice(COORDINATES), rng.randint(-4, 4) / 4]),
        "decimallongitude": choice([choice(COORDINATES), rng.randint(-4, 4) / 4]),
        "elevation": choice([-9999.0, 1e-300, NAN, -INFINITY, None]),
        "scientificname": choice(["Aus bus", "Aus cus", "aus bus", "", None]),
        "datasetkey": choice(DATASETS),
        "catalognumber": choice([f"C{gbifid}"] * 8 + ["s.n.", "", None]),
        "othercatalognumbers": choice([None, ";".join(other_catalog_numbers)]),
        "hasgeospatialissues": choice([False, False, False, True, None]),
        **{flag: choice(FLAGS) for flag in ("hascoordinate", "isincluster")},
        **{
            f"{column}_eligible": choice(FLAGS)
            for column in ("eventdate", "recordnumber", "recordedby")
        },
    }


def _make_trip_summary(rng: Random, trip_id: str | None) -> dict:
    choice = rng.choice
    first_day = rng.randrange(-40, 40) * 4
    return {
        "cluster_stage1_id": trip_id,
        "recordedby_first_familyname": choice(["Arn", "Arn", "Arn", choice(SURNAMES)]),
        "num_records": choice([0, 1, 4, 5, 50, 51, None]),
        "year_min": choice([*YEARS, -LARGEST // 2]),
        "year_max": choice([*YEARS, LARGEST]),
        "eventdate_day_offset_min": choice([first_day] * 9 + [None]),
        "eventdate_day_offset_max": choice(
            [first_day + duration for duration in (-1, 0, 0, 1, 4, 5, 30)] + [None]
        ),
        "duration_days": choice([1, 2, 30, None]),
        "hascoordinate_pct": choice([0.0, 12.5, 100.0, NAN, None]),
        **{
            column: _words(rng)
            for column in ("habitat", "itinerary", "collecting_areas", "placenames")
        },
    }


def _make_claim(rng: Random, gbifids: list[int]) -> dict:
    choice = rng.choice
    gbifid = choice(gbifids)
    base_claim = claim(
        gbifid,
        choice([ORCIDS[0], choice(ORCIDS + WIKIDATA_IDS)]),
        choice(["recordedBy"] * 4 + ["identifiedBy"]),
    )
    malformed_values = {
        "subject": [
            f"{gbifid}",
            f" {gbifid}.0",
            base_claim["subject"].replace("//", "//www."),
            "777777",
            "",
            None,
        ],
        "predicate": [
            "recordedby",
            "recordedBy identifiedBy",
            "other/recordedByID",
            None,
        ],
        "object": ["Q1", "Q1 ", "https://www.orcid.example/1", "", None],
    }
    return {
        column: choice(malformed_values[column]) if rng.random() < 0.08 else value
        for column, value in base_claim.items()
    }


def _profiles() -> list[dict]:
    rows = [
        ("Arn", None, ORCIDS[0], "Q4"),
        ("ARN-Bel", "Bo", ORCIDS[1], None),
        ("Arn", "Bea", ORCIDS[1], None),
        (None, None, ORCIDS[1], None),
        (None, "Cy", ORCIDS[2], None),
        ("van Müller", None, ORCIDS[3], None),
        ("Arn", "Swapped", None, ORCIDS[4]),
        ("Arn", "Swapped", "Q3", None),
        (" arn ", "", None, "Q1"),
        ("de Wit-", "Di", None, "Q2"),
        ("de Wit-", "Di", None, "Q2"),
        ("Arn", "Nobody", None, None),
        ("Жуков", "Blank", "", None),
    ]
    return [dict(zip(("family", "given", "orcid", "wikidata"), row)) for row in rows]


def _make_person_payloads() -> list[dict]:
    valid_json = json.dumps(
        {"name": {"family-name": {"value": "Arn"}, "given-names": {"value": ' Å "A" '}}}
    )
    payloads = [
        valid_json,
        valid_json,
        valid_json[:-1],
        '{"name": {"family-name": "flat", "given-names": null}}',
        valid_json,
        None,
    ]
    rows = [
        *zip(ORCIDS, payloads),
        ("Q3", valid_json),
        ("trailing", valid_json + " junk"),
        ("page", "<html>"),
    ]
    return [{"id": person_id, "payload": payload} for person_id, payload in rows]


def _make_metadata_payloads() -> list[dict]:
    license_url = "http://licences.example/by-nc/4.0/legalcode"
    payloads = {
        "d1": json.dumps(
            {"title": 'The "First"\tone', "doi": "10.0000/1", "license": license_url}
        ),
        "d2": json.dumps(
            {
                "title": "",
                "doi": None,
                "license": license_url.replace("http", "https"),
                "tags": [{"doi": "x"}],
            }
        ),
        "d3": '{"title": "Cut off", "doi": "10.',
        "D3": "{'title': 'Single quotes'}",
        "": json.dumps({"license": license_url}),
        "listed": json.dumps([{"title": "In a list"}]),
        "unused": None,
    }
    return [{"id": key, "payload": payload} for key, payload in payloads.items()]


def _make_occurrence_line(rng: Random, line_id: int, occurrences: list[dict]) -> dict:
    choice = rng.choice
    texts = [
        "",
        "NA",
        " x ",
        '"a\tb"',
        '"say ""hi"""',
        '""',
        '5" tall',
        "back\\",
        "Arn",
    ]
    numbers = ["1.5", "-0.25", " 2 ", "1e1", "NaN", "1,5", "1d", ""]
    fields = [
        choice(
            [str(choice(occurrences[:60])["gbifid"])] * 6
            + [f"{rng.randrange(9000, 9020)}.0", "x", ""]
        ),
        choice(["1.0", "2", choice(TRIP_IDS) or ""]),
        choice(texts),
        choice(["Arn", choice(texts)]),
        choice(NUMBERS) or "",
        choice(DATES) or "",
        choice(["1964", "1964.0", "19x4", ""]),
        *(
            choice(pool)
            for pool in (
                texts,
                texts,
                numbers,
                numbers,
                ["True", "FALSE", "1", " true", ""],
                texts,
                texts,
            )
        ),
    ]
    complete_line = "\t".join(fields)
    malformed_lines = [
        None,
        "",
        "gbifid",
        "gbifid\tyear",
        "\t".join(fields[:4]),
        complete_line + "\t",
    ]
    malformed_lines += ['7\t"open', '7\t"shut"x', "\t", '"']
    exported_at = START_TIME + timedelta(days=rng.randrange(4))
    return {
        "line_id": line_id,
        "file_name": f"delivery-{exported_at.day}.tsv",
        "exported_at": exported_at,
        "delivered_at": START_TIME + timedelta(days=5, minutes=line_id),
        "line": choice(malformed_lines) if rng.random() < 0.25 else complete_line,
    }


def _make_claim_change(
    rng: Random, change_id: int, claims: list[dict], gbifids: list[int]
) -> dict:
    choice = rng.choice
    changed_at = START_TIME + timedelta(hours=rng.randrange(3))
    return {
        "change_id": change_id,
        "changed_at": choice([changed_at] * 15 + [None]),
        "received_at": changed_at
        + choice(
            [
                timedelta(seconds=-1),
                timedelta(days=7),
                timedelta(days=7, microseconds=1),
            ]
        ),
        "change_kind": choice(["add", "remove"] * 6 + ["ADD", None]),
        **choice([choice(claims), choice(claims[:30]), _make_claim(rng, gbifids)]),
    }


def _make_lookup_request(rng: Random, request_id: int, occurrences: list[dict]) -> dict:
    choice = rng.choice
    occurrence = choice(occurrences)
    event_key = [
        occurrence[column]
        for column in ("recordedby_first_familyname", "recordnumber_mainnumber", "year")
    ]
    citation = ", ".join(
        str(part) for part in rng.choices(event_key, k=rng.randint(1, 4))
    )
    params_by_service = {
        "reconcile": {
            "query_text": choice(
                [citation, citation.upper(), "Holt de 1964", choice(TEXTS)]
            ),
            "max_results": choice([None, None, -1, 0, 1, 3, 25]),
        },
        "locate": {
            "collector_surname": choice(
                [
                    event_key[0],
                    event_key[0],
                    choice(["Ar", "rn", "Aan", "Arnn", " arn ", "Ran", "x", ""]),
                ]
            ),
            "record_number": choice([event_key[1], "12.0"]),
            "year": choice([event_key[2], 1963, 1965, LARGEST]),
        },
        "search_specimens": {
            "query_text": choice([_words(rng), "arn RÍO", "muller", "a b"])
        },
        "search_trips": {"query_text": _words(rng)},
        "who_was_there": {"year": choice([*YEARS, LARGEST, -LARGEST])},
        "trip": {"cluster_id": choice([*TRIP_IDS, "1"])},
    }
    service = choice(["reconcile", "locate", *params_by_service])
    return {
        "request_id": request_id,
        "requested_at": START_TIME,
        "service": service,
        **params_by_service[service],
    }
