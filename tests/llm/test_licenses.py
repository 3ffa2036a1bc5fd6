import random
import textwrap
from pathlib import Path

import pytest

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import frame, collect_sorted_rows
from vasculum.llm.known_licenses import LICENSE_TEXTS
from vasculum.llm.licenses import find_licenses, load_known_licenses


def test_matches_license_variants_but_not_altered_terms(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    rewrapped = textwrap.fill(
        mit.replace("sublicense", "sub-license").replace('"', "”"),
        31,
        break_long_words=False,
    )
    header = textwrap.indent(LICENSE_TEXTS["MPL-2.0"].strip(), "// ")
    cases = {
        f"The MIT Licence\r\n\r\nCopyright (c) 2020 Ann Example\r\nAll rights reserved.\r\n{mit}": [
            ("MIT", "text", 0)
        ],
        textwrap.indent(f"© Bob\n{rewrapped.upper()}", " * "): [("MIT", "text", 0)],
        bsd.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("copyright holder", "copyright owner"): [("BSD-3-Clause", "text", 0)],
        f"some code\n\n{header}\n//\nmore code": [("MPL-2.0", "paragraph", 1)],
        "Words.\nReleased under the MIT License.\nAll rights reserved.": [
            ("LicenseRef-All-Rights-Reserved", "line", 2),
            ("MIT", "line", 1),
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            ("GPL-3.0-only", "text", 0)
        ],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": [
            ("LGPL-2.1-or-later", "text", 0)
        ],
        "licenced under Apache licence v2": [("Apache-2.0", "text", 0)],
        f"{generate_text(random.Random(1), 200_000)}\nLicensed under CC BY-NC 4.0.": [
            ("CC-BY-NC-4.0", "line", 1)
        ],
        mit.replace("free of charge", "for a fee"): [],
        "This is not released under the MIT License.": [],
        "Licensed under the Apache License, Version 1.1.": [],
        "Copyright 2020 Ann Example": [],
        "\n" * 100_000 + "- " * 100_000: [],
        "": [],
        None: [],
    }
    matches_df = find_licenses(
        with_conflicting_columns(documents(spark, enumerate(cases)))
    )
    assert collect_sorted_rows(matches_df) == [
        (doc_id, *match)
        for doc_id, matches in enumerate(cases.values())
        for match in matches
    ]


def test_matches_full_text_of_long_licenses(spark):
    license_dir = Path("/usr/share/common-licenses")
    ids_by_filename = {
        filename: filename for filename in ("Apache-2.0", "MPL-2.0", "CC0-1.0")
    }
    ids_by_filename |= {
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
        "LGPL-3": "LGPL-3.0-only",
    }
    if not all((license_dir / filename).exists() for filename in ids_by_filename):
        pytest.skip("this system has no licence texts to compare with")
    cases = [
        ((license_dir / filename).read_text(), license_id)
        for filename, license_id in ids_by_filename.items()
    ]
    apache = cases[0][0]
    cases += [
        (apache.split("APPENDIX")[0], "Apache-2.0"),
        (apache.replace("[yyyy]", "2020"), "Apache-2.0"),
    ]
    # Add a synthetic copy with altered terms, which must not match.
    texts = [text for text, _ in cases] + [apache.replace("royalty-free", "paid")]
    matches_df = find_licenses(documents(spark, enumerate(texts))).filter(
        "unit = 'text'"
    )
    assert collect_sorted_rows(matches_df, "doc_id", "license_id") == [
        (doc_id, license_id) for doc_id, (_, license_id) in enumerate(cases)
    ]


def test_matches_license_headers_in_source_code(spark):
    gnu_template = (
        "This program is free software; you can redistribute it and/or modify\n"
        "it under the terms of the GNU {} Public License as published by\n"
        "the Free Software Foundation; {}.\n\nThis program is distributed in the hope that it will be useful."
    )
    or_later_clause = (
        "either version 3 of the License, or\n(at your option) any later version"
    )
    headers = {
        "Apache-2.0": LICENSE_TEXTS["Apache-2.0"],
        "GPL-2.0-only": gnu_template.format("General", "version 2 of the License"),
        "GPL-3.0-or-later": gnu_template.format("General", or_later_clause),
        "AGPL-3.0-or-later": gnu_template.format("Affero General", or_later_clause),
    }
    sources = [
        f"# Copyright 2020 Ann Example\n{textwrap.indent(text, '# ')}\nprint(1)"
        for text in headers.values()
    ]
    matches_df = find_licenses(documents(spark, enumerate(sources)))
    assert collect_sorted_rows(matches_df) == [
        (doc_id, license_id, "paragraph", 0)
        for doc_id, license_id in enumerate(headers)
    ]


def test_each_known_license_text_matches_only_its_own_id(spark):
    catalog_df = load_known_licenses(spark)
    matches_df = find_licenses(
        catalog_df.withColumnRenamed("license_id", "doc_id")
    ).filter("unit = 'text'")
    assert collect_sorted_rows(
        matches_df, "doc_id", "license_id"
    ) == collect_sorted_rows(catalog_df, "license_id", "license_id")


def test_custom_catalog_with_edge_case_rows(spark):
    catalog_rows = [
        ("A", "Do as you like."),
        ("A", "do as you like"),
        ("B", "Do as you like!"),
        ("C", None),
        ("D", "..."),
    ]
    catalog_df = frame(spark, "license_id string, text string", catalog_rows)
    docs = documents(
        spark,
        [
            (None, "DO AS YOU LIKE"),
            (1, "Do as\nyou like"),
            (1, "Do as\nyou like"),
            (2, ""),
        ],
    )
    expected = [(None, "A"), (None, "B"), (1, "A"), (1, "A"), (1, "B"), (1, "B")]
    assert (
        collect_sorted_rows(find_licenses(docs, catalog_df), "doc_id", "license_id")
        == expected
    )
