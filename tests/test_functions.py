"""Tests for column expressions against known values and plain Python reference implementations."""

import math
import re
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import transform

from tests.support import frame, collect_sorted_rows
from vasculum.functions import fields, geometry, identifiers, numbers, text
from vasculum.functions.payloads import parse_payload


def evaluate_expression(spark, expression, inputs, ddl="value string"):
    """Return a mapping from each input (a scalar or a tuple of column values) to the expression's result."""
    inputs = list(inputs)
    rows = [
        (index, *(value if isinstance(value, tuple) else [value]))
        for index, value in enumerate(inputs)
    ]
    results_df = frame(spark, f"place bigint, {ddl}", rows).select(
        "place", expression.alias("result")
    )
    return {inputs[index]: result for index, result in collect_sorted_rows(results_df)}


def test_whole_number_known_values(spark):
    expected = {
        "191": 191,
        "191.0": 191,
        "1910e-1": 191,
        " 191.000 ": 191,
        "+1.91E+2": 191,
        "-1.0": -1,
        "-0": 0,
        "0e999999999999": 0,
        "0" * 50 + "7": 7,
        "0." + "0" * 50 + "7e51": 7,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "1e19",
        "1e999999999999",
        "1e-999999999",
        "1.5",
        "1." + "0" * 50 + "1",
    ]
    invalid += [
        "nan",
        "Infinity",
        "0x10",
        "1_000",
        "1 2",
        "7\n",
        "\t7",
        "٧",
        ".",
        "e5",
        "-",
        "",
        None,
    ]
    expected.update(dict.fromkeys(invalid))
    assert (
        evaluate_expression(spark, numbers.whole_number("value"), expected) == expected
    )


def test_whole_number_matches_decimal_reference(spark):
    def parse_exact(literal):
        if re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", literal
        ):
            numerator, denominator = Decimal(literal).as_integer_ratio()
            if denominator == 1 and -(2**63) <= numerator < 2**63:
                return numerator
        return None

    literal_parts = product(
        ["", "-", "+", " "],
        ["", "0", "00", "7", "120", "922337203685477580"],
        ["", ".", ".0", ".50", ".007", ".8"],
        ["", "e0", "e1", "E+3", "e-1", "e-2", "e18", "e"],
    )
    expected = {
        literal: parse_exact(literal) for literal in map("".join, literal_parts)
    }
    assert (
        evaluate_expression(spark, numbers.whole_number("value"), expected) == expected
    )


def test_whole_number_accepts_numeric_columns(spark):
    expected = {12345678.0: 12345678, 0.5: None, math.inf: None}
    assert (
        evaluate_expression(
            spark, numbers.whole_number("value"), expected, "value double"
        )
        == expected
    )


def test_collector_number_parsing(spark):
    expected_main = {
        "12.0": "12",
        "12": "12",
        "12a": "12a",
        "012": "012",
        "1.5.0": "1.5.0",
        "12.0\n": "12.0\n",
        None: None,
    }
    expected_serial = {
        "12.0": 12,
        "012": 12,
        "12a": None,
        "-3": None,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "": None,
    }
    assert (
        evaluate_expression(spark, numbers.main_number("value"), expected_main)
        == expected_main
    )
    assert (
        evaluate_expression(
            spark, numbers.parse_record_number("value"), expected_serial
        )
        == expected_serial
    )


def test_division_rounds_towards_negative_infinity(spark):
    values = [-(2**63) + 8, -11, -10, -1, 0, 9, 10, 1964, 2**63 - 1]
    assert evaluate_expression(
        spark, numbers.decade("value"), values, "value bigint"
    ) == {n: n // 10 * 10 for n in values}
    assert evaluate_expression(
        spark, numbers.floor_divide("value", 8), values, "value bigint"
    ) == {n: n // 8 for n in values}


def test_names_match_is_symmetric_and_never_null(spark):
    expected = {
        (" SMITH\t", "smith"): True,
        ("Smith", "Smith-Jones"): True,
        ("van Arn", "van Bel"): True,
        ("de\N{NO-BREAK SPACE}Wit", "Wit"): True,
        ("Smith-", "-Jones"): True,
        ("Smith - ", " "): True,
        ("Smith\t", "Jones\N{EM SPACE} "): False,
        ("Smith", "Smithson"): False,
        ("Müller", "Muller"): False,
        ("Müller", "Mu\N{COMBINING DIAERESIS}ller"): False,
        ("O'Brien", "Brien"): False,
        ("Smith", None): False,
        (None, None): False,
    }
    expected.update(
        {(right, left): is_match for (left, right), is_match in expected.items()}
    )
    assert (
        evaluate_expression(
            spark, text.names_match("a", "b"), expected, "a string, b string"
        )
        == expected
    )


def test_tokens_strip_only_listed_accents_and_do_not_span_columns(spark):
    expected = {
        ("RÍO Alto, 5km", "Ærø"): ["rio", "alto", "5km", "æro"],
        ("ab", "cd"): ["ab", "cd"],
        ("Łąka_Жук²", None): ["łąka", "жук²"],
        ("--", None): [],
    }
    assert (
        evaluate_expression(
            spark, text.tokens("a", "b"), expected, "a string, b string"
        )
        == expected
    )


def test_split_distinct_items(spark):
    expected = {
        " a ; b;;a; ": ["a", "b"],
        "a\t;b c": ["a\t", "b c"],
        "": [],
        None: None,
    }
    assert (
        evaluate_expression(spark, text.split_distinct_items("value"), expected)
        == expected
    )


def test_id_schemes(spark):
    expected = {
        "Q42": "wikidata",
        "q42": "other",
        "9000-0002-0123-456X": "orcid",
        "9000-0002-0123-456x": "other",
        "9000-0002-0123-4567\n": "other",
    }
    assert (
        evaluate_expression(spark, identifiers.id_scheme("value"), expected) == expected
    )


def test_link_preserves_numeric_label(spark):
    expected = {
        7: '{"href":"/cluster/7","label":7}',
        None: '{"href":null,"label":null}',
    }
    assert (
        evaluate_expression(
            spark, identifiers.link("/cluster/", "value"), expected, "value bigint"
        )
        == expected
    )


def test_parse_payload_extracts_fields_only_from_valid_json(spark):
    expected = {'{"a": "\\u00f8"}': "ø", ' {"b": [1], "a": "x"}\n': "x"}
    invalid = [
        '{"a": "x"',
        '{"a": "x"} junk',
        '{"a": "x"}{}',
        "{'a': 'x'}",
        '{"a": "x", "n": NaN}',
        '[{"a": "x"}]',
        "",
    ]
    invalid += ['{"a": "x"},"b": 1', '{"a": "x"}, {"a": "y"}']
    expected.update(
        dict.fromkeys(
            [*invalid, '{"a": "x",}', '{"a": "x", "b": {"c": 1,}}', '{"a": null}', None]
        )
    )
    assert (
        evaluate_expression(spark, parse_payload("value", "a: string")["a"], expected)
        == expected
    )


def test_splits_delimited_line_into_fields(spark):
    long_text = 'say ""hi""\t' * 50_000
    expected = {
        'a\t"b\tc"\t\t""\t5" tall\t"""": ': ["a", "b\tc", None, None, '5" tall'],
        '"x""y"\t': ['x"y', None],
        f'"{long_text}"': [long_text.replace('""', '"')],
        '"open': [],
    }
    assert (
        evaluate_expression(
            spark,
            transform(fields.split_raw_fields("value", "\t"), fields.field_text),
            expected,
        )
        == expected
    )


def test_great_circle_distance(spark):
    km_per_degree = math.pi * geometry.EARTH_RADIUS_KM / 180
    expected = {
        (0.0, 0.0, 0.0, 0.0): 0,
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (90.0, 0.0, -90.0, 5.0): 180 * km_per_degree,
        (10.0, 20.0, -10.0, -160.0): 180 * km_per_degree,
    }
    distance = geometry.distance_km("a", "b", "c", "d")
    assert evaluate_expression(
        spark, distance, expected, "a double, b double, c double, d double"
    ) == pytest.approx(expected)
