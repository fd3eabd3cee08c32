"""Test feed parsing and type casting. The malformed bodies and numbers are synthetic."""

import json
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlens.functions.records import record_error_reason
from lendlens.plans.feed import (
    decode_responses,
    extract_valid_facts,
    parse_bodies,
    validate_snapshot,
)
from lendlens.tables import FACT_COLUMNS, FEED_KEYS, FEED_RECORDS, FEED_RESPONSES
from tests.builders import feed_fields, make_df, record, response
from tests.compare import assert_rows_equal

RESPONSE_BODIES = [
    "[]",
    " \n[ ]\t",
    "[{}]",
    '[{"tahun":2023,"penyaluran":12345678901234567.89},{"debitur":7.0,"jk":true,"usia":-0}]',
    '[{"penyaluran" \n : \t 4.5E6 , "bulan":1e+2, "skema":1.50}]',
    r'[{"penyaluran":10015559.30,"kabkota":"Ma\u0027rang \ud83c\udfdd"}]',
    r'[{"linkage":"x\":5.0","sektor":":7.10","jk":"a\\","tenor":"b\\\":1.0"}]',
    '[{"extra":{"deep":[1.0,{"tahun":5}]},"tahun":null,"TAHUN":"1","closed":false}]',
    '[{"jk":"F","jk":"M"}]',
    None,
    "",
    "null",
    "7",
    '"[]"',
    "service down",
    '{"tahun":"2023"}',
    '["no data"]',
    '[""]',
    "[null]",
    "[{},3]",
    "[{},null]",
    "[[{}]]",
    "[{},[]]",
    '[{"tahun":"20',
    "[{}",
    "[{},]",
    "[{}] trailing",
    "[{}][{}]",
    "[{}],[{}]",
    "[{}]]",
    "[{}]]}",
    "[{'tahun':1}]",
    "[{tahun:1}]",
    '[{"tahun":NaN}]',
    '[{"tahun":012}]',
    '[{"tahun":1.}]',
    '[{"tahun":+1}]',
    '[{"tahun":\f1}]',
    '[{"jk":"a\nb"}]',
    r'[{"extra":"\x"}]',
    "[/* note */]",
    '[{"penyaluran"' + " " * 1000 + ":123456789012345678.00}]",
    '[{"debitur":1}]],"x":[[]',
    '[{"debitur":1}]],"closed":true} 502 Bad Gateway',
    '[{"debitur":1}],[{"tahun":"seal","seal":"seal"}]]}',
    '[{"provinsi":[1,]}]',
    '[{"provinsi":{"a"}}]',
]


def parse_with_python(body: str | None) -> list[tuple] | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    def to_raw_text(value):
        return json.dumps(value) if isinstance(value, bool) else value

    try:
        objects = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    if not isinstance(objects, list) or not all(
        isinstance(obj, dict) for obj in objects
    ):
        return None
    return [
        tuple(to_raw_text(obj.get(key)) for key in FEED_KEYS.values())
        for obj in objects
    ]


def assert_parsed_like_python(spark, bodies):
    responses = make_df(spark, [(body,) for body in bodies], "body string")
    for body, records in parse_bodies(responses).collect():
        assert records == parse_with_python(body), body
    sizes = parse_bodies(responses, fields=()).select("body", F.array_size("records"))
    for body, size in sizes.collect():
        expected = parse_with_python(body)
        assert size == (None if expected is None else len(expected)), body


def test_parser_accepts_only_arrays_of_objects_and_preserves_unquoted_literals(spark):
    assert_parsed_like_python(spark, RESPONSE_BODIES)


def test_parser_preserves_nested_values_as_raw_json(spark):
    values = [
        "[1.50, 2]",
        '{"a": 1.50}',
        "[ ]",
        '{"b":[\n\t{"c":"]}\\"\\\\\\u00e9é"} , 1E3]}',
    ]
    bodies = [
        (f'[{{"provinsi": {value},"debitur":1.50,"jk":":["}}]',) for value in values
    ]
    records = parse_bodies(make_df(spark, bodies, "body string")).select(
        F.inline("records")
    )
    expected = [(value, "1.50", ":[") for value in values]
    assert_rows_equal(records.select("provinsi", "debitur", "jk"), expected)


def test_parser_matches_python_when_body_is_truncated_or_missing_a_character(spark):
    body = '[{"tahun":2023, "penyaluran":-10.50,"jk":"F"},{"extra":[1],"usia":null}]'
    truncated = [body[:end] for end in range(len(body) + 1)]
    missing_one_char = [body[:i] + body[i + 1 :] for i in range(len(body))]
    assert_parsed_like_python(spark, truncated + missing_one_char)


@given(
    st.lists(
        st.text('a1.": \\,{}[]é', max_size=8), min_size=60, max_size=60, unique=True
    )
)
def test_parser_preserves_strings_containing_json_syntax(spark, labels):
    bodies = [json.dumps([{text: 1.5, "jk": text, "debitur": 2.5}]) for text in labels]
    assert_parsed_like_python(spark, bodies)


def test_malformed_bodies_are_counted_separately_from_records(spark):
    bodies = [
        [feed_fields(), feed_fields(borrowers="x")],
        [],
        "down",
        None,
        [{"error": 1}],
    ]
    feed = decode_responses(
        make_df(spark, map(response, bodies), FEED_RESPONSES.schema)
    )
    assert_rows_equal(validate_snapshot(feed), [(2, 3, 2)])
    assert_rows_equal(
        feed.filter(F.col("body").isNotNull()).select("body"), [("down",)]
    )


def test_valid_values_are_cast_without_loss(spark):
    valid_cases = [
        ("loan_year", " 02023 ", 2023),
        ("loan_year", "-2147483648", -(2**31)),
        ("loan_month", "13", 13),
        ("loan_month", "", None),
        ("borrowers", "   ", None),
        ("borrowers", "-0", 0),
        ("borrowers", "9223372036854775807", 2**63 - 1),
        ("borrowers", "0" * 50 + "7", 7),
        ("disbursed", "999999999999999999.99", Decimal("999999999999999999.99")),
        ("disbursed", "-" + "0" * 50 + "1.5", Decimal("-1.50")),
        ("district", " Ma'rang ", " Ma'rang "),
        ("district", "", ""),
        ("district", None, None),
    ]
    records = [record(**{column: text}) for column, text, _ in valid_cases]
    facts = extract_valid_facts(make_df(spark, records, FEED_RECORDS.schema)).collect()
    actual = [
        row[column] for row, (column, _, _) in zip(facts, valid_cases, strict=True)
    ]
    assert actual == [value for _, _, value in valid_cases]


def test_error_reason_reports_first_invalid_field(spark):
    invalid = {
        "loan_year": ["2147483648", "2O23", "'23", "2023;1"],
        "loan_month": ["Apr", "+1", "1\n", "\t1", "1 2"],
        "borrowers": ["7.0", "12,5", "-", "１２", "9223372036854775808", "1L"],
        "disbursed": ["4.5E6", "1.005", "1.", ".5", "NaN", "1" + "0" * 18, "9" * 60],
    }
    cases = [
        ({name: text}, FEED_KEYS[name])
        for name, texts in invalid.items()
        for text in texts
    ]
    cases += [
        ({"loan_month": "x", "disbursed": "x"}, "bulan"),
        (dict.fromkeys(FACT_COLUMNS), "all_null"),
        (dict.fromkeys(FACT_COLUMNS) | {"borrowers": ""}, None),
    ]
    records = make_df(
        spark, [record(**overrides) for overrides, _ in cases], FEED_RECORDS.schema
    )
    reasons = [row[0] for row in records.select(record_error_reason()).collect()]
    assert reasons == [reason for _, reason in cases]
