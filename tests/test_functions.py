"""Tests for row-level SQL expressions. Each case lists its inputs followed by the expected value."""

import json
import random
from datetime import date, datetime

import pytest

from rinkflow.functions import documents, hockey, times


@pytest.fixture(params=["true", "false"], ids=["ansi", "not-ansi"])
def check(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def check_cases(expression, schema, cases):
        input_df = session.createDataFrame([case[:-1] for case in cases], schema)
        assert [
            tuple(row) for row in input_df.selectExpr("*", expression).collect()
        ] == cases

    return check_cases


def test_parse_clock_seconds(check):
    valid_cases = [("00:00", 0), ("7:05", 425), ("60:38", 3638), ("999:59", 59999)]
    invalid_clocks = [
        None,
        "",
        "7:5",
        "05:60",
        " 05:00",
        "05:00\n",
        "1000:00",
        "-1:00",
        "０5:00",
    ]
    cases = valid_cases + [(clock, None) for clock in invalid_clocks]
    check(times.parse_clock_seconds("clock"), "clock string", cases)


def test_parse_date(check):
    invalid_dates = [
        "2025-02-29",
        "2025-2-3",
        "2025-02-03 ",
        "2025-02-03T00",
        "0000-01-01",
        "2025",
        "",
    ]
    cases = [("2024-02-29", date(2024, 2, 29))] + [
        (text, None) for text in invalid_dates
    ]
    check(times.parse_date("text"), "text string", cases)


def test_parse_utc_timestamp(check):
    cases = [
        ("2026-03-08T02:30:00Z", datetime(2026, 3, 8, 2, 30)),
        ("2026-03-08T02:30:00", None),
        ("2026-03-08T02:30:00+00:00", None),
        ("2026-03-08T24:00:00Z", None),
        ("2026-02-30T00:00:00Z", None),
    ]
    check(times.parse_utc_timestamp("text"), "text string", cases)


def test_truncate_to_hour_ignores_daylight_saving(check):
    cases = [(datetime(2026, 3, 8, 2, 59, 59), datetime(2026, 3, 8, 2))]
    check(times.truncate_to_hour("stamp"), "stamp timestamp_ntz", cases)


def test_eastern_start_time(check):
    cases = [
        ("2026-03-25T23:30:07Z", '"-04:00"', "19:30:07"),
        ("2026-03-26T02:00:00Z", '"-04:00"', "22:00:00"),
        ("2026-03-25T23:30:00Z", '"+01:45"', "01:15:00"),
        ("2026-01-10T00:00:00Z", None, "19:00:00"),
        ("2026-01-10T00:00:00Z", '"-05"', "19:00:00"),
        ("2026-01-10T00:00:00Z", '"-03:30"', "21:30:00"),
        ("2026-03-08T07:30:00Z", '"-05:00"', "02:30:00"),
        ("2026-03-25T23:30:00+02:00", '"-04:00"', "19:30:00"),
        ("2026-03-25T23:30:00.75Z", '"-04:00"', "19:30:00"),
        ("2026-03-25T23:30", '"-04:00"', "19:30:00"),
        ("2026-01-11T19Z", '"-05:00"', "14:00:00"),
        ("2026-01-11T19+02:30", '"-05:00"', "14:00:00"),
        ("2026-01-11", '"-05:00"', "19:00:00"),
        ("2026-01-11T", '"-05:00"', None),
        ("2026-01-10T00:00:00Z", "null", None),
        ("2026-01-10T00:00:00Z", '""', None),
        ("2026-01-10T00:00:00Z", '"-05:xx"', None),
        ("2026-02-30T00:00:00Z", '"-05:00"', None),
        ("bad", '"-04:00"', None),
        (None, '"-04:00"', None),
    ]
    expression = times.shift_time_of_day(
        "start", times.eastern_offset("parse_json(offset)")
    )
    check(expression, "start string, offset string", cases)


def test_game_outcome(check):
    state_cases = [
        ("OFF", True),
        ("FINAL", True),
        ("LIVE", False),
        ("off", False),
        (None, False),
    ]
    check(hockey.is_finished("state"), "state string", state_cases)
    flags = f"array({hockey.went_to_overtime('period')}, {hockey.went_to_shootout('period')})"
    cases = [
        ("REG", [False, False]),
        ("OT", [True, False]),
        ("SO", [True, True]),
        ("", [False, False]),
        (None, [False, False]),
    ]
    check(flags, "period string", cases)


def test_strength_state(check):
    cases = [
        ("1551", True, "EV"),
        ("x55y", False, "EV"),
        ("1451", True, "PP"),
        ("1451", False, "SH"),
        ("0651", False, "PP"),
        ("0651", True, "SH"),
        ("155", True, None),
        ("15511", True, None),
        ("1a51", True, None),
        ("1５51", True, None),
        ("1551", None, None),
        (None, True, None),
    ]
    check(
        hockey.strength_state("code", "is_home"), "code string, is_home boolean", cases
    )


def test_distance_to_net(check):
    cases = [
        (86, 4, "left", True, 5),
        (-86, 4, "left", False, 5),
        (-60, -20, "right", True, 35),
        (86, 4, "right", True, 175),
        (86, 4, "LEFT", False, 5),
        (87, 2, "left", True, 3),
        (0, 0, "left", True, 89),
        (2**40 + 89, 0, "left", True, 2**40),
        (86, None, "left", True, None),
        (86, 4, None, True, None),
        (86, 4, "left", None, None),
    ]
    schema = "x bigint, y bigint, side string, is_home boolean"
    check(hockey.distance_to_net("x", "y", "side", "is_home"), schema, cases)


def test_extract_game_id(check):
    invalid_links = ["/a/12/", "/a/12x", "12", "/a/12\n", "/" + "9" * 19, None]
    cases = [("/game/aaa-vs-bbb/2026/012", 12)] + [
        (link, None) for link in invalid_links
    ]
    check(hockey.extract_game_id("link"), "link string", cases)


def test_parse_saves_and_shots(check):
    invalid_inputs = ["15/", "15/16/17", " 15/16", "-1/2", "1234567890/1", None]
    cases = [("15/16", [15, 16])] + [(text, [None, None]) for text in invalid_inputs]
    check(
        f"array({', '.join(hockey.parse_saves_and_shots('text'))})",
        "text string",
        cases,
    )


# Synthetic response bodies. Most are deliberately malformed in ways that lenient parsers accept.
VALID_BODIES = [
    '{"a":1}',
    " \n{}\n",
    '{"z":"\\ud83c\\udfd2"}',
    "null",
    "[]",
    "[{}]",
    "1.5",
    '"x"',
]
VALID_BODIES += ['{"end_of_document":[1]}']
INVALID_BODIES = [
    '{"a":1},{"end_of_document":"guess"}]}',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1}]}',
    '{"a":1,}',
    '{"a":1',
    '{"z":"cut',
    "{'a':1}",
    "{a:1}",
    '{"z":NaN}',
    '{"z":01}',
    '{"z":"\t"}',
    '{"z":"\\x"}',
    '{"z":{"y":tru},"a":1}',
    '{"z":/* note */1}',
    "﻿{}",
    "<html></html>",
    "1 2",
    " ",
    "",
    None,
]


def test_json_value_accepts_only_strict_json(check):
    cases = [(body, body in VALID_BODIES) for body in VALID_BODIES + INVALID_BODIES]
    check(f"{documents.json_value('body')} IS NOT NULL", "body string", cases)


@pytest.mark.parametrize(
    "parsed",
    [
        documents.json_object("body"),
        documents.json_object("body", "a bigint"),
        documents.json_members("body"),
    ],
    ids=["no-fields", "declared-fields", "members"],
)
def test_object_parsers_accept_only_strict_json_objects(check, parsed):
    cases = [(body, isinstance(json.loads(body), dict)) for body in VALID_BODIES]
    cases += [(body, False) for body in INVALID_BODIES]
    check(f"{parsed} IS NOT NULL", "body string", cases)


def is_strict_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("parsed", [documents.json_object, documents.json_members])
def test_object_parsers_match_strict_parser_on_fuzzed_json(check, parsed):
    rng = random.Random(1)
    valid_json = json.dumps(
        {"a": [{"b": -1.5, "c": None}, {}], "d": {"e": [True, 'é"']}, "f": 10}
    )
    cases = []
    for _ in range(3000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", *'{}[]",:\\ \n0e-'])
            text = (
                text[:position]
                + replacement
                + text[position + rng.choice([0, 1, 1, 9]) :]
            )
        cases.append((text, is_strict_json_object(text)))
    check(f"{parsed('body')} IS NOT NULL", "body string", cases)


def test_json_type_classifies_numbers_by_literal_syntax(check):
    cases = [
        ("1", "integer"),
        ("1.0", "float"),
        ("1e2", "float"),
        ('"1"', "string"),
        ("true", "boolean"),
        ("null", "null"),
        ("[]", "array"),
        ("[null]", "array"),
        ('{"0":1}', "object"),
    ]
    check(documents.json_type("parse_json(text)"), "text string", cases)
