"""Tests for JSON parsing, canonical text formatting, empty value checks and timestamps."""

import math
import random
import struct
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from recordlift.functions.json_values import (
    as_count,
    as_integer,
    as_string,
    find_limit_violations,
    json_type_of,
    with_parsed_json,
)
from recordlift.functions.times import epoch_micros, format_timestamp, parse_timestamp
from recordlift.functions.values import constant_as_text, variant_as_text
from recordlift.operators.records import Records, Value
from tests.awkward_tables import INVALID_DOCUMENTS
from tests.brute_force import basics


def evaluate_on_json(spark, texts, build_expr):
    parsed_df = with_parsed_json(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        "value",
    )
    results_by_text = dict(
        parsed_df.select(
            "text",
            build_expr(Value(F.col("value"), parsed_df.schema["value"].dataType)),
        ).collect()
    )
    return [results_by_text[text] for text in texts]


def test_parsing_requires_exactly_one_valid_json_value(spark):
    # Synthetic test data, including intentionally malformed JSON.
    texts = [
        *INVALID_DOCUMENTS,
        "1,2",
        "1]",
        "{}{}",
        "[1,]",
        "truex",
        '"a\tb"',
        "/**/1",
        " \n{}\t",
        "[[]]",
        '{"a":1,"a":2}',
    ]
    is_parsed = evaluate_on_json(spark, texts, lambda value: F.isnotnull(value.column))
    assert is_parsed == [
        basics.parse_json(text) is not basics.NOT_JSON for text in texts
    ]


def test_variant_as_text_returns_canonical_text(spark):
    cases = {
        '"test"': "test",
        "42.5": "42.5",
        "true": "true",
        "null": None,
        "7.0": "7",
        "1.5e-7": "0.00000015",
        "2e23": "2" + "0" * 23,
        "-0.0": "-0",
        "9007199254740993": "9007199254740993",
        "12345678901234567.0": "12345678901234568",
        "1.2345678901234567e16": "12345678901234568",
        '["12345678901234567.0", "1e400", 1e300, -9007199254740993.00]': (
            f'["12345678901234567.0","1e400",1{"0" * 300},-9007199254740992]'
        ),
        '"1.0E5"': "1.0E5",
        '{"b": [1e2, "1.0"], "a": 1, "a": null}': '{"a":null,"b":[100,"1.0"]}',
        '{"😀": -0.0, "～": "\\u001F\\\\u001F"}': '{"～":"\\u001f\\\\u001F","😀":-0}',
    }
    assert evaluate_on_json(
        spark, list(cases), lambda value: variant_as_text(value.column)
    ) == list(cases.values())


def test_constant_as_text_matches_reference_implementation():
    constants = [
        None,
        "text",
        False,
        7,
        7.0,
        1.5e-7,
        2**60,
        [1.0, None],
        {"b": True, "a": "é"},
    ]
    assert [constant_as_text(value) for value in constants] == [
        basics.text(value) for value in constants
    ]


def test_documents_exceeding_parser_limits_report_specific_errors(spark):
    # Synthetic test data, intentionally oversized to exercise the parser limits.
    cases = {
        """concat('{"a":"', repeat('x', 20000001), '"}')""": "a string of over",
        """concat('{"', repeat('k', 60000), '":1}')""": "a key of over",
        """concat('{"a":', repeat('[', 999), repeat(']', 999), '}')""": "levels of nesting",
        """concat('{"a":0.', repeat('1', 1100), '}')""": "a number of over",
        """'{"a":[-1e400]}'""": "too large for a double",
        """concat('{"a":"', repeat('[', 2000), '"')""": "Invalid record",
        """concat('{"a":', repeat('[', 998), repeat(']', 998), '}')""": "passes",
    }
    queries = [
        f"SELECT {document_expr} AS doc, '{error}' AS wanted"
        for document_expr, error in cases.items()
    ]
    df = spark.sql(" UNION ALL ".join(queries))
    rows = (
        Records.from_json(df)
        .frame.selectExpr("wanted", "coalesce(error, 'passes')")
        .collect()
    )
    assert [
        (expected, error) for expected, error in rows if expected not in error
    ] == []
    assert find_limit_violations(df, "doc").count() == 5


def test_doubles_format_as_shortest_round_trip_decimal(spark):
    rng = random.Random(1)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000)] + [
        2.0**n for n in range(-1074, 1024)
    ]
    numbers += [rng.random() * 10 ** rng.randrange(-9, 26) for _ in range(5000)] + [
        5e-324 * n for n in range(300)
    ]
    numbers += [-0.0, math.inf, -math.inf, math.nan]
    records = Records.from_table(spark.createDataFrame(pa.table({"number": numbers})))
    rows = records.frame.select(
        "fields.number", records.fields.get("number").text()
    ).collect()
    assert [text for _, text in rows] == [
        basics.format_number(number) for number, _ in rows
    ]


def test_is_empty_detects_null_and_empty_json_values(spark):
    empty = ["null", '""', "[]", "{ }"]
    non_empty = ["0", "false", '" "', "[null]", '"[]"', '"{}"', '{"a":null}', "[[]]"]
    assert evaluate_on_json(spark, empty + non_empty, Value.is_empty) == [True] * len(
        empty
    ) + [False] * len(non_empty)


def test_typed_accessors_do_not_coerce_values(spark):
    texts = ["7", '"7"', "7.0", "-7", str(2**63), "true", "null", "[7]"]
    assert evaluate_on_json(spark, texts, lambda value: as_integer(value.column)) == [
        7,
        None,
        None,
        -7,
        *[None] * 4,
    ]
    assert evaluate_on_json(spark, texts, lambda value: as_count(value.column)) == [
        7,
        *[None] * 7,
    ]
    assert evaluate_on_json(spark, texts, lambda value: as_string(value.column)) == [
        None,
        "7",
        *[None] * 6,
    ]
    assert evaluate_on_json(spark, texts, lambda value: json_type_of(value.column)) == [
        basics.kind(basics.parse_json(t)) for t in texts
    ]


def test_typed_records_serialize_to_strict_json(spark):
    df = spark.sql(
        """SELECT double('nan') AS z, array(float('inf'), float(0.5)) AS list, map('k', -1e21) AS map,
                  named_struct('b', string(NULL), 'a', 1) AS nested, DATE '2025-01-02' AS day"""
    )
    records = Records.from_table(df)
    json_text, canonical_text = records.frame.select(
        records.fields.json(), records.fields.text()
    ).first()
    assert (
        json_text
        == '{"z":null,"list":[null,0.5],"map":{"k":-1.0E21},"nested":{"b":null,"a":1},"day":"2025-01-02"}'
    )
    assert canonical_text == basics.dump(basics.parse_json(json_text))


def test_timestamps_use_utc_regardless_of_session_time_zone(spark):
    cases = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.123456789+07:30": datetime(2025, 3, 8, 19, 0, 0, 123456),
        "2025-01-01T00:00:00.5-23:59": datetime(2025, 1, 1, 23, 59, 0, 500000),
        "2025-02-30T00:00:00Z": None,
        "2025-01-01T00:00:00+24:00": None,
        "2025-01-01T00:00:00Z\n": None,
    }
    timestamps_df = spark.createDataFrame(
        [(text,) for text in cases], "text string"
    ).withColumn("time", parse_timestamp("text"))
    round_trip_col = parse_timestamp(format_timestamp(F.col("time")))
    for text, timestamp, reparsed, micros in timestamps_df.select(
        "*", round_trip_col, epoch_micros("time")
    ).collect():
        assert timestamp == reparsed == cases[text]
        assert (
            timestamp is None
            or micros / 1e6 == (timestamp - datetime(1970, 1, 1)).total_seconds()
        )
