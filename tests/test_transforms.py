"""Tests for field mapping, filters and transformer chains on records with and without a fixed schema."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from recordlift import (
    FieldFilter,
    FieldMap,
    FieldMapper,
    Records,
    SpecError,
    per_record,
    register_transformer,
)
from recordlift.jobs.plugins import clean_employee
from recordlift.operators.transforms import FieldCheck, apply_chain, build_chain

PERSON = {"name": "Ann", "email": "ann@x.example", "status": "", "a.b": "dotted"}


@pytest.fixture(params=["table", "json"])
def person(request, spark):
    if request.param == "json":
        return Records.from_json(
            spark.createDataFrame([(7, json.dumps(PERSON))], "line int, doc string")
        )
    return Records.from_table(
        spark.createDataFrame([(7, *PERSON.values())], ["line", *PERSON]), ["line"]
    )


def outcome(records):
    """Return the first record's error, or its fields if it has no error. Assert that metadata is preserved."""
    line, fields, error = records.frame.select(
        "line", records.fields.json(), "error"
    ).first()
    assert line == 7
    return error or json.loads(fields)


def test_mapper_renames_and_copies_fields_using_last_mapping_per_target(person):
    mappings = [
        FieldMap("name", "x"),
        FieldMap("email", "x"),
        FieldMap("email", "y"),
        FieldMap("a.b", "odd `name`"),
    ]
    assert outcome(FieldMapper(mappings)(person)) == {
        "x": PERSON["email"],
        "y": PERSON["email"],
        "odd `name`": "dotted",
    }


def test_defaults_replace_missing_and_empty_values(person):
    mappings = [
        FieldMap(name, name, required=True, default="d")
        for name in ("name", "status", "absent")
    ]
    mapper = FieldMapper([*mappings, FieldMap("also absent", "optional")])
    assert outcome(mapper(person)) == {
        "name": "Ann",
        "status": "d",
        "absent": "d",
        "optional": None,
    }


def test_required_mapping_allows_empty_values_and_reports_first_missing_field(person):
    mapper = FieldMapper(
        [FieldMap(name, name, required=True) for name in ("status", "Email", "phone")]
    )
    assert outcome(mapper(person)) == "Missing required field: Email"


def test_unmapped_field_policies(person):
    mappings = [FieldMap("name", "name"), FieldMap("phone", "phone", required=True)]
    rejected_records = FieldMapper(mappings, "error")(person)
    assert (
        outcome(rejected_records)
        == "Transformation failed: Unmapped source fields: a.b, email, status"
    )
    records_with_warnings = FieldMapper(mappings[:1], "warn")(person)
    assert outcome(records_with_warnings) == {"name": "Ann"}
    assert records_with_warnings.frame.first().unmapped == ["a.b", "email", "status"]


@pytest.mark.parametrize(
    ("mode", "names", "left"),
    [
        ("keep", ["name", "a.b", "unknown"], ["name", "a.b"]),
        ("keep", [], []),
        ("remove", ["email", "NAME"], ["name", "status", "a.b"]),
        ("remove", [], list(PERSON)),
    ],
)
def test_field_filter_keeps_or_removes_named_fields(person, mode, names, left):
    assert outcome(FieldFilter(mode, names)(person)) == {
        name: PERSON[name] for name in left
    }


def test_set_overwrites_existing_fields_and_adds_new_fields(person):
    updated_records = person.with_fields(
        person.fields.set({"name": F.lit("Bo"), "new": F.lit("1")})
    )
    assert outcome(updated_records) == {**PERSON, "name": "Bo", "new": "1"}


def test_nested_field_is_missing_when_parent_struct_is_null(spark):
    df = spark.createDataFrame(
        [(1, ((None,),)), (2, (None,))],
        "id int, maker struct<site struct<city string>>",
    )
    mapped = FieldMapper([FieldMap("maker.site.city", "city", True, path=True)])(
        Records.from_table(df, ["id"])
    )
    assert dict(mapped.frame.select("id", "error").collect()) == {
        1: None,
        2: "Missing required field: maker.site.city",
    }


def test_chain_preserves_first_error(person):
    chain = [
        FieldFilter("keep", ["name"]),
        FieldCheck("name", "^B", "no B"),
        FieldMapper([FieldMap("x", "x", True)]),
    ]
    failure = apply_chain(person, chain, step_column="step").failures().first()
    assert failure.asDict() == {
        "line": 7,
        "stage": "transform",
        "error": "Invalid field value for 'name': no B",
        "step": 2,
    }


def test_or_raise_raises_only_when_a_record_fails(person):
    assert (
        FieldMapper([FieldMap("name", "name", True)])(person)
        .or_raise()
        .to_table()
        .count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="Missing required field: x"):
        FieldMapper([FieldMap("x", "x", True)])(person).or_raise().to_table().collect()


def test_build_chain_resolves_registered_transformers_by_name(person):
    register_transformer("only_name", FieldFilter("keep", ["name"]))
    assert outcome(apply_chain(person, build_chain([{"type": "only_name"}]))) == {
        "name": "Ann"
    }
    with pytest.raises(SpecError, match="Transformer 'nope' not found"):
        build_chain([{"type": "nope"}])


def test_per_record_applies_python_function_and_captures_first_error(person):
    def reject_record(fields):
        raise ValueError(f"{fields['name']} is not welcome")

    assert outcome(
        per_record(lambda fields: {"initials": [fields["name"][0]]})(person)
    ) == {"initials": ["A"]}
    failed_records = apply_chain(
        person, [per_record(reject_record), per_record(lambda fields: fields["absent"])]
    )
    assert outcome(failed_records) == "Transformation failed: Ann is not welcome"


def test_clean_employee_is_idempotent(spark):
    df = spark.createDataFrame(
        [(7, " Ann@X.example ", "2024-02-29")],
        "line int, email string, start_date string",
    )
    cleaned = clean_employee(Records.from_table(df, ["line"]))
    assert (
        outcome(cleaned)
        == outcome(clean_employee(cleaned))
        == {"email": "ann@x.example", "start_date": "2024-02-29"}
    )
