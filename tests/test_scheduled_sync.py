"""Tests that a scheduled sync shuffles records once with uniform, skewed or edge-case keys. All people are fake."""

import re

import pytest

from recordlift.operators.keyed import get_latest_rows, get_latest_per_version
from recordlift.plans.scheduled import ScheduledSync
from recordlift.storage import OutputFolder
from tests.helpers import (
    assert_same_rows,
    read_latest_output,
    get_query_plan,
    rows,
    session_settings,
)

EMPLOYEES_SCHEMA = "id bigint, job_id string, email string, name string"
TARGET_ROWS = [
    (1, "a", "doubled", "Old"),
    (2, "a", "doubled", "Same"),
    (3, "a", "back", "First"),
    (4, "a", "back", "First"),
    (5, "a", None, "No key"),
    (6, None, "jobless", "Held"),
]
EXPORTED_ROWS = [
    (10, "a", "doubled", "Same", 2),
    (11, "a", "back", "Second", 2),
    (12, "a", "back", "First", 4),
    (13, "a", "new", "Loses", 2),
    *[(14, "a", "new", None, 2)] * 2,
    (15, "a", "new", None, 4),
    *[(16, "a", None, "No key", 2)] * 2,
    (17, "a", "", "No key", 4),
    (18, None, "jobless", "Held", 2),
]
LATER_EXPORTED_ROWS = [
    (20, "a", "back", "Late", 3),
    (21, "a", "back", "First", 5),
    (22, "a", "doubled", "Changed", 3),
]


def run(spark, out, exported_rows):
    exports_df = spark.createDataFrame(
        exported_rows, f"{EMPLOYEES_SCHEMA}, exported_at int"
    )
    sync = ScheduledSync(OutputFolder(spark, "sync", out), "email", "id", ["name"])
    return sync.run(
        exports_df, spark.createDataFrame(TARGET_ROWS, EMPLOYEES_SCHEMA)
    ).collect()


def state(spark, out):
    """Return the sorted target IDs and the last-seen export time for each key."""
    return sorted(
        row.id for row in read_latest_output(spark, out, "target").collect()
    ), rows(read_latest_output(spark, out, "seen"))


@pytest.mark.parametrize("copies", [0, 500], ids=["even", "hot key"])
def test_edge_case_rows_and_late_exports_produce_expected_report_target_and_state(
    spark, out, copies
):
    exported_rows = EXPORTED_ROWS + [(13, "a", "new", "Loses", 2)] * copies
    # Counts are joined on job_id, so the record with a null job_id has no match and is counted as superseded.
    expected_report = [
        ("a", 2, 1, 1, 1, 1, 1),
        ("a", 4, 0, 1, 1, 0, 1),
        (None, 2, 0, 0, 0, 1, 0),
    ]
    assert_same_rows(run(spark, out, exported_rows), expected_report)
    last_seen = [
        ("a", "back", 4),
        ("a", "doubled", 2),
        ("a", "new", 4),
        (None, "jobless", 2),
    ]
    assert state(spark, out) == ([1, 2, 5, 6, 12, 14, 18], last_seen)
    assert rows(read_latest_output(spark, out, "quarantine").select("id")) == [
        (16,),
        (17,),
    ]

    job_rows = [row for row in exported_rows if row[1]]
    assert_same_rows(
        run(spark, out, job_rows + LATER_EXPORTED_ROWS),
        [("a", 3, 0, 1, 0, 1, 0), ("a", 5, 0, 0, 1, 0, 0)],
    )
    last_seen = [
        ("a", "back", 5),
        ("a", "doubled", 3),
        ("a", "new", 4),
        (None, "jobless", 2),
    ]
    assert state(spark, out) == ([5, 6, 12, 14, 18, 22], last_seen)


def test_empty_input_leaves_target_unchanged(spark, out):
    assert run(spark, out, []) == []
    assert state(spark, out) == ([1, 2, 3, 4, 5, 6], [])


def test_export_fields_are_shuffled_once(spark, out, written):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run(spark, out, EXPORTED_ROWS)
    shuffle_inputs = {
        path: re.findall(r"\) Exchange\nInput (.*)", plan)
        for path, plan in written.items()
    }
    (changes_shuffles,) = (
        inputs for path, inputs in shuffle_inputs.items() if "/changes-" in path
    )
    (target_shuffles,) = (
        inputs
        for path, inputs in shuffle_inputs.items()
        if path.startswith(f"{out}/target/")
    )
    assert sum("exported_at" in columns for columns in changes_shuffles) == 1
    assert sorted("name" in columns for columns in target_shuffles) == [False, True]


def test_deduplicates_before_partitioning_by_key_only_when_skewed(spark):
    for key_expr, expected in (
        ("id % 4999", ["key"]),
        ("IF(id % 5 = 0, 0, id % 4999)", ["key", "key, day"]),
    ):
        versions_df = spark.range(0, 20_000, 1, 4).selectExpr(
            f"{key_expr} AS key", "id % 3 AS day", "id"
        )
        latest_df = get_latest_per_version(versions_df, ["key"], "day", ["id"])
        assert (
            re.findall(
                r"hashpartitioning\((.*), \d+\)",
                re.sub(r"#\d+L?", "", get_query_plan(latest_df)),
            )
            == expected
        )
        assert rows(latest_df) == rows(
            get_latest_rows(versions_df, ["key", "day"], ["id"])
        )
