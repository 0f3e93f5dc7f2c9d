"""Tests that embedding each job's send schedule in its payloads gives the same requests with one fewer shuffle.

All people, hosts and tokens are fake.
"""

import re

import pytest

from recordlift.jobs import loading
from recordlift.operators.batching import assign_batches, build_payloads
from recordlift.operators.records import Records
from recordlift.plans.spec_table import get_load_limits
from recordlift.sinks.sender import ApiTarget, send_batches
from recordlift.sinks.stand_ins import accept_all
from recordlift.tables import read_distinct, read_table
from tests.helpers import RecordingTransport, rows, session_settings

SPECS = [
    (1, "own", 50, 50),
    (2, "own", 2, 4),
    (3, "unset", 3, None),
    (4, None, 1, 1),
    (5, "idle", 0, 0),
]
EMPLOYEES = [
    *[(n * 40_000, "own", f"{n}@mail.example") for n in (0, 1, 2, 2, 3, 4, 5, 6)],
    *[(n, "unset", None) for n in (None, 1, 2, 3)],
    *[(n, "no spec", "") for n in range(100, 201)],
    (7, None, "no job"),
]


def write_tables(spark, folder, employees):
    specs_df = spark.createDataFrame(
        SPECS, "spec_id bigint, job_id string, batch_size int, rate_limit int"
    )
    specs_df.write.parquet(f"{folder}/job_specs.parquet")
    employees_df = spark.createDataFrame(
        employees, "row_id bigint, job_id string, email string"
    )
    employees_df.write.parquet(f"{folder}/employee_rows.parquet")
    return str(folder)


@pytest.mark.parametrize("lanes", [1, 3])
def test_embedded_limits_match_joined_limits_for_edge_case_rows(spark, tmp_path, lanes):
    def make_target(name):
        transport = RecordingTransport(tmp_path / name, accept_all)
        return ApiTarget(
            "https://target.example",
            "made-up",
            5,
            transport=transport,
            real_time=False,
            lanes=lanes,
        )

    def get_requests(target):
        return sorted(
            (request.headers["Idempotency-Key"], request.body)
            for request in target.transport.requests
        )

    folder = write_tables(spark, tmp_path, EMPLOYEES)
    embedded = make_target("carried")
    joined = make_target("joined")
    sent_df = loading.throttled_send(spark, folder, embedded).drop("earliest_ms")

    limits_df = get_load_limits(read_table(spark, folder, "job_specs"))
    employees_df = read_distinct(spark, folder, "employee_rows").select(
        "row_id", "job_id", *loading.EMPLOYEE_FIELDS
    )
    batched = assign_batches(
        Records.from_table(employees_df, ["row_id", "job_id"]),
        ["row_id"],
        sizes=limits_df,
    )
    responses_df = send_batches(build_payloads(batched), joined, limits_df)
    assert rows(sent_df) == rows(
        responses_df.selectExpr("job_id", "batch_number", "record_count", "sent_ms[0]")
    )
    assert get_requests(embedded) == get_requests(joined)
    assert dict(sent_df.groupBy("job_id").max("sent_ms").collect()) == {
        "own": 750,
        "unset": 100,
        "no spec": 200,
    }


def test_payloads_are_shuffled_once(spark, tmp_path, written):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert loading.throttled_send(
            spark, write_tables(spark, tmp_path, [])
        ).isEmpty()
    (send_plan,) = (plan for path, plan in written.items() if "/answers-" in path)
    assert (
        sum(
            "payload#" in columns
            for columns in re.findall(r"\) Exchange\nInput (.*)", send_plan)
        )
        == 1
    )
