"""Tests for recovering crashed, halted and failed loads, verified against the requests the target receives.

All people, hosts and tokens are fake.
"""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from recordlift import JobSpec, JobState, SpecError, migrate
from recordlift.jobs import loading
from recordlift.plans.job_state import default_state_root
from recordlift.sinks.stand_ins import accept_all
from recordlift.tables import SCHEMAS
from recordlift.tracking.status import describe_jobs
from recordlift.transport import Response
from tests.brute_force import basics
from tests.helpers import RecordingTransport, rows, stored, wait_for


@pytest.fixture
def load(spark, tmp_path, out):
    """Return a runner that loads IDs from 0 in batches of two. The fake API responds based on a batch's first ID."""

    def build_spec(num_records, respond, checkpoint=None, **options):
        run.target = RecordingTransport(
            tmp_path / "requests", lambda request: respond(numbers(request)[0])
        )
        endpoint = {
            "base_url": "https://target.example",
            "app": "a",
            "entity": "b",
            "auth": {"token": "made-up"},
        }
        options = {
            "batch_size": 2,
            "transport": run.target,
            "real_time": False,
            **options,
        }
        return {
            "job": {"id": "numbers", "name": "Numbers"},
            "source": {
                "type": "table",
                "table": spark.range(num_records),
                "order_by": "id",
            },
            "mapping": {"fields": [{"source": "id", "target": "n"}]},
            "target": {"type": "api", **endpoint, "options": options},
            "checkpoint": checkpoint,
            "audit": {"id_field": "n"},
            "state_dir": out,
        }

    def run(
        num_records, respond=accept_all, resume=False, retry_failed=False, **options
    ):
        return migrate(
            spark,
            build_spec(num_records, respond, **options),
            resume=resume,
            retry_failed=retry_failed,
        )

    run.state = JobState.of(spark, JobSpec.from_dict(build_spec(0, accept_all)))
    run.sent = lambda: sorted(
        record_id for request in run.target.requests for record_id in numbers(request)
    )
    return run


def numbers(request):
    return [record["n"] for record in json.loads(request.body)["records"]]


def crash():
    raise MemoryError


def get_job_progress(state):
    return rows(
        describe_jobs(state.status()).select(
            "last_offset", "failed_count", "shown_ids", "next_step"
        )
    )


def test_resume_after_crash_on_last_batch_resends_only_that_batch(spark, load, out):
    with pytest.raises(PythonException):
        load(
            1800,
            lambda first_id: crash() if first_id == 1798 else Response(200),
            checkpoint={"interval": 100},
        )
    idempotency_key = load.target.requests[-1].headers["Idempotency-Key"]
    assert get_job_progress(load.state) == [(1798, 0, [], "resume")]
    resumed = load(1800, resume=True)
    assert (
        load.sent() == [1798, 1799]
        and load.target.requests[0].headers["Idempotency-Key"] == idempotency_key
    )
    assert (
        resumed.summary.first().total_success == 1800
        and stored(spark, out, "ledger").count() == 900
    )
    assert get_job_progress(load.state) == [(1800, 0, [], "done")]
    load(1800)
    assert (
        len(load.sent()) == 1800
        and load.target.requests[-1].headers["Idempotency-Key"] != idempotency_key
    )


@pytest.mark.parametrize("checkpoint", [{}, {"range_size": 4}])
def test_failed_records_can_be_retried_until_all_succeed(spark, load, out, checkpoint):
    errors = {
        2: Response(503),
        4: Response(207, '{"errors":[{"index":1}]}'),
        8: Response(401),
    }
    load(
        12, lambda first_id: errors.get(first_id, Response(200)), checkpoint=checkpoint
    )
    load(
        12,
        lambda first_id: Response(503 if first_id == 10 else 200),
        resume=True,
        checkpoint=checkpoint,
    )
    assert set(load.sent()) == {8, 9, 10, 11}
    assert get_job_progress(load.state) == [
        (12, 5, ["2", "3", "5", "10", "11"], "resume")
    ]

    load(
        12,
        lambda first_id: errors[4] if first_id == 2 else Response(200),
        retry_failed=True,
        checkpoint=checkpoint,
    )
    assert load.sent() == [2, 3, 5, 10, 11] and get_job_progress(load.state) == [
        (12, 1, ["3"], "resume")
    ]
    final_run = load(12, retry_failed=True, checkpoint=checkpoint)
    assert load.sent() == [3] and get_job_progress(load.state) == [(12, 0, [], "done")]
    assert rows(final_run.summary.select("total_success", "total_failed")) == [(12, 0)]
    ledger_batches = rows(
        stored(spark, out, "ledger").where("halt_error IS NULL").select("batch_number")
    )
    assert len(ledger_batches) == len(set(ledger_batches))


def test_retry_after_crash_also_resends_earlier_failures(load):
    with pytest.raises(PythonException):
        load(
            8,
            lambda first_id: (
                crash() if first_id == 6 else Response(503 if first_id == 2 else 200)
            ),
        )
    assert load(8, retry_failed=True).summary.first().total_success == 8
    assert load.sent() == [2, 3, 6, 7]


def test_resume_sends_missing_batches_after_parallel_load_halts(load, tmp_path):
    def reject_after_last_batch(first_id):
        (tmp_path / str(first_id)).touch()
        wait_for(lambda: first_id != 6 or (tmp_path / "58").exists())
        return Response(401 if first_id == 6 else 200)

    load(60, reject_after_last_batch, lanes=3)
    accepted_ids = [record_id for record_id in load.sent() if record_id not in (6, 7)]
    assert max(accepted_ids) > len(accepted_ids) + 2
    resumed = load(60, resume=True, lanes=3)
    assert sorted(accepted_ids + load.sent()) == list(range(60))
    assert rows(resumed.summary.select("total_success", "total_failed")) == [(60, 0)]
    load(60, retry_failed=True)
    assert load.sent() == []


def test_progress_can_be_read_while_load_is_running(load, tmp_path):
    release_marker = tmp_path / "gate"

    def block_until_released(first_id):
        wait_for(lambda: first_id != 30 or release_marker.exists())
        return Response(207, '{"errors":[{"index":0}]}' if first_id == 0 else "")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(load, 100, block_until_released)
        try:
            wait_for(lambda: 30 in load.sent())
            report = load.state.progress().first()
        finally:
            release_marker.touch()
    assert report[:6] == ("numbers", 100, 30, 29, 1, 0)
    assert (
        report.eta_secs == pytest.approx(70 / report.records_per_sec)
        and report.elapsed_secs > 0
    )
    assert future.result().state.progress().first()[:6] == (
        "numbers",
        100,
        100,
        99,
        1,
        0,
    )


def test_default_state_root_is_stable_across_processes(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="local[2]"))
    assert default_state_root(session) == str(tmp_path / ".recordlift")
    session.sparkContext.master = "yarn"
    with pytest.raises(SpecError, match="state_dir"):
        default_state_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert default_state_root(session) == "hdfs:///shared/recordlift/state"


def test_recovered_load_completes_all_jobs(spark, awkward_dir, out):
    loading.migrate_recover_load(spark, awkward_dir, out)
    state = JobState(spark, out)
    assert {row.next_step for row in describe_jobs(state.status()).collect()} == {
        "done"
    }
    assert (
        state.summary.read_latest()
        .where("total_failed > 0 OR error IS NOT NULL")
        .isEmpty()
    )
    start_counts_df = (
        stored(spark, out, "audit", "json")
        .where("type = 'job_start'")
        .groupBy("source_type")
        .count()
    )
    assert dict(start_counts_df.collect()) == dict.fromkeys(
        ["table", "resume"], state.summary.read_latest().count()
    )


def test_progress_reports_have_monotonic_elapsed_time(spark, data_root, out):
    reports = (
        loading.migrate_with_progress(spark, f"{data_root}/sf0.001", out)
        .orderBy("report_number")
        .collect()
    )
    for job_reports in basics.group_by_job(reports).values():
        assert [row.elapsed_secs for row in job_reports] == sorted(
            row.elapsed_secs for row in job_reports
        )
    for row in reports:
        remaining = max(0, row.estimated_total - row.processed)
        assert row.records_per_sec == pytest.approx(row.processed / row.elapsed_secs)
        assert row.eta_secs == (
            pytest.approx(remaining / row.records_per_sec) if row.processed else None
        )
    assert (
        not stored(spark, out, "unmapped").isEmpty()
        and not stored(spark, out, "quarantine").isEmpty()
    )


def test_live_load_applies_job_specs_and_handles_api_responses(spark, tmp_path, out):
    def respond_by_entity(request):
        statuses = {
            "busy": 429 if request.attempt == 1 else 200,
            "down": 503,
            "locked": 401,
        }
        return Response(
            statuses.get(request.url.rpartition("/")[2], 200), retry_after="0"
        )

    jobs = ("busy", "down", "locked", "sound")
    base_spec = {
        "target_app": "hrm",
        "auth_token": "${KEY}",
        "batch_size": 2,
        "rate_limit": 20,
    }
    base_spec["retry"] = {"max_attempts": 2, "initial_delay_ms": 10}
    specs = [
        {"spec_id": index, "job_id": job, "target_entity": job, **base_spec}
        for index, job in enumerate(jobs)
    ]
    employees = [
        {"row_id": index, "job_id": job}
        for index, job in enumerate((*jobs, "unconfigured") * 8)
    ]
    for name, data in (("job_specs", specs), ("employee_rows", employees)):
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    transport = RecordingTransport(tmp_path / "requests", respond_by_entity)
    summary = loading.live_api_load(
        spark,
        str(tmp_path),
        out,
        "https://hr.example/",
        {"KEY": "made-up"},
        transport,
        2,
    )
    call_counts = Counter(
        request.url.removeprefix("https://hr.example/api/hrm/")
        for request in transport.requests
    )
    assert call_counts.pop("locked") <= 2 and call_counts == {
        "busy": 8,
        "down": 8,
        "sound": 4,
    }
    assert {
        (call.timeout, call.headers["Authorization"]) for call in transport.requests
    } == {(30, "Bearer made-up")}
    assert rows(summary.select("job_id", "success", "error")) == [
        ("busy", 8, None),
        ("down", 0, None),
        ("locked", 0, "Authentication failed with status 401"),
        ("sound", 8, None),
        ("unconfigured", 0, None),
    ]
