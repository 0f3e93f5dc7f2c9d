"""Tests for the API source and sink using mock transports. All hosts and tokens are dummy values."""

import importlib
import io
import json
import os
import tracemalloc
import urllib.request
from email import message_from_string
from itertools import accumulate, pairwise
from types import SimpleNamespace
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from recordlift import SpecError
from recordlift.sinks.pacing import AdaptiveRate, LaneRateLimiter, VirtualClock
from recordlift.sinks.responses import (
    RetryPolicy,
    classify_status,
    parse_retry_after,
    response_class,
    retry_after_secs,
)
from recordlift.sinks.sender import ApiTarget, send_batches
from recordlift.sinks.stand_ins import accept_all
from recordlift.sources.live import LiveApi
from recordlift.sources.paging import Endpoint, Paging, extract_paged, with_last_request
from recordlift.transport import Request, Response, send_http
from tests.helpers import RecordingTransport, wait_for

ENDPOINT = Endpoint(
    "https://api.example/people",
    "post",
    {"X-Key": "made-up"},
    {"limit": "999", "sort": "id"},
    "{}",
)
PAGING_CONFIGS = {
    "offset": Paging("offset", offset_param="at", limit=4, response_path="data.items"),
    "page": Paging("page", page_param="page", limit=4, response_path="data.items"),
    "cursor": Paging(
        "cursor",
        cursor_param="after",
        limit=4,
        response_path="data.items",
        next_cursor_path="next",
    ),
}


def people_api(request):
    """Mock a paginated API that serves ``total`` records.

    Return HTTP 503 at offset ``fail_at`` and two extra records at offset ``oversize_at``.
    """
    query = {
        name: int(value) for name, value in request.query.items() if name != "sort"
    }
    assert (request.method, request.body, request.headers, request.query["sort"]) == (
        "POST",
        "{}",
        ENDPOINT.headers,
        "id",
    )
    start = (
        query.get("at")
        or query.get("after")
        or (query.get("page", 1) - 1) * query["limit"]
    )
    end = min(
        start + query["limit"] + 2 * (start == query.get("oversize_at")), query["total"]
    )
    body = {
        "data": {"items": [{"id": n} for n in range(start, end)]},
        "next": end if end < query["total"] else None,
    }
    return Response(503 if start == query.get("fail_at") else 200, json.dumps(body))


def run_api_pull(spark, paging, lanes, *queries):
    pulls = [
        (pull_id, "job", {name: str(value) for name, value in query.items()})
        for pull_id, query in enumerate(queries)
    ]
    pulls_df = spark.createDataFrame(
        pulls, "pull_id bigint, job_id string, query map<string,string>"
    )
    extraction = extract_paged(LiveApi(pulls_df, people_api, lanes), ENDPOINT, paging)
    records_df = (
        extraction.records()
        .passing()
        .frame.selectExpr("pull_id", "pull_index", "int(fields.id)")
    )
    return (
        sorted(map(tuple, records_df.collect())),
        with_last_request(extraction.failed(), ENDPOINT, paging).collect(),
    )


@pytest.mark.parametrize("kind", PAGING_CONFIGS)
def test_live_pulls_return_each_record_once_or_none_on_failure(spark, kind):
    records, failed = run_api_pull(
        spark,
        PAGING_CONFIGS[kind],
        3,
        {"total": 30},
        {"total": 8},
        {"total": 0},
        {"total": 30, "fail_at": 8},
    )
    assert records == [(0, n, n) for n in range(30)] + [(1, n, n) for n in range(8)]
    assert [(row.pull_id, row.error, row.header_names) for row in failed] == [
        (3, "HTTP error: 503", ["X-Key"])
    ]
    assert failed[0].query == {
        "limit": "4",
        "sort": "id",
        PAGING_CONFIGS[kind].position_param: "3" if kind == "page" else "8",
    }


def test_oversized_page_shifts_offsets_for_all_lanes(spark):
    assert run_api_pull(
        spark, PAGING_CONFIGS["offset"], 3, {"total": 41, "oversize_at": 4}
    ) == ([(0, n, n) for n in range(41)], [])


@pytest.mark.parametrize(
    ("settings", "missing"),
    [
        ({"kind": "offset"}, "offset_param"),
        ({"kind": "page"}, "page_param"),
        ({"kind": "cursor", "next_cursor_path": "next"}, "cursor_param"),
        ({"kind": "cursor", "cursor_param": "after"}, "next_cursor_path"),
    ],
)
def test_missing_paging_settings_raise_spec_error(settings, missing):
    with pytest.raises(SpecError, match=f"{missing} required"):
        Paging(**settings)


def send(spark, batch_counts, settings_df=None, **options):
    """Send ``batch_counts[job]`` batches per job, using the job ID and batch number as each payload."""
    data = [
        (job, number, 1, f"{job} {number}")
        for job, count in batch_counts.items()
        for number in range(1, count + 1)
    ]
    payloads_df = spark.createDataFrame(
        data, "job_id string, batch_number bigint, record_count bigint, payload string"
    )
    target = ApiTarget(
        "https://target.example", "made-up-token", **{"real_time": False, **options}
    )
    return (
        send_batches(payloads_df, target, settings_df)
        .orderBy("job_id", "batch_number")
        .collect()
    )


def test_job_rate_limit_is_enforced_across_lanes(spark):
    limits_df = spark.createDataFrame([("slow", 2)], "job_id string, rate_limit int")
    responses = send(
        spark, {"slow": 90, "usual": 90}, limits_df, transport=accept_all, lanes=6
    )
    for job, interval_ms in (("slow", 500), ("usual", 100)):
        send_times = sorted(row.sent_ms[0] for row in responses if row.job_id == job)
        assert len(send_times) == 90 and send_times[-1] < 110 * interval_ms
        assert (
            min(later - earlier for earlier, later in pairwise(send_times))
            >= interval_ms - 0.001
        )


def test_rate_limit_is_enforced_in_real_time(spark):
    responses = send(
        spark, {"job": 20}, transport=accept_all, real_time=True, rate_limit=20
    )
    assert responses[-1].sent_ms[0] - responses[0].sent_ms[0] >= 18 * 50


def test_retries_back_off_and_stop_at_max_attempts(spark):
    def flaky_transport(request):
        responses_by_batch = {
            "1": [Response(500), Response(None), Response(201)],
            "2": [Response(429, retry_after="7"), Response(200)],
        }
        return responses_by_batch.get(request.body.split()[1], [Response(400)] * 3)[
            request.attempt - 1
        ]

    first, second, third = send(
        spark, {"job": 3}, transport=flaky_transport, rate_limit=1000
    )
    assert [(row.tries, row.outcome) for row in (first, second, third)] == [
        (3, "accepted"),
        (2, "accepted"),
        (3, "failed"),
    ]
    delays_ms = [
        later - earlier
        for row in (first, second)
        for earlier, later in pairwise(row.sent_ms)
    ]
    assert delays_ms == pytest.approx([1000, 2000, 7000], rel=0.21)
    assert (first.rate_after, second.rate_after) == (1000, 500)


def test_429_on_one_lane_throttles_all_lanes(spark, tmp_path):
    def throttling_transport(request):
        (tmp_path / request.body).touch()
        wait_for(
            lambda: all(
                (tmp_path / f"job {first_batch}").exists()
                for first_batch in range(1, 5)
            )
        )
        return Response(
            429 if (request.body, request.attempt) == ("job 2", 1) else 200,
            retry_after="0",
        )

    responses = send(
        spark, {"job": 32}, transport=throttling_transport, real_time=True, lanes=4
    )
    throttled_at_ms = responses[1].sent_ms[1]
    for lane in range(4):
        throttled_rows = [
            row
            for row in responses
            if row.lane == lane and row.sent_ms[0] > throttled_at_ms
        ]
        assert {row.rate_after for row in throttled_rows} == {5}
        assert throttled_rows[-1].sent_ms[0] - throttled_rows[-2].sent_ms[0] >= 700


def test_jobs_are_sent_concurrently(spark, tmp_path):
    transport = RecordingTransport(tmp_path / "requests", accept_all)
    send(
        spark,
        {f"job-{number}": 31 for number in range(40)},
        transport=transport,
        real_time=True,
    )
    send_times = [request.at for request in transport.requests]
    assert (
        len(send_times) == 40 * 31 and 2.9 <= max(send_times) - min(send_times) <= 2 * 3
    )


def test_payload_memory_per_task_is_bounded(spark):
    num_batches = 1500
    payload = "\N{GRINNING FACE}" + "x" * 100_000

    def memory_tracing_transport(request):
        if request.context == 1:
            # Arrow imports pandas lazily. Import it first to exclude it from the payload memory measurement.
            importlib.import_module("pandas")
            tracemalloc.start()
        peak_bytes = tracemalloc.get_traced_memory()[1]
        if request.context == num_batches:
            tracemalloc.stop()
        return Response(200 if request.body == payload else 400, str(peak_bytes))

    payloads_df = spark.range(1, num_batches + 1).selectExpr(
        "'job' AS job_id",
        "id AS batch_number",
        "1L AS record_count",
        f"'{payload}' AS payload",
        "id AS context",
    )
    original_conf = spark.conf.getAll
    responses = send_batches(
        payloads_df,
        ApiTarget("u", "made-up", transport=memory_tracing_transport, real_time=False),
    ).collect()
    assert [row.outcome for row in responses] == ["accepted"] * num_batches
    assert 0 < max(int(row.body) for row in responses) < 80 << 20
    assert spark.conf.getAll == original_conf


def test_concurrent_jobs_per_task_are_bounded(spark):
    cores = spark.sparkContext.defaultParallelism
    jobs_df = (
        spark.range(3000 * cores)
        .selectExpr("string(id) AS job_id")
        .where(f"pmod(hash(job_id), {cores}) = 0")
    )
    batch_counts = {row.job_id: 3 for row in jobs_df.collect()}
    responses = send(
        spark,
        batch_counts,
        transport=lambda request: Response(401 if request.body.endswith(" 2") else 200),
    )
    assert [(row.job_id, row.outcome) for row in responses] == [
        (job, outcome)
        for job in sorted(batch_counts)
        for outcome in ("accepted", "auth")
    ]
    sorted_responses = sorted(responses, key=lambda row: row.answered_micros)
    assert (
        max(accumulate(1 if row.batch_number == 1 else -1 for row in sorted_responses))
        < 1200
    )


def test_auth_failure_stops_affected_job_at_any_batch(spark, tmp_path):
    """Each job ID is the batch number at which that job receives HTTP 401."""

    def auth_failure_transport(request):
        job, number = request.body.split()
        return Response(401 if job == number else 200)

    transport = RecordingTransport(tmp_path / "requests", auth_failure_transport)
    responses = send(
        spark,
        {"5": 2000, "1001": 5000, "40000": 41_000, "never": 30},
        transport=transport,
    )
    sent_counts = {"5": 5, "1001": 1001, "40000": 40_000, "never": 30}
    expected = sorted(
        f"{job} {number}"
        for job, count in sent_counts.items()
        for number in range(1, count + 1)
    )
    assert sorted(request.body for request in transport.requests) == expected
    assert sorted(f"{row.job_id} {row.batch_number}" for row in responses) == expected
    assert sorted(row.batch_number for row in responses if row.outcome == "auth") == [
        5,
        1001,
        40_000,
    ]


def test_all_lanes_stop_on_auth_failure_and_report_sent_batches(spark, tmp_path):
    transport = RecordingTransport(
        tmp_path / "requests",
        lambda request: Response(401 if request.body == "job 9" else 200),
    )
    responses = send(spark, {"job": 400}, transport=transport, real_time=True, lanes=3)
    bodies = [request.body for request in transport.requests]
    assert len(bodies[bodies.index("job 9") + 1 :]) <= 2
    assert sorted(bodies) == sorted(f"job {row.batch_number}" for row in responses)


def test_task_retry_resends_only_in_flight_batch(spark, tmp_path):
    def crashing_transport(request):
        if request.body == "job 1500" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return Response(200)

    transport = RecordingTransport(tmp_path / "requests", crashing_transport)
    assert [
        row.batch_number for row in send(spark, {"job": 2000}, transport=transport)
    ] == list(range(1, 2001))
    assert [request.body for request in transport.requests] == [
        f"job {n}" for n in sorted([*range(1, 2001), 1500])
    ]


def test_requests_have_auth_and_idempotency_key_and_token_is_redacted(spark):
    def echo_transport(request):
        return Response(
            200, json.dumps([request.url, request.timeout_secs, request.headers])
        )

    settings_df = spark.createDataFrame(
        [("a", "https://a.example", "${KEY}")],
        "job_id string, url string, token string",
    )
    first_run, second_run = (
        send(
            spark,
            {"a": 2},
            settings_df,
            transport=echo_transport,
            secrets={"KEY": "made-up-secret"},
        )
        for _ in range(2)
    )
    url, timeout, headers = json.loads(first_run[0].body)
    assert (url, timeout, headers["Authorization"]) == (
        "https://a.example",
        30,
        "Bearer ***",
    )
    assert first_run[0].body == second_run[0].body != first_run[1].body
    assert "made-up" not in repr(
        ApiTarget("u", "made-up-token", secrets={"KEY": "made-up-secret"})
    )


def test_sender_and_reports_parse_responses_consistently(spark):
    headers = [
        None,
        "120",
        "  60  ",
        "0",
        "+3",
        "invalid",
        "Wed, 21 Oct 2015 07:28:00 GMT",
        "",
        "-1",
        str(2**64),
    ]
    cases = [
        (status, header)
        for status in (None, 199, 200, 299, 302, 400, 401, 403, 429, 500)
        for header in headers
    ]
    responses_df = spark.createDataFrame(cases, "http_status int, retry_after string")
    for status, header, status_class, seconds in responses_df.select(
        "*", response_class(), retry_after_secs()
    ).collect():
        assert (status_class, seconds) == (
            classify_status(status),
            parse_retry_after(Response(status, retry_after=header)),
        )
    assert [
        parse_retry_after(Response(429, retry_after=header)) for header in headers[:6]
    ] == [None, 120, 60, 0, 3, None]


def test_backoff_is_capped_or_fixed():
    assert RetryPolicy().delay_ms(5000, Response(500)) == pytest.approx(30_000, rel=0.2)
    assert RetryPolicy(strategy="fixed").delay_ms(4, Response(500)) == pytest.approx(
        1000, rel=0.2
    )


def test_rate_limiter_does_not_burst_after_stall():
    limiter = LaneRateLimiter(VirtualClock(), AdaptiveRate(10, 10), lane=1, lanes=2)
    limiter.clock.wait_until(60_000)
    assert [limiter.wait() for _ in range(3)] == [60_100, 60_300, 60_500]


@pytest.fixture
def network(monkeypatch):
    """Mock the ``urllib`` HTTPS handler to record requests in ``calls`` and return responses queued in ``answers``."""
    mock_network = SimpleNamespace(calls=[], answers=[])

    def open_url(_handler, http_request):
        mock_network.calls.append(
            (
                http_request.get_method(),
                http_request.full_url,
                http_request.data,
                http_request.get_header("X-key"),
                http_request.timeout,
            )
        )
        status, body, headers = mock_network.answers.pop(0)
        if status is None:
            raise TimeoutError
        response = addinfourl(
            io.BytesIO(body.encode()),
            message_from_string(headers),
            http_request.full_url,
            status,
        )
        response.msg = ""
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", open_url)
    return mock_network


def test_http_transport_builds_request_and_handles_success_error_and_timeout(network):
    network.answers = [
        (200, "é", ""),
        (429, "slow down", "Retry-After: 5"),
        (None, "", ""),
    ]
    request = Request(
        "POST", "https://api.example/p?a=1&at=0", {"X-Key": "k"}, {"at": "b c"}, "{}"
    )
    expected = [Response(200, "é"), Response(429, "slow down", "5"), Response(None)]
    assert [send_http(request) for _ in range(3)] == expected
    assert network.calls[0] == (
        "POST",
        "https://api.example/p?a=1&at=b+c",
        b"{}",
        "k",
        30,
    )


@pytest.mark.parametrize(
    ("method", "body", "status"), [("GET", None, 200), ("POST", "{}", 302)]
)
def test_redirect_strips_credentials_and_does_not_mark_batch_accepted(
    network, method, body, status
):
    network.answers = [(302, "", "Location: https://elsewhere.example/"), (200, "", "")]
    assert (
        send_http(
            Request(method, "https://api.example/p", {"X-Key": "k"}, body=body)
        ).status
        == status
    )
    assert [call[3] for call in network.calls] == ["k", None]
