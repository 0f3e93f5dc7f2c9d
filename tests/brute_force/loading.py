"""Brute-force reference results for the batching, request and response-handling jobs."""

import json
import math
import re
from datetime import timedelta
from decimal import Decimal
from itertools import count
from statistics import fmean

from tests.brute_force import basics as b
from tests.brute_force.fields import apply_spec
from tests.brute_force.sources import csv_row_estimate


def assign_batches(tables):
    for job_id, rows in b.group_by_job(tables.employee_rows).items():
        for position, (index, row) in enumerate(
            item for item in enumerate(rows) if item[1].email
        ):
            yield row.row_id, job_id, index, position // 100 + 1, position % 100


def build_payloads(tables):
    columns = ("department", "email", "full_name", "job_title", "start_date")
    for job_id, rows in b.group_by_job(tables.employee_rows).items():
        for batch_number, batch in b.split_into_batches(rows, 100):
            records = [{name: getattr(row, name) for name in columns} for row in batch]
            payload = json.dumps(
                {"records": records}, ensure_ascii=False, separators=(",", ":")
            )
            yield job_id, batch_number, len(batch), batch[0].row_id, batch[
                -1
            ].row_id, payload


def _batch_by_spec(tables):
    specs = b.get_latest_specs(tables)
    for job_id, rows in b.group_by_job(tables.employee_rows).items():
        yield (
            job_id,
            b.get_setting(specs, job_id, "rate_limit", 10),
            b.split_into_batches(rows, b.get_setting(specs, job_id, "batch_size", 100)),
        )


def throttled_send(tables):
    for job_id, rate_limit, batches in _batch_by_spec(tables):
        for batch_number, batch in batches:
            earliest_ms = 1000 * max(0, batch_number - rate_limit) / rate_limit
            yield job_id, batch_number, len(batch), earliest_ms, b.PredicateMatcher(
                lambda sent_ms, earliest_ms=earliest_ms: sent_ms >= earliest_ms
            )


def migrate_with_retries(tables):
    recorded_statuses = {
        (row.job_id, row.batch_number, row.attempt): row.http_status
        for row in tables.load_attempts
    }
    for job_id, _, batches in _batch_by_spec(tables):
        for batch_number, batch in batches:
            for attempt in (1, 2, 3):
                status = recorded_statuses.get((job_id, batch_number, attempt), 200)
                outcome = (
                    "accepted"
                    if b.ok(status)
                    else "auth" if status in (401, 403) else "failed"
                )
                if outcome != "failed":
                    break
            yield job_id, batch_number, len(batch), attempt, status, outcome
            if outcome == "auth":
                break


def migrate_recover_load(tables):
    recorded_responses = {
        (row.job_id, row.batch_number, row.attempt): row for row in tables.load_attempts
    }
    batch_results = {row[:2]: (row[3], row[5]) for row in migrate_with_retries(tables)}
    specs = b.get_latest_specs(tables)
    for job_id, _, batches in _batch_by_spec(tables):
        batch_size = b.get_setting(specs, job_id, "batch_size", 100)
        resend_counter = count()
        for batch_number, batch in batches:
            attempts, outcome = batch_results.get(
                (job_id, batch_number), (None, "unsent")
            )
            response = recorded_responses.get((job_id, batch_number, attempts))
            errors = (
                {
                    index: error
                    for _, index, _, error in reversed(
                        list(_extract_reported_failures(response))
                    )
                }
                if response
                else {}
            )
            for index, row in enumerate(batch):
                status_by_outcome = {
                    "unsent": "unsent",
                    "accepted": "rejected" if index in errors else "loaded",
                }
                initial_status = status_by_outcome.get(outcome, "batch_failed")
                resume_batch = (
                    None
                    if initial_status == "loaded"
                    else next(resend_counter) // batch_size + 1
                )
                yield row.row_id, job_id, initial_status, errors.get(
                    index
                ), resume_batch


def migrate_with_progress(tables):
    specs = b.get_latest_specs(tables)
    estimates = {row[0]: row[3] for row in csv_row_estimate(tables)}
    for job_id, files in b.group_by_job(tables.csv_files).items():
        mappings = filter(None, getattr(specs.get(job_id), "mappings", None) or [])
        source_fields = {
            item["source_field"]
            for item in mappings
            if item["target_field"] is not None
        } - {None}
        if not source_fields:
            continue
        batch_size = b.get_setting(specs, job_id, "batch_size", 100)
        reports = []
        success = 0
        failed = 0
        warned = 0
        for _, record in (
            item
            for parsed in map(b.read_file, files)
            if parsed and not parsed.bad
            for item in parsed.good
        ):
            is_valid = apply_spec(specs[job_id], record) is not None
            success = success + is_valid
            failed = failed + (not is_valid)
            warned += specs[job_id].unmapped_fields == "warn" and bool(
                record.keys() - source_fields
            )
            reports += [(success, failed, warned)] * (
                is_valid and success % batch_size == 0
            )
        for report_number, (success, failed, warned) in enumerate(
            [*reports, (success, failed, warned)], 1
        ):
            success_pct = 100 * success / max(success + failed, 1)
            counts = (
                estimates[job_id],
                success + failed,
                success,
                failed,
                warned,
                success_pct,
            )
            timing_metrics = (
                [b.PredicateMatcher(lambda value: value >= 0)] * 2
                if success + failed
                else [0.0, None]
            )
            yield job_id, report_number, *counts, b.PredicateMatcher(
                lambda elapsed: elapsed > 0
            ), *timing_metrics


def live_api_load(tables):
    specs = b.get_latest_specs(tables)
    for job_id, _, batches in _batch_by_spec(tables):
        spec = specs.get(job_id)
        record_count = sum(len(batch) for _, batch in batches)
        if (
            spec
            and spec.target_app
            and spec.target_entity
            and spec.auth_token is not None
        ):
            yield job_id, len(batches), record_count, record_count, 0, 100.0, None
        else:
            yield job_id, 0, record_count, 0, record_count, 0.0, None


def custom_sink_lifecycle(tables):
    for job_id, rows in b.group_by_job(tables.product_rows).items():
        batches, loaded = b.split_into_batches(rows, 100), sum(
            bool(row.sku) for row in rows
        )
        complete_batches = sum(all(row.sku for row in batch) for _, batch in batches)
        yield job_id, len(batches), complete_batches, len(rows), loaded, len(
            rows
        ) - loaded, 100 * loaded / len(rows), loaded


def _parse_retry_after(row):
    header = (row.retry_after or "").strip()
    return (
        int(header)
        if row.http_status == 429
        and re.fullmatch(r"\+?[0-9]+", header)
        and int(header) < 2**64
        else None
    )


def classify_responses(tables):
    for row in tables.load_attempts:
        error_categories = {
            None: "network",
            429: "rate_limit",
            401: "auth",
            403: "auth",
        }
        category = (
            "success"
            if b.ok(row.http_status)
            else error_categories.get(row.http_status, "api_error")
        )
        retry_after = _parse_retry_after(row)
        yield row.attempt_id, category, category not in ("success", "auth"), (
            None if retry_after is None else Decimal(retry_after)
        )


def retry_schedule(tables):
    specs = b.get_latest_specs(tables)
    for row in tables.load_attempts:
        policy = {
            "max_attempts": 3,
            "strategy": None,
            "initial_delay_ms": 1000,
            "max_delay_ms": 30000,
            "multiplier": 2,
        }
        overrides = getattr(specs.get(row.job_id), "retry", None) or {}
        policy.update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        if b.ok(row.http_status):
            continue
        if row.http_status in (401, 403) or row.attempt >= policy["max_attempts"]:
            yield row.attempt_id, (
                "halt" if row.http_status in (401, 403) else "give_up"
            ), None, None
            continue
        backoff_factor = (
            1
            if policy["strategy"] == "fixed"
            else policy["multiplier"] ** (row.attempt - 1)
        )
        base_ms = float(
            min(policy["initial_delay_ms"] * backoff_factor, policy["max_delay_ms"])
        )
        base_ms = (
            base_ms
            if _parse_retry_after(row) is None
            else 1000.0 * _parse_retry_after(row)
        )
        yield row.attempt_id, "retry", base_ms, b.PredicateMatcher(
            lambda delay_ms, base_ms=base_ms: abs(delay_ms - base_ms)
            <= abs(base_ms) / 5
        )


def _extract_response_items(row):
    body = b.parse_object(row.body) if b.ok(row.http_status) else None
    return next(
        (
            (key, body[key])
            for key in ("results", "errors")
            if b.typed(body, key, list) is not None
        ),
        (None, []),
    )


def _extract_reported_failures(row):
    body_format, items = _extract_response_items(row)
    for position, item in enumerate(items):
        if body_format == "errors" or b.typed(item, "status", str) not in (
            None,
            "success",
        ):
            index = (
                position
                if body_format == "results"
                else max(b.typed(item, "index", int) or 0, 0)
            )
            error = b.typed(item, "error", str)
            yield position, index, b.typed(item, "id", str), (
                "Unknown error" if error is None else error
            )


def parse_load_failures(tables):
    return [
        (row.attempt_id, *failure)
        for row in tables.load_attempts
        for failure in _extract_reported_failures(row)
    ]


def failures_to_source(tables):
    rows_by_job = b.group_by_job(tables.employee_rows)
    for row in tables.load_attempts:
        for position, index, _, error in _extract_reported_failures(row):
            offset = row.first_offset + index if index < row.record_count else None
            records = rows_by_job.get(row.job_id, [])
            record = (
                records[offset]
                if offset is not None and 0 <= offset < len(records)
                else None
            )
            lineage = [
                getattr(record, name, None)
                for name in ("row_id", "email", "source_file", "source_line")
            ]
            yield row.attempt_id, position, row.job_id, error, offset, *lineage


def batch_load_results(tables):
    for key, row in {
        (row.job_id, row.batch_number): row for row in tables.load_attempts
    }.items():
        (body_format, items), total, failed = (
            _extract_response_items(row),
            row.record_count,
            len(list(_extract_reported_failures(row))),
        )
        if not b.ok(row.http_status):
            body_format, success, failed = "refused", 0, total
        elif body_format == "errors":
            success = max(b.typed(b.parse_json(row.body), "created", int) or 0, 0)
        else:
            body_format, success = (
                (body_format, len(items) - failed) if body_format else ("other", total)
            )
        yield (
            *key,
            body_format,
            total,
            success,
            failed,
            100 * success / total if total else 100.0,
            failed == 0 and success == total,
        )


def adaptive_rate(tables):
    specs = b.get_latest_specs(tables)
    for job_id, rows in b.group_by_job(tables.load_attempts).items():
        rate_limit = rate = b.get_setting(specs, job_id, "rate_limit", 10)
        success_streak = 0
        for row in sorted(rows, key=lambda row: row.sent_at):
            if row.http_status == 429:
                success_streak = 0
                rate = max(1, math.floor(rate * (0.5 if row.attempt == 1 else 0.75)))
            elif b.ok(row.http_status):
                success_streak += 1
                if success_streak == 10:
                    success_streak = 0
                    rate = min(rate_limit, rate + rate // 10)
            yield row.attempt_id, job_id, rate, success_streak


def rate_limit_check(tables):
    specs = b.get_latest_specs(tables)
    for job_id, rows in b.group_by_job(tables.load_attempts).items():
        sent_times, rate_limit = sorted(row.sent_at for row in rows), b.get_setting(
            specs, job_id, "rate_limit", 10
        )
        window_counts = [
            sum(start <= time < start + timedelta(seconds=1) for time in sent_times)
            for start in sent_times
        ]
        peak = max(window_counts)
        throttled = sum(row.http_status == 429 for row in rows)
        yield job_id, rate_limit, len(rows), throttled, peak, sent_times[
            window_counts.index(peak)
        ], peak > rate_limit


def latency_percentiles(tables):
    def build_quantile_matcher(latencies, quantile):
        min_rank = max(1, math.floor((quantile - 0.01) * len(latencies)))
        return b.PredicateMatcher(
            lambda actual: actual
            in latencies[min_rank - 1 : math.ceil((quantile + 0.01) * len(latencies))]
        )

    for job_id, rows in b.group_by_job(
        row for row in tables.load_attempts if row.latency_ms is not None
    ).items():
        latencies = sorted(row.latency_ms for row in rows)
        exact_metrics = (
            len(rows),
            sum(latency >= 30_000 for latency in latencies),
            latencies[-1],
        )
        yield job_id, *exact_metrics, *(
            build_quantile_matcher(latencies, quantile)
            for quantile in (0.5, 0.95, 0.99)
        )


def batch_latency_fit(tables):
    rows_by_job = b.group_by_job(
        row
        for row in tables.load_attempts
        if b.ok(row.http_status) and row.latency_ms is not None
    )
    means = {
        job: (fmean(r.record_count for r in rows), fmean(r.latency_ms for r in rows))
        for job, rows in rows_by_job.items()
    }
    centred = [
        (row.record_count - means[job][0], row.latency_ms - means[job][1])
        for job in rows_by_job
        for row in rows_by_job[job]
    ]
    sum_of_squares = sum(size * size for size, _ in centred)
    slope = (
        sum(size * latency for size, latency in centred) / sum_of_squares
        if sum_of_squares
        else 0.0
    )
    for job_id, (size, latency) in means.items():
        yield job_id, len(
            rows_by_job[job_id]
        ), latency - slope * size, slope, latency + slope * (100 - size)
