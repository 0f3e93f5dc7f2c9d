"""Brute-force reference results for the jobs that process specs, ledgers, checkpoints and audit logs."""

from collections import Counter
from datetime import datetime

from tests.brute_force import basics as b


def failed_check(spec):
    paging = spec.pagination
    required_params = {
        "offset": ["offset_param"],
        "page": ["page_param"],
        "cursor": ["cursor_param", "next_cursor_path"],
    }
    checks = {
        "job_id": spec.job_id,
        "job_name": spec.job_name,
        "mappings": spec.mappings,
        "source_type": spec.source_type
        in ("csv", "tsv", "excel", "table", "restapi", "rest_api"),
        "source_location": spec.source_location,
        "pagination": paging is None
        or (
            paging["response_path"]
            and paging["kind"] in required_params
            and all(
                paging[name] is not None
                for name in ["limit_param", *required_params[paging["kind"]]]
            )
        ),
        "target_app": spec.target_app,
        "target_entity": spec.target_entity,
        "auth_token": spec.auth_token is not None,
        "batch_size": spec.batch_size is None or spec.batch_size >= 1,
        "key_field": spec.sync_mode != "incremental" or spec.key_field is not None,
    }
    return next((name for name, passed in checks.items() if not passed), None)


def validate_job_specs(tables):
    for spec in tables.job_specs:
        failure = failed_check(spec)
        yield spec.spec_id, spec.job_id, failure is None, failure, len(
            spec.mappings or []
        ), failure and b.ANY_NONEMPTY_STRING


def _parse_checkpoint(file):
    body = b.parse_object(file.body)
    counts = [
        b.typed(body, key, int)
        for key in ("last_offset", "total_processed", "success_count", "failed_count")
    ]
    failed_ids = b.typed(body, "failed_record_ids", list)
    has_required_fields = None not in (
        *counts,
        failed_ids,
        b.typed(body, "job_id", str),
        b.typed(body, "timestamp", str),
    )
    return (
        body
        if has_required_fields
        and min(counts) >= 0
        and all(isinstance(item, str) for item in failed_ids)
        else None
    )


def job_status_list(tables):
    valid_checkpoints = [
        (file.file_path, body)
        for file in tables.checkpoint_files
        if (body := _parse_checkpoint(file))
    ]
    sorted_checkpoints = sorted(
        (item for item in valid_checkpoints if item[0].endswith(".json")),
        key=lambda item: item[1]["timestamp"],
        reverse=True,
    )
    for rank, (path, body) in enumerate(sorted_checkpoints, start=1):
        processed = body["total_processed"]
        success = body["success_count"]
        success_pct = 100 * success / processed if processed else 0.0
        yield path, rank, body["job_id"], processed, success, body[
            "failed_count"
        ], success_pct, body["timestamp"]


def job_status_detail(tables):
    for file in tables.checkpoint_files:
        if body := _parse_checkpoint(file):
            failed_ids = body["failed_record_ids"]
            summary = map(
                body.get, ("job_id", "last_offset", "total_processed", "failed_count")
            )
            yield file.file_path, *summary, failed_ids[:10], len(failed_ids[10:]), (
                "resume" if body["failed_count"] else "done"
            )
        else:
            yield file.file_path, *[None] * 6, "corrupt"


def _sum_outcome_counts(entries):
    return sum(entry.success_count for entry in entries), sum(
        entry.failed_count for entry in entries
    )


def _get_failed_ids(entries):
    return [
        record_id
        for entry in entries
        for record_id in entry.failed_record_ids or []
        if record_id is not None
    ]


def _cogroup_by_job(tables):
    records = b.group_by_job(tables.employee_rows)
    entries = b.get_latest_entries(tables)
    return [
        (job_id, records.get(job_id, []), entries.get(job_id, []))
        for job_id in {*records, *entries}
    ]


def checkpoint_from_ledger(tables):
    for job_id, entries in b.get_latest_entries(tables).items():
        offset = max(entry.last_offset for entry in entries)
        updated_at = max(entry.saved_at for entry in entries)
        yield job_id, offset, len(entries), sum(
            _sum_outcome_counts(entries)
        ), *_sum_outcome_counts(entries), _get_failed_ids(entries), updated_at


def resume_uncommitted(tables):
    for job_id, rows, entries in _cogroup_by_job(tables):
        committed_ranges = [
            range(
                entry.last_offset - sum(_sum_outcome_counts([entry])), entry.last_offset
            )
            for entry in entries
        ]
        for index, row in enumerate(rows):
            if not any(index in offset_range for offset_range in committed_ranges):
                is_gap = any(
                    index < offset_range.stop for offset_range in committed_ranges
                )
                yield row.row_id, job_id, index, row.email, (
                    "hole" if is_gap else "tail" if entries else "not_started"
                )


def migrate_resume(tables):
    for job_id, rows, entries in _cogroup_by_job(tables):
        offset, (success, failed) = max(
            (entry.last_offset for entry in entries), default=0
        ), _sum_outcome_counts(entries)
        outcome = (
            "refused"
            if not 0 <= offset <= len(rows)
            else "resumed" if entries else "fresh"
        )
        sent_rows = [] if outcome == "refused" else rows[offset:]
        first_row_id = sent_rows[0].row_id if sent_rows else None
        yield (
            job_id,
            outcome,
            len(rows),
            offset,
            len(sent_rows),
            len(b.split_into_batches(sent_rows, 100)),
            first_row_id,
            success + len(sent_rows),
            failed,
        )


def retry_failed_records(tables):
    for job_id, rows, entries in _cogroup_by_job(tables):
        failure_counts, latest_by_email = Counter(_get_failed_ids(entries)), {
            row.email: row for row in rows
        }
        yield from (
            (job_id, email, count, None, None, None)
            for email, count in failure_counts.items()
            if email not in latest_by_email
        )
        for position, row in enumerate(
            row
            for row in rows
            if row.email in failure_counts and latest_by_email[row.email] is row
        ):
            yield job_id, row.email, failure_counts[
                row.email
            ], row.row_id, row.full_name, position // 100 + 1


def run_statistics(tables):
    for job_id, rows, entries in _cogroup_by_job(tables):
        (success, failed), timestamps = _sum_outcome_counts(entries), [
            entry.saved_at for entry in entries
        ]
        processed = success + failed
        remaining = max(len(rows) - success - failed, 0)
        elapsed = (
            (max(timestamps) - min(timestamps)).total_seconds() if timestamps else 0.0
        )
        throughput = processed / elapsed if elapsed else None
        eta = (
            0.0
            if remaining == 0
            else remaining / throughput if throughput and throughput > 0 else None
        )
        success_pct = 100 * success / processed if processed else 0.0
        yield job_id, len(
            rows
        ), processed, success, failed, remaining, success_pct, elapsed, throughput, eta


def _filter_by_type(events, *types):
    return [event for event in events if event.type in types]


def _compute_load_metrics(events):
    batches = _filter_by_type(events, "batch_complete")
    return (
        len(batches),
        sum(event.success_count or 0 for event in batches),
        len(_filter_by_type(events, "record_failure")),
    )


def audit_read_events(tables):
    columns = """line_id type job_id time source_type target_type record_index record_id error batch_number success_count
               failure_count total_processed total_success total_failed duration_secs"""
    return [
        tuple(getattr(event, name) for name in columns.split())
        for event in b.events(tables)
    ]


def audit_counts_by_type(tables):
    for key, events in b.group(
        b.events(tables), lambda event: (event.time.date(), event.type)
    ).items():
        timestamps = [event.time for event in events]
        yield *key, len(events), len(b.group_by_job(events)), min(timestamps), max(
            timestamps
        )


def audit_failures_since(tables):
    columns = "line_id log_file job_id type time record_index record_id error"
    failures = _filter_by_type(b.events(tables), "record_failure", "job_error")
    return [
        tuple(getattr(event, name) for name in columns.split())
        for event in failures
        if event.time > datetime(2025, 2, 1)
    ]


def audit_failures_by_error(tables):
    failures = _filter_by_type(b.events(tables), "record_failure")
    for error, events in b.group(
        failures, lambda event: "Unknown error" if event.error is None else event.error
    ).items():
        yield error, len(events), len(b.group_by_job(events)), events[
            0
        ].line_id, 100 * len(events) / len(failures)


def audit_failed_ids(tables):
    outcomes = _filter_by_type(b.events(tables), "record_failure", "record_success")
    for key, events in b.group(
        outcomes, lambda event: (event.job_id, event.record_id)
    ).items():
        if key[1] is not None and (
            failures := _filter_by_type(events, "record_failure")
        ):
            yield *key, len(failures), failures[-1].line_id, failures[-1].error, events[
                -1
            ] is failures[-1]


def audit_run_history(tables):
    for job_id, events in b.group_by_job(b.events(tables)).items():
        start_indices = [
            index for index, event in enumerate(events) if event.type == "job_start"
        ]
        for run_number, (start, end) in enumerate(
            zip(start_indices, [*start_indices[1:], None]), start=1
        ):
            run_events = events[start:end]
            metrics = _compute_load_metrics(run_events)
            end_event = [
                None,
                *_filter_by_type(run_events, "job_complete", "job_error"),
            ][-1]
            outcome = (
                "interrupted"
                if end_event is None
                else "completed" if end_event.type == "job_complete" else "error"
            )
            totals_match = (
                (end_event.total_success, end_event.total_failed) == metrics[1:]
                if outcome == "completed"
                else None
            )
            yield (
                job_id,
                run_number,
                run_events[0].time,
                end_event and end_event.time,
                run_events[0].source_type == "resume",
                outcome,
                *metrics,
                totals_match,
            )


def stream_audit_progress(tables):
    hourly_events = b.group(
        b.events(tables),
        lambda event: (
            event.job_id,
            event.time.replace(minute=0, second=0, microsecond=0),
        ),
    )
    for key, events in hourly_events.items():
        batch_count, loaded, failed = _compute_load_metrics(events)
        success_pct = 100 * loaded / (loaded + failed) if loaded + failed else 0.0
        last_event_time = max(event.time for event in events)
        yield *key, len(events), batch_count, loaded, failed, len(
            _filter_by_type(events, "job_error")
        ), success_pct, last_event_time
