"""Compute expected rows for a migration run over all job specs, processing jobs sequentially."""

import math
from collections import Counter

from tests.brute_force import basics as b
from tests.brute_force.fields import PRODUCT_FIELDS, apply_spec
from tests.brute_force.sources import find_default_array
from tests.brute_force.tracking import failed_check

EMPLOYEE_FIELDS = "full_name email department job_title start_date internal_id password_hash notes".split()


def _build_product_record(row):
    record = {name: getattr(row, name) for name in PRODUCT_FIELDS}
    return (
        record
        if row.price is None or math.isfinite(row.price)
        else {**record, "price": None}
    )


def _collect_inputs(tables):
    """Return table rows and deliveries (files and API pulls), each grouped by (source kind, job ID).

    Deliveries are sorted by ID. A rejected delivery has None in place of its records.
    """
    rows, deliveries = [], []
    for row in tables.employee_rows:
        rows.append(
            (
                "table",
                row.job_id,
                {name: getattr(row, name) for name in EMPLOYEE_FIELDS},
            )
        )
    rows += [
        ("table", row.job_id, _build_product_record(row)) for row in tables.product_rows
    ]
    rows += [
        ("api", row.job_id, b.parse_object(row.doc)) for row in tables.contact_records
    ]
    for file in tables.csv_files:
        parsed = b.read_file(file)
        records = (
            [fields for _, fields in parsed.good] if parsed and not parsed.bad else None
        )
        deliveries.append(("file", file.job_id, file.file_id, records))
    for page in {
        page.pull_id: page for page in tables.api_pages if page.paging == "none"
    }.values():
        array = find_default_array(page)[1]
        records = (
            None
            if array is None
            else [record for _, record in b.extract_page_objects(array)]
        )
        deliveries.append(("api", page.job_id, page.pull_id, records))
    job_id_by_pull = {page.pull_id: page.job_id for page in tables.api_pages}
    for paging in ("offset", "page", "cursor"):
        for pull_id, outcome, _, pages in b.trace_pulls(tables, paging):
            records = [
                record
                for page in pages
                for _, record in b.extract_page_objects(b.extract_page_array(page))
            ]
            deliveries.append(
                (
                    "api",
                    job_id_by_pull[pull_id],
                    pull_id,
                    records if outcome == "complete" else None,
                )
            )
    deliveries.sort(key=lambda item: item[2])
    return b.group(rows, lambda item: item[:2]), b.group(
        deliveries, lambda item: item[:2]
    )


def _resolve_strategy(spec):
    if spec.sync_mode != "incremental":
        return "full"
    if spec.key_field is None or spec.key_field not in [
        mapping["target_field"] for mapping in spec.mappings or [] if mapping
    ]:
        return "refused"
    return spec.on_conflict if spec.on_conflict in ("update", "error") else "skip"


def migrate_all_jobs(tables):
    source_kinds = {
        "csv": "file",
        "tsv": "file",
        "table": "table",
        "restapi": "api",
        "rest_api": "api",
    }
    (rows, deliveries), ledger, targets = (
        _collect_inputs(tables),
        b.get_latest_entries(tables),
        b.group_by_job(tables.target_employees),
    )
    input_counts_by_kind = {
        "file": Counter(row.job_id for row in tables.csv_files),
        "api": Counter(
            row.job_id for row in [*tables.api_pages, *tables.contact_records]
        ),
        "table": Counter(
            row.job_id for row in [*tables.employee_rows, *tables.product_rows]
        ),
    }
    for job_id, spec in b.get_latest_specs(tables).items():
        strategy, source_key = _resolve_strategy(spec), (
            source_kinds.get(spec.source_type),
            job_id,
        )
        job, entries = (job_id, spec.source_type, strategy), ledger.get(job_id, [])
        if job_id is None:
            continue
        if failed_check(spec) or strategy == "refused" or spec.source_type == "excel":
            ignored_count = sum(
                counts[job_id] for counts in input_counts_by_kind.values()
            )
            yield *job, "invalid", 0, 0, 0, 0, 0, 0, ignored_count, b.ANY_NONEMPTY_STRING
            continue
        ignored_count = sum(
            counts[job_id]
            for kind, counts in input_counts_by_kind.items()
            if kind != source_key[0]
        )
        if source_key not in rows and source_key not in deliveries and not entries:
            yield *job, "no_input", 0, 0, 0, 0, 0, 0, ignored_count, None
            continue

        valid_deliveries = [
            item[3] for item in deliveries.get(source_key, []) if item[3] is not None
        ]
        rejected_count = len(deliveries.get(source_key, [])) - len(valid_deliveries)
        records = [item[2] for item in rows.get(source_key, [])] + sum(
            valid_deliveries[-1:] if strategy == "full" else valid_deliveries, []
        )
        offset = max((entry.last_offset for entry in entries), default=0)
        if not 0 <= offset <= len(records):
            yield *job, "refused", len(
                records
            ), rejected_count, offset, 0, 0, 0, ignored_count, b.ANY_NONEMPTY_STRING
            continue

        records_to_load = [
            fields
            for record in records[offset:]
            if (fields := apply_spec(spec, record)) is not None
        ]
        conflicts = set()
        if strategy != "full":
            records_to_load = [
                fields for fields in records_to_load if fields.get(spec.key_field)
            ]
        if strategy == "error":
            existing_keys = {
                getattr(row, spec.key_field, None) for row in targets.get(job_id, [])
            }
            conflicts = existing_keys & {
                fields[spec.key_field] for fields in records_to_load
            }
        success_count = len(records_to_load) - len(conflicts)
        failed_count = len(records) - offset - success_count
        total_failures = (
            failed_count + rejected_count + sum(entry.failed_count for entry in entries)
        )
        metrics = (
            len(records),
            rejected_count,
            offset,
            len(b.split_into_batches(records_to_load, spec.batch_size or 100)),
            success_count,
            failed_count,
        )
        yield *job, (
            "completed_with_failures" if total_failures else "completed"
        ), *metrics, ignored_count, None
