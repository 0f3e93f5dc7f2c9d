"""Brute-force reference results for the target sync and reconciliation jobs."""

from collections import Counter

from xxhash import xxh64_intdigest

from tests.brute_force import basics as b


def _get_sync_key(row):
    return row.job_id, row.email


def _get_profile_fields(row, department=None):
    return (
        row.full_name,
        row.department or department if department else row.department,
        row.job_title,
        row.start_date,
    )


def _to_target_row(row):
    origin = (
        ("source", row.row_id) if hasattr(row, "row_id") else ("target", row.target_id)
    )
    return *origin, *_get_sync_key(row), *_get_profile_fields(row)


def _group_by_sync_key(rows):
    return b.group([row for row in rows if row.email], _get_sync_key)


def sync_full(tables):
    source_by_job = b.group_by_job(tables.employee_rows)
    return map(
        _to_target_row,
        [
            *tables.employee_rows,
            *(
                row
                for row in tables.target_employees
                if row.job_id not in source_by_job
            ),
        ],
    )


def sync_skip(tables):
    target_by_key = _group_by_sync_key(tables.target_employees)
    new_rows = [
        rows[-1]
        for key, rows in _group_by_sync_key(tables.employee_rows).items()
        if key not in target_by_key
    ]
    return map(_to_target_row, [*tables.target_employees, *new_rows])


def sync_update(tables):
    source_by_key = _group_by_sync_key(tables.employee_rows)
    unmatched_target_rows = [
        row
        for row in tables.target_employees
        if _get_sync_key(row) not in source_by_key
    ]
    return map(
        _to_target_row,
        [*unmatched_target_rows, *(rows[-1] for rows in source_by_key.values())],
    )


def stream_upsert(tables):
    source_by_key = _group_by_sync_key(tables.employee_rows)
    yield from (
        (*_to_target_row(row), None)
        for row in tables.target_employees
        if _get_sync_key(row) not in source_by_key
    )
    for rows in source_by_key.values():
        latest_row = max(rows, key=lambda row: (row.exported_at, row.row_id))
        yield *_to_target_row(latest_row), latest_row.exported_at


def sync_conflict_error(tables):
    source_by_key = _group_by_sync_key(tables.employee_rows)
    target_by_key = _group_by_sync_key(tables.target_employees)
    for row in tables.employee_rows:
        if not row.email:
            outcome = "no_key", None, b.ANY_NONEMPTY_STRING
        elif source_by_key[_get_sync_key(row)][-1] is not row:
            outcome = "superseded", None, None
        elif _get_sync_key(row) in target_by_key:
            outcome = (
                "conflict",
                target_by_key[_get_sync_key(row)][0].target_id,
                b.ANY_NONEMPTY_STRING,
            )
        else:
            outcome = "inserted", None, None
        yield row.row_id, *_get_sync_key(row), *outcome


def sync_by_spec(tables):
    specs = b.get_latest_specs(tables)
    target_by_job = b.group_by_job(tables.target_employees)
    for job_id, rows in b.group_by_job(tables.employee_rows).items():
        spec, target_rows = specs.get(job_id), target_by_job.get(job_id, [])
        if spec is None or spec.sync_mode != "incremental":
            yield job_id, "full", len(rows), 0, 0, 0, len(target_rows), len(rows)
        elif spec.key_field not in (
            "full_name",
            "email",
            "department",
            "job_title",
            "start_date",
        ):
            yield job_id, "refused", 0, 0, 0, 0, 0, len(target_rows)
        else:
            on_conflict = (
                spec.on_conflict if spec.on_conflict in ("update", "error") else "skip"
            )
            source_keys, target_keys = (
                [getattr(row, spec.key_field) for row in side]
                for side in (rows, target_rows)
            )
            matched = set(filter(None, source_keys)) & set(target_keys)
            inserted = len(set(filter(None, source_keys)) - matched)
            counts = Counter({on_conflict: len(matched)})
            duplicates_removed = (
                sum(key in matched for key in target_keys) - len(matched)
                if on_conflict == "update"
                else 0
            )
            failed = counts["error"] + sum(not key for key in source_keys)
            yield (
                job_id,
                on_conflict,
                inserted,
                counts["update"],
                counts["skip"],
                failed,
                0,
                len(target_rows) + inserted - duplicates_removed,
            )


def scheduled_incremental_sync(tables):
    target = {
        _get_sync_key(row): _get_profile_fields(row) for row in tables.target_employees
    }
    for export_key, rows in sorted(
        b.group(tables.employee_rows, lambda row: (row.job_id, row.exported_at)).items()
    ):
        counts = Counter(no_key=sum(not row.email for row in rows))
        for key, versions in _group_by_sync_key(rows).items():
            values = _get_profile_fields(versions[-1], "General")
            counts["superseded"] += len(versions) - 1
            counts[
                (
                    "inserted"
                    if key not in target
                    else "unchanged" if target[key] == values else "updated"
                )
            ] += 1
            target[key] = values
        yield *export_key, *(
            counts[name]
            for name in ("inserted", "updated", "unchanged", "superseded", "no_key")
        )


def dedupe_incoming(tables):
    for key, rows in _group_by_sync_key(tables.employee_rows).items():
        yield *key, rows[-1].row_id, *_get_profile_fields(rows[-1]), len(rows), len(
            set(map(_get_profile_fields, rows))
        )


def reconcile_target(tables):
    source_by_key = _group_by_sync_key(tables.employee_rows)
    target_by_key = _group_by_sync_key(tables.target_employees)
    for job_id, keys in b.group(
        {*source_by_key, *target_by_key}, lambda key: key[0]
    ).items():
        source_keys, target_keys = set(keys) & set(source_by_key), set(keys) & set(
            target_by_key
        )
        equal_count = sum(
            _get_profile_fields(source_by_key[key][-1], "General")
            == _get_profile_fields(target_by_key[key][-1])
            for key in source_keys & target_keys
        )
        duplicate_key_count = sum(len(target_by_key[key]) > 1 for key in target_keys)
        yield job_id, len(source_keys), len(target_keys), len(
            source_keys - target_keys
        ), len(target_keys - source_keys), equal_count, len(
            source_keys & target_keys
        ) - equal_count, duplicate_key_count


def delta_detect(tables):
    records = {
        (row.job_id, b.text(doc.get("id"))): row
        for row, doc in b.parse_contact_objects(tables)
        if b.text(doc.get("id"))
    }
    states = {(row.job_id, row.record_key): row for row in tables.sync_state}
    for key in {*records, *states}:
        record, state = records.get(key), states.get(key)
        if record and state:
            change_type = (
                "unchanged"
                if b.JsonMatcher(b.parse_json(record.doc)) == state.doc
                else "changed"
            )
        else:
            change_type = "new" if record else "gone"
        yield *key, change_type, record and record.record_id, state and state.state_id


def _parse_contact(text):
    doc = b.parse_object(text)
    if b.get_missing_field_error(doc, "name", "email") or not b.text(doc.get("id")):
        return None
    return *(
        b.text(doc.get(name)) for name in ("id", "name", "email", "phone")
    ), b.text_or_default(doc.get("status"), "active")


def migrate_changed_contacts(tables):
    synced_contacts = {
        (row.job_id, row.record_key): _parse_contact(row.doc)
        for row in tables.sync_state
    }
    for job_id, rows in b.group_by_job(tables.contact_records).items():
        latest_by_key = {
            fields[0]: (row.record_id, fields)
            for row in rows
            if (fields := _parse_contact(row.doc))
        }
        changed = sorted(
            item
            for key, item in latest_by_key.items()
            if synced_contacts.get((job_id, key)) != item[1]
        )
        yield from (
            (job_id, record_id, *fields, index // 50 + 1)
            for index, (record_id, fields) in enumerate(changed)
        )


def link_identities(tables):
    for job_id, rows in b.group_by_job(tables.employee_rows).items():
        key_indexes = {
            name: b.group(rows, lambda row, name=name: getattr(row, name))
            for name in ("email", "internal_id")
        }
        visited = set()
        for root in rows:
            component = [] if root.row_id in visited else [root]
            visited.add(root.row_id)
            for member in component:
                for name, rows_by_value in key_indexes.items():
                    neighbours = (
                        rows_by_value.pop(getattr(member, name), [])
                        if getattr(member, name)
                        else []
                    )
                    component += [
                        row for row in neighbours if row.row_id not in visited
                    ]
                    visited.update(row.row_id for row in neighbours)
            email_count = len({row.email for row in component if row.email})
            yield from (
                (row.row_id, job_id, root.row_id, len(component), email_count)
                for row in component
            )


def spot_check_sample(tables):
    target_by_key = _group_by_sync_key(tables.target_employees)

    def compute_sample_hash(row):
        """Reproduce Spark's signed ``xxhash64(row_id, 0)``, where 0 is the sampling seed."""
        digest = xxh64_intdigest(
            bytes(4), xxh64_intdigest(row.row_id.to_bytes(8, "little", signed=True), 42)
        )
        return digest - 2**64 * (digest >= 2**63)

    for job_id, rows in b.group_by_job(tables.employee_rows).items():
        for rank, row in enumerate(sorted(rows, key=compute_sample_hash)[:10], start=1):
            yield job_id, rank, len(rows), row.row_id, row.email, _get_sync_key(
                row
            ) in target_by_key
