"""Compute expected rows for the jobs that map, filter, serialize and profile fields."""

import math
import re
from datetime import date, datetime, timezone

from tests.brute_force import basics as b

PRODUCT_FIELDS = ("sku", "title", "price", "stock", "is_active", "tags", "maker")


def map_fields_table(tables):
    for row in tables.employee_rows:
        mapped = (
            row.full_name,
            row.email,
            row.email,
            row.department or "General",
            "Unknown",
            None,
        )
        yield row.row_id, *mapped, row.source_file, row.source_line


def map_fields_json(tables):
    for row, doc in b.parse_contact_objects(tables):
        if not b.get_missing_field_error(doc, "name", "email"):
            passthrough = [b.text(doc.get(name)) for name in ("name", "email", "phone")]
            defaulted = b.text_or_default(
                doc.get("status"), "active"
            ), b.text_or_default(doc.get("tags"), "none")
            yield row.record_id, row.job_id, *passthrough, *defaulted, b.text(
                doc.get("company.name")
            )


def map_required_failures(tables):
    for rows in b.group_by_job(tables.contact_records).values():
        for index, row in enumerate(rows):
            doc = b.parse_object(row.doc)
            if error := b.get_missing_field_error(doc, "name", "email", "id"):
                yield row.record_id, row.job_id, index, (
                    "extract" if doc is None else "transform"
                ), error


def map_unmapped_error(tables):
    for row, doc in b.parse_contact_objects(tables):
        unmapped = sorted(
            set(doc) - {"id", "name", "email", "phone", "company", "status"}
        )
        error = b.get_missing_field_error(doc, "name", "email")
        if unmapped:
            error = "Transformation failed: Unmapped source fields: " + ", ".join(
                unmapped
            )
        yield row.record_id, row.job_id, error is None, error


def map_unmapped_warnings(tables):
    specs, unmapped = b.get_latest_specs(tables), []
    for row, doc in b.parse_contact_objects(tables):
        spec = specs.get(row.job_id)
        if spec and spec.unmapped_fields == "warn":
            mapped = {
                mapping["source_field"] for mapping in spec.mappings or [] if mapping
            }
            unmapped += [
                (row.job_id, name, row.record_id) for name in set(doc) - mapped
            ]
    return [
        (*key, len(items), items[0][2])
        for key, items in b.group(unmapped, lambda item: item[:2]).items()
    ]


def map_nested_paths(tables):
    for row, doc in b.parse_contact_objects(tables):
        name, city, zone = (
            b.get_value_at_path(doc, ["company", *path.split()])
            for path in ("name", "address city", "address zone")
        )
        if name is b.ABSENT:
            yield row.record_id, None, None, None, "Missing required field: company.name"
        else:
            yield row.record_id, b.text(name), b.text_or_default(
                city, "Unknown"
            ), b.text(zone), None


def apply_spec(spec, record):
    """Apply a spec's mappings and field filter to a record. Return its fields as strings, or None on failure."""
    mappings = [
        mapping
        for mapping in spec.mappings or []
        if mapping and None not in (mapping["source_field"], mapping["target_field"])
    ]
    if not mappings or record is None:
        return None
    if spec.unmapped_fields == "error" and set(record) - {
        mapping["source_field"] for mapping in mappings
    }:
        return None
    fields = {}
    for mapping in mappings:
        value, default = (
            record.get(mapping["source_field"], b.ABSENT),
            mapping["default_value"],
        )
        if value is b.ABSENT and mapping["required"] and default is None:
            return None
        fields[mapping["target_field"]] = (
            b.text(value) if default is None else b.text_or_default(value, default)
        )
    if spec.filter_mode not in ("keep", "remove"):
        return fields
    return {
        name: value
        for name, value in fields.items()
        if (name in (spec.filter_fields or [])) == (spec.filter_mode == "keep")
    }


def migrate_by_spec(tables):
    specs = b.get_latest_specs(tables)
    for row, doc in b.parse_contact_objects(tables):
        fields = row.job_id in specs and apply_spec(specs[row.job_id], doc)
        yield from (
            (row.record_id, name, row.job_id, value)
            for name, value in (fields or {}).items()
        )


def keep_fields(tables):
    for row, doc in b.parse_contact_objects(tables):
        selected = {
            key: value
            for key, value in doc.items()
            if key in ("name", "email", "phone", "company", "fax")
        }
        yield row.record_id, row.job_id, sorted(selected), len(doc) - len(
            selected
        ), b.JsonMatcher(selected)


def remove_fields(tables):
    sensitive_fields = ("internal_id", "password_hash", "notes")
    return [
        [value for name, value in vars(row).items() if name not in sensitive_fields]
        for row in tables.employee_rows
    ]


def privacy_export(tables):
    for row, doc in b.parse_contact_objects(tables):
        sanitized = {
            key: value
            for key, value in doc.items()
            if key not in ("password", "ssn", "credit_card")
        }
        yield row.record_id, row.job_id, row.changed_at, sorted(
            set(doc) - set(sanitized)
        ), sorted(sanitized), b.JsonMatcher(sanitized)


def record_field_edits(tables):
    for row, doc in b.parse_contact_objects(tables):
        edited = {**doc, "status": "migrated", "source_job": row.job_id}
        role = edited.pop("role", None)
        yield row.record_id, "phone" in doc, b.text(role), sorted(edited), len(
            edited
        ), b.JsonMatcher(edited)


def transform_chain(tables):
    for row, doc in b.parse_contact_objects(tables):
        if error := b.get_missing_field_error(doc, "name", "email"):
            yield row.record_id, 2, error, None, None, None
        elif "@" not in (b.typed(doc, "email", str) or ""):
            yield row.record_id, 3, "Invalid field value for 'email': no @", None, None, None
        else:
            yield (
                row.record_id,
                None,
                None,
                ["full_name", "phone"],
                b.text(doc["name"]),
                b.text_or_default(doc.get("phone"), "none"),
            )


def _get_record_error(row):
    return b.get_missing_field_error(b.parse_object(row.doc), "name", "email")


def transform_batch_atomic(tables):
    for job_id, rows in b.group_by_job(tables.contact_records).items():
        for batch_number, batch in b.split_into_batches(rows, 10):
            outcome = next(
                (
                    (0, row.record_id, _get_record_error(row))
                    for row in batch
                    if _get_record_error(row)
                ),
                (len(batch), None, None),
            )
            yield job_id, batch_number, len(batch), *outcome


def migrate_dry_run(tables):
    for job_id, rows in b.group_by_job(tables.contact_records).items():
        malformed_count = sum(b.parse_object(row.doc) is None for row in rows)
        valid_docs = [
            b.parse_json(row.doc) for row in rows if not _get_record_error(row)
        ]
        batches = b.split_into_batches(valid_docs, 50)
        counts = (
            len(rows),
            malformed_count,
            len(rows) - malformed_count - len(valid_docs),
            len(valid_docs),
        )
        yield (
            job_id,
            *counts,
            sum(b.empty(doc.get("status")) for doc in valid_docs),
            len(batches),
            len(batches[-1][1]) if batches else 0,
        )


def audit_write_events(tables):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    any_recent_time = b.PredicateMatcher(
        lambda timestamp: abs((timestamp - now).total_seconds()) < 900
    )
    for job_id, rows in b.group_by_job(tables.contact_records).items():
        valid_rows = [row for row in rows if not _get_record_error(row)]
        yield job_id, "job_start", 0, None, None, None, None, any_recent_time
        yield job_id, "job_complete", 0, None, len(valid_rows), len(rows) - len(
            valid_rows
        ), None, any_recent_time
        for batch_number, batch in b.split_into_batches(valid_rows, 50):
            yield job_id, "batch_complete", batch_number, None, len(
                batch
            ), 0, None, any_recent_time
        for index, row in enumerate(rows):
            if _get_record_error(row):
                yield job_id, "record_failure", index, _get_record_error(
                    row
                ), None, None, None, any_recent_time
            else:
                data = b.JsonMatcher(
                    {key: b.parse_json(row.doc)[key] for key in ("name", "email")}
                )
                yield job_id, "record_success", index, None, None, None, data, any_recent_time


def stream_batch_delivery(tables):
    for row, doc in b.parse_contact_objects(tables):
        if not _get_record_error(row):
            any_batch_position = b.PredicateMatcher(lambda index: 0 <= index < 50)
            yield row.record_id, row.job_id, b.text(doc["name"]), b.text(
                doc["email"]
            ), b.ANY_NONEMPTY_STRING, any_batch_position


def _day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII) and text >= "1900"
            else None
        )
    except ValueError:
        return None


def custom_transformer(tables):
    for row in tables.employee_rows:
        email = re.sub(
            "[A-Z]", lambda match: match[0].lower(), (row.email or "").strip(" ")
        )
        if email.count("@") != 1 or " " in email or not all(email.split("@")):
            cleaned = None, None, "email"
        elif row.start_date and not _day(row.start_date):
            cleaned = None, None, "start_date"
        else:
            cleaned = email, _day(row.start_date or ""), None
        yield row.row_id, *cleaned, row.source_file, row.source_line


def value_emptiness(tables):
    return [
        (row.product_id, *(b.empty(getattr(row, name)) for name in PRODUCT_FIELDS))
        for row in tables.product_rows
    ]


def value_as_text(tables):
    return [
        (row.product_id, *(b.text(getattr(row, name)) for name in PRODUCT_FIELDS[2:]))
        for row in tables.product_rows
    ]


def record_to_json(tables):
    for row in tables.product_rows:
        record = {name: getattr(row, name) for name in PRODUCT_FIELDS}
        record["price"] = (
            row.price if row.price is not None and math.isfinite(row.price) else None
        )
        yield (
            row.product_id,
            b.JsonMatcher(record),
            sorted(name for name in record if record[name] is None),
            record["price"],
            row.stock,
        )


def field_profile(tables):
    for job_id, records in b.group(
        b.parse_contact_objects(tables), lambda item: item[0].job_id
    ).items():
        members = [item for _, doc in records for item in doc.items()]
        for name, items in b.group(members, lambda item: item[0]).items():
            values = [value for _, value in items]
            counts = (
                len(values),
                len(records) - len(values),
                sum(value is None for value in values),
                sum(map(b.empty, values)),
            )
            yield job_id, name, *counts, sorted(set(map(b.kind, values)))


def json_nested_values(tables):
    def iter_leaves(container, path):
        for key, value in (
            container.items() if isinstance(container, dict) else enumerate(container)
        ):
            pointer = f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            if isinstance(value, (dict, list)) and value:
                yield from iter_leaves(value, pointer)
            else:
                yield pointer, b.kind(value), b.text(value)

    return [
        (row.record_id, *leaf)
        for row, doc in b.parse_contact_objects(tables)
        for leaf in iter_leaves(doc, "")
    ]


def key_field_candidates(tables):
    for job_id, rows in b.group_by_job(tables.employee_rows).items():
        for name in ("email", "internal_id", "full_name"):
            values = [getattr(row, name) for row in rows if getattr(row, name)]
            approx_distinct_count = b.PredicateMatcher(
                lambda estimate, exact=len(set(values)): abs(estimate - exact)
                <= max(5, exact / 20) * (exact > 0)
            )
            yield job_id, name, len(values), len(rows) - len(
                values
            ), approx_distinct_count


def migrate_table_source(tables):
    for index, row in enumerate(tables.orders):
        mapped = (
            row.o_orderkey,
            row.o_custkey,
            row.o_totalprice,
            row.o_orderdate,
            row.o_orderstatus or "Unknown",
        )
        yield *mapped, index, index // 10_000 + 1, index // 100 + 1
