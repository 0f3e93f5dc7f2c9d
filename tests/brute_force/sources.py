"""Brute-force reference results for the jobs that read delimited files and API pages."""

from collections import Counter

from tests.brute_force import basics as b


def _read_csv_files(tables, predicate=lambda file: True):
    return [
        (file, parsed)
        for file in tables.csv_files
        if predicate(file) and (parsed := b.read_file(file))
    ]


def csv_scan(tables):
    for file, parsed in _read_csv_files(
        tables, lambda file: file.has_header is not False
    ):
        yield from (
            (file.file_id, line, *item, file.file_path)
            for line, fields in parsed.good
            for item in fields.items()
        )


def csv_headerless_scan(tables):
    for file, parsed in _read_csv_files(tables, lambda file: file.has_header is False):
        yield from (
            (file.file_id, line, *item)
            for line, fields in parsed.good
            for item in fields.items()
        )


def tsv_catalog_scan(tables):
    for file, parsed in _read_csv_files(
        tables, lambda file: file.feed == "products" and file.has_header is not False
    ):
        if (file.sep or ",")[0] == "\t":
            for line, fields in parsed.good:
                yield file.file_id, line, file.job_id, *map(
                    fields.get, ("sku", "title", "price", "stock")
                )


def csv_malformed_quarantine(tables):
    for file, parsed in _read_csv_files(tables):
        yield from (
            (file.file_id, line, file.file_path, len(parsed.names), len(cells), cells)
            for line, cells in parsed.bad
        )


def csv_strict_extract(tables):
    for file in tables.csv_files:
        parsed = b.read_file(file)
        if parsed is None:
            yield file.file_id, file.job_id, "unreadable", None, 0
        elif parsed.bad:
            yield file.file_id, file.job_id, "malformed", parsed.bad[0][0], 0
        else:
            yield file.file_id, file.job_id, "ok", None, len(parsed.good)


def csv_row_estimate(tables):
    for job_id, files in b.group_by_job(tables.csv_files).items():
        readable = [
            (file, content) for file in files if (content := b.decode(file)) is not None
        ]
        line_counts = [
            content.count("\n")
            + (content[-1:] not in ("", "\n"))
            - (file.has_header is not False)
            for file, content in readable
        ]
        total_bytes = sum(len(file.file_bytes or b"") for file in files)
        yield job_id, len(files), len(files) - len(readable), sum(
            max(count, 0) for count in line_counts
        ), total_bytes


def csv_header_check(tables):
    specs = b.get_latest_specs(tables)
    for file, parsed in _read_csv_files(tables, lambda file: file.job_id in specs):
        mappings = [
            item
            for item in specs[file.job_id].mappings or []
            if item and item["source_field"] is not None
        ]
        mapped = {item["source_field"] for item in mappings}
        columns = set(parsed.names)
        required = {
            item["source_field"]
            for item in mappings
            if item["required"] and item["default_value"] is None
        }
        duplicates = [
            name for name, count in Counter(parsed.names).items() if count > 1
        ]
        header_issues = (
            required - columns,
            mapped - required - columns,
            columns - mapped,
            duplicates,
        )
        yield file.file_id, *map(sorted, header_issues), required <= columns


def csv_header_hints(tables):
    for file_id, missing_required, missing_optional, unmapped, *_ in csv_header_check(
        tables
    ):
        for field in missing_required + missing_optional:
            if candidates := [
                name
                for name in unmapped
                if name.strip(" ").lower() == field.strip(" ").lower()
            ]:
                yield file_id, field, field in missing_required, candidates


def _map_employee_fields(fields):
    optional_values = (
        fields.get("Department") or "General",
        fields.get("Position"),
        fields.get("Start Date"),
    )
    return fields["Full Name"], fields["Email"], *optional_values


def _read_employee_files(tables):
    return [
        item
        for item in _read_csv_files(tables, lambda file: file.feed == "employees")
        if {"Full Name", "Email"} <= set(item[1].names)
    ]


def stream_csv_ingest(tables):
    for file, parsed in _read_employee_files(tables):
        yield from (
            (file.file_id, line, file.job_id, *_map_employee_fields(fields))
            for line, fields in parsed.good
        )


def migrate_employees_csv(tables):
    latest_by_key = {}
    for file, parsed in _read_employee_files(tables):
        for name, email, *optional_values in (
            []
            if parsed.bad
            else [_map_employee_fields(fields) for _, fields in parsed.good]
        ):
            if email is not None:
                latest_by_key[file.job_id, email] = name, *optional_values
    target_keys = {(row.job_id, row.email) for row in tables.target_employees}
    yield from (
        (*key, *values, "updated" if key in target_keys else "inserted")
        for key, values in latest_by_key.items()
    )
    for row in tables.target_employees:
        if (row.job_id, row.email) not in latest_by_key:
            yield row.job_id, row.email, row.full_name, row.department, row.job_title, row.start_date, "kept"


def migrate_simple_csv(tables):
    latest_files = {
        file.job_id: (file, parsed)
        for file, parsed in _read_csv_files(tables, lambda file: file.feed == "people")
        if not parsed.bad
    }
    for job_id, (file, parsed) in latest_files.items():
        for index, (line, fields) in enumerate(
            parsed.good if {"name", "email"} <= set(parsed.names) else []
        ):
            yield job_id, line, file.file_id, fields["name"], fields[
                "email"
            ], fields.get("department"), index // 100 + 1


def consolidate_sources(tables):
    people = [
        (0, row.email, row.full_name, row.department, None)
        for row in tables.employee_rows
    ]
    for _, parsed in _read_csv_files(tables, lambda file: file.feed == "people"):
        people += [
            (1, *map(fields.get, ("email", "name", "department")), None)
            for _, fields in parsed.good
        ]
    for _, doc in b.parse_contact_objects(tables):
        people.append(
            (
                2,
                b.typed(doc, "email", str),
                b.typed(doc, "name", str),
                None,
                b.typed(doc, "phone", str),
            )
        )
    for email, records in b.group(
        [person for person in people if person[1]], lambda person: person[1]
    ).items():
        by_priority = sorted(reversed(records), key=lambda person: person[0])
        values = [
            next((person[index] for person in by_priority if person[index]), None)
            for index in (2, 3, 4)
        ]
        yield email, *values, *(
            sum(person[0] == source for person in records) for source in range(3)
        )


def _get_paginated_pages(tables):
    return [page for page in tables.api_pages if page.paging != "none"]


def _get_request_key(page):
    return page.pull_id, page.req_offset, page.req_page, page.req_cursor


def _get_id_and_email(record):
    return b.text(record.get("id")), b.text(record.get("email"))


def api_page_records(tables):
    for page in _get_paginated_pages(tables):
        for index, record in b.extract_page_objects(b.extract_page_array(page)):
            yield page.fetch_id, index, page.pull_id, *_get_id_and_email(
                record
            ), sorted(record), b.JsonMatcher(record)


def _get_page_error(page):
    if not b.ok(page.http_status):
        return (
            "HTTP request failed"
            if page.http_status is None
            else f"HTTP error: {page.http_status}"
        )
    value = b.parse_json(page.body)
    if value is b.NOT_JSON:
        return "Failed to parse JSON response"
    if not page.response_path:
        return (
            None
            if isinstance(value, list)
            else "Response is not an array and no response_path specified"
        )
    for key in page.response_path.split("."):
        if not isinstance(value, dict):
            return f"Cannot navigate path '{key}' - not an object"
        if key not in value:
            return f"Path component '{key}' not found in response"
        value = value[key]
    return None if isinstance(value, list) else "Final path value is not an array"


def api_page_errors(tables):
    return [
        (page.fetch_id, page.pull_id, error)
        for page in _get_paginated_pages(tables)
        if (error := _get_page_error(page))
    ]


def find_default_array(page):
    root = b.parse_json(page.body)
    if not b.ok(page.http_status) or root is b.NOT_JSON:
        return "not_json" if b.ok(page.http_status) else "http_error", None
    if not isinstance(root, dict):
        return ("root", root) if isinstance(root, list) else ("not_container", None)
    return next(
        (
            (key, root[key])
            for key in ("data", "results", "items")
            if isinstance(root.get(key), list)
        ),
        ("no_array", None),
    )


def api_default_path(tables):
    for page in tables.api_pages:
        if page.paging == "none":
            outcome, array = find_default_array(page)
            record_count = len(b.extract_page_objects(array))
            yield page.fetch_id, outcome, *(
                (None, None)
                if array is None
                else (record_count, len(array) - record_count)
            )


def migrate_contacts_api(tables):
    page_arrays = [
        (page, find_default_array(page)[1])
        for page in tables.api_pages
        if page.paging == "none"
    ]
    for page, array in {
        page.job_id: (page, array) for page, array in page_arrays if array is not None
    }.values():
        valid_records = [
            item
            for item in b.extract_page_objects(array)
            if not b.get_missing_field_error(item[1], "name", "email")
        ]
        for position, (index, record) in enumerate(valid_records):
            values = (
                record["name"],
                record["email"],
                record.get("phone"),
                b.get_value_at_path(record, ["company", "name"]),
            )
            yield page.job_id, index, page.fetch_id, *map(
                b.text, values
            ), position // 50 + 1


def _iter_completed_pull_records(tables, paging):
    for _, outcome, _, pages in sorted(
        b.trace_pulls(tables, paging), key=lambda pull: pull[0]
    ):
        if outcome == "complete":
            yield from enumerate(
                (page, *item)
                for page in pages
                for item in b.extract_page_objects(b.extract_page_array(page))
            )


def api_offset_paging(tables):
    for pull_id, outcome, request, pages in b.trace_pulls(tables, "offset"):
        record_count = sum(
            len(b.extract_page_objects(b.extract_page_array(page))) for page in pages
        )
        yield pull_id, outcome, request, len(pages), (
            record_count if outcome == "complete" else 0
        )


def api_page_number_paging(tables):
    return [
        (page.pull_id, index, page.req_page, *_get_id_and_email(record))
        for index, (page, _, record) in _iter_completed_pull_records(tables, "page")
    ]


def api_cursor_paging(tables):
    page_numbers = {
        page.fetch_id: number
        for *_, pages in b.trace_pulls(tables, "cursor")
        for number, page in enumerate(pages, 1)
    }
    for index, (page, _, record) in _iter_completed_pull_records(tables, "cursor"):
        yield page.pull_id, index, page_numbers[
            page.fetch_id
        ], page.req_cursor, _get_id_and_email(record)[0]


def migrate_paged_api(tables):
    target = {}
    for _, (page, index, record) in _iter_completed_pull_records(tables, "offset"):
        if _get_id_and_email(record)[0] and not b.get_missing_field_error(
            record, "name", "email"
        ):
            contact_fields = [
                b.text(record.get(name)) for name in ("name", "email", "phone")
            ]
            status = b.text_or_default(record.get("status"), "active")
            target[page.job_id, _get_id_and_email(record)[0]] = (
                *contact_fields,
                status,
                page.pull_id,
                page.req_offset + index,
            )
    return [(*key, *values) for key, values in target.items()]


def api_next_cursor(tables):
    fetched_cursors = {
        (page.pull_id, page.req_cursor)
        for page in tables.api_pages
        if b.ok(page.http_status)
    }
    for page in tables.api_pages:
        if page.paging == "cursor":
            cursor = b.next_cursor(page)
            yield page.fetch_id, page.pull_id, cursor, bool(cursor) and (
                page.pull_id,
                cursor,
            ) not in fetched_cursors


def api_paging_overlap(tables):
    pages = {
        _get_request_key(page): page for page in _get_paginated_pages(tables)
    }.values()
    records = [
        (page, record)
        for page in pages
        for _, record in b.extract_page_objects(b.extract_page_array(page))
        if _get_id_and_email(record)[0]
    ]
    for key, occurrences in b.group(
        records, lambda item: (item[0].pull_id, _get_id_and_email(item[1])[0])
    ).items():
        if len(occurrences) > 1:
            yield (
                *key,
                len(occurrences),
                len({page.fetch_id for page, _ in occurrences}),
                len({b.dump(record) for _, record in occurrences}),
            )


def stream_page_ingest(tables):
    for page in {
        _get_request_key(page): page
        for page in _get_paginated_pages(tables)
        if b.extract_page_array(page) is not None
    }.values():
        for index, record in b.extract_page_objects(b.extract_page_array(page)):
            yield page.fetch_id, index, page.pull_id, page.job_id, *_get_id_and_email(
                record
            )
