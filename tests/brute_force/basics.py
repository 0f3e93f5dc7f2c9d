"""Shared helpers for loading tables as row lists and parsing JSON, delimited files, API pages and audit lines."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

NOT_JSON = object()
ABSENT = object()


class Tables:
    """Expose each table as ``tables.<name>``, with rows deduplicated and sorted by the first column."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        return _read_distinct_rows(self.folder, name)


@cache
def _read_distinct_rows(folder, name):
    table = pq.read_table(f"{folder}/{name}.parquet")
    rows = {
        row[table.column_names[0]]: SimpleNamespace(**row) for row in table.to_pylist()
    }
    return [rows[key] for key in sorted(rows)]


class JsonMatcher:
    """Match any JSON string that encodes the same value."""

    def __init__(self, value):
        self.text = dump(value)

    def __eq__(self, text):
        return (
            isinstance(text, str)
            and parse_json(text) is not NOT_JSON
            and dump(parse_json(text)) == self.text
        )

    def __repr__(self):
        return f"Json({self.text})"


class PredicateMatcher:
    """Match any value that satisfies a predicate."""

    def __init__(self, condition):
        self.condition = condition

    def __eq__(self, value):
        return bool(self.condition(value))


ANY_NONEMPTY_STRING = PredicateMatcher(lambda value: isinstance(value, str) and value)


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def group_by_job(rows):
    return group(rows, lambda row: row.job_id)


def split_into_batches(rows, size):
    return [
        (start // size + 1, rows[start : start + size])
        for start in range(0, len(rows), size)
    ]


def ok(status):
    return status is not None and 200 <= status <= 299


def parse_json(text):
    def reject_constant(name):
        raise ValueError(name)

    def parse_integer(digits):
        return int(digits) if -(2**63) <= int(digits) < 2**63 else float(digits)

    try:
        return json.loads(text, parse_constant=reject_constant, parse_int=parse_integer)
    except (TypeError, ValueError):
        return NOT_JSON


def parse_object(text):
    value = parse_json(text)
    return value if isinstance(value, dict) else None


def format_number(number):
    if not math.isfinite(number):
        return "NaN" if math.isnan(number) else repr(number)
    return format(Decimal(repr(number)), "f").removesuffix(".0")


def dump(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(key)}:{dump(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    return (
        format_number(value)
        if isinstance(value, float)
        else json.dumps(value, ensure_ascii=False)
    )


def text(value):
    if value is None or value is ABSENT:
        return None
    return value if isinstance(value, str) else dump(value)


def empty(value):
    return (
        value is None
        or value is ABSENT
        or (isinstance(value, (str, list, dict)) and len(value) == 0)
    )


def text_or_default(value, default):
    return default if empty(value) else text(value)


def kind(value):
    json_types = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    return json_types.get(type(value), "number")


def typed(container, key, expected_type):
    value = container.get(key) if isinstance(container, dict) else None
    return value if type(value) is expected_type else None


def get_value_at_path(value, keys):
    for key in keys:
        value = value.get(key, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def get_missing_field_error(record, *required_fields):
    if record is None:
        return "Invalid record"
    return next(
        (
            f"Missing required field: {name}"
            for name in required_fields
            if name not in record
        ),
        None,
    )


def parse_contact_objects(tables):
    """Return (row, parsed document) pairs for contacts whose document is a JSON object."""
    return [
        (row, doc)
        for row in tables.contact_records
        if (doc := parse_object(row.doc)) is not None
    ]


def get_latest_specs(tables):
    return {spec.job_id: spec for spec in tables.job_specs}


def get_setting(specs, job_id, name, default):
    value = getattr(specs.get(job_id), name, None)
    return value if value is not None and value >= 1 else default


def get_latest_entries(tables):
    latest_by_batch = {
        (entry.job_id, entry.batch_number): entry for entry in tables.batch_ledger
    }
    return group_by_job(latest_by_batch[key] for key in sorted(latest_by_batch))


def decode(file):
    """Return the decoded file content, or None if the file is unreadable."""
    sep = (file.sep or ",")[0]
    quote = (file.quote_char or '"')[0]
    if file.file_bytes is None or sep == quote or sep in "\r\n" or quote in "\r\n":
        return None
    try:
        "x".encode(file.charset or "utf-8")
        return file.file_bytes.decode(file.charset or "utf-8").removeprefix(
            "\N{BYTE ORDER MARK}"
        )
    except (LookupError, UnicodeError):
        return None


def split_records(content, sep, quote):
    records, pos = [], 0
    while pos < len(content):
        if content[pos] in "\r\n":
            pos += 1
            continue
        cells = []
        while True:
            cell = ""
            if content[pos : pos + 1] == quote:
                pos += 1
                while pos < len(content) and (
                    content[pos] != quote or content[pos + 1 : pos + 2] == quote
                ):
                    cell += content[pos]
                    pos += 2 if content[pos] == quote else 1
                pos += 1
            while pos < len(content) and content[pos] not in (sep, "\r", "\n"):
                cell += content[pos]
                pos += 1
            cells.append(cell or None)
            if content[pos : pos + 1] != sep:
                break
            pos += 1
        records.append(cells)
    return records


def read_file(file):
    """Parse a delimited file, or return None if it is unreadable.

    The result holds the column names in ``names``, valid records as (line, fields) in ``good``,
    and records with the wrong column count as (line, cells) in ``bad``.
    """
    content = decode(file)
    if content is None:
        return None
    records = split_records(content, (file.sep or ",")[0], (file.quote_char or '"')[0])
    has_header = file.has_header is not False
    first_record = records[0] if records else []
    names = (
        [name or "" for name in first_record]
        if has_header
        else [f"col_{i}" for i in range(len(first_record))]
    )
    numbered = list(
        enumerate(
            records[has_header + max(file.skip_rows or 0, 0) :], start=1 + has_header
        )
    )
    valid = [
        (line, dict(zip(names, cells)))
        for line, cells in numbered
        if len(cells) == len(names)
    ]
    return SimpleNamespace(
        names=names,
        good=valid,
        bad=[item for item in numbered if len(item[1]) != len(names)],
    )


def extract_page_array(page):
    payload = get_value_at_path(
        parse_json(page.body),
        page.response_path.split(".") if page.response_path else [],
    )
    return payload if ok(page.http_status) and isinstance(payload, list) else None


def extract_page_objects(array):
    return [
        (index, element)
        for index, element in enumerate(array or [])
        if isinstance(element, dict)
    ]


def next_cursor(page):
    if not ok(page.http_status) or page.cursor_path is None:
        return None
    cursor = get_value_at_path(parse_json(page.body), page.cursor_path.split("."))
    return text(cursor) if type(cursor) in (str, int, float) else None


def trace_pulls(tables, paging):
    """Follow each pull's pagination and yield (pull ID, outcome, last request, valid pages)."""
    for pull_id, pages in group(
        [page for page in tables.api_pages if page.paging == paging],
        lambda p: p.pull_id,
    ).items():
        responses = {getattr(page, f"req_{paging}"): page for page in pages}
        request = {"offset": 0, "page": 1, "cursor": None}[paging]
        valid_pages = []
        seen_requests = {None, ""}
        while True:
            page = responses.get(request)
            array = page and extract_page_array(page)
            if array is None:
                yield pull_id, (
                    "bad_page" if page else "missing_page"
                ), request, valid_pages
                break
            valid_pages.append(page)
            if paging == "cursor":
                next_request = next_cursor(page)
                is_last_page = next_cursor(page) in seen_requests
            else:
                next_request = request + (len(array) if paging == "offset" else 1)
                is_last_page = len(array) < (
                    100 if page.page_limit is None else page.page_limit
                )
            if is_last_page or not array:
                yield pull_id, "complete", request, valid_pages
                break
            request = next_request
            seen_requests.add(request)


def events(tables):
    parsed_events = []
    for line in tables.audit_lines:
        members = parse_object(line.raw_line)
        event_type, job_id, timestamp = (
            typed(members, key, str) for key in ("type", "job_id", "timestamp")
        )
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
        )
        if None in (event_type, job_id, timestamp) or not re.fullmatch(
            timestamp_pattern, timestamp, re.ASCII
        ):
            continue
        try:
            event_time = (
                datetime.fromisoformat(timestamp)
                .astimezone(timezone.utc)
                .replace(tzinfo=None)
            )
        except ValueError:
            continue
        strings = {
            key: typed(members, key, str)
            for key in ("source_type", "target_type", "record_id", "error")
        }
        count_keys = """record_index batch_number success_count failure_count
                    total_processed total_success total_failed duration_secs"""
        numbers = {key: typed(members, key, int) for key in count_keys.split()}
        parsed_events.append(
            SimpleNamespace(
                **vars(line),
                type=event_type,
                job_id=job_id,
                time=event_time,
                **strings,
                **numbers,
            )
        )
    return parsed_events
