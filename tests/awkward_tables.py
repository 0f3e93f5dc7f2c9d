"""Generate small, seeded test tables in which nearly every row covers an edge case.

All data is synthetic, including the passwords, tokens and deliberately corrupted files and JSON.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlift.tables import DEDUPLICATION_KEYS, SCHEMAS

JOBS = ["big"] * 6 + ["a", "b", "c", "d", "A", "", "x/y z", "é"]
TEXTS = [
    None,
    "",
    " ",
    "x",
    "X",
    " x",
    "NULL",
    "007",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "😀",
    "～",
    "[]",
    "{}",
    "1.0",
]
TEXTS += [
    'say "hi"',
    "a,b",
    "a\\u001F",
    "tab\t",
    "line\r\nbreak",
    "\x1f\x0b\x00\x7f",
    "a/b~c",
]
EMAILS = [
    None,
    "",
    " ",
    "@",
    "a@",
    "a@b@c",
    " Pad@X.example ",
    "İ@x",
    "a b@c",
    "n@x\n",
    *(f"p{n}@x.example" for n in range(40)),
]
DATES = [
    None,
    "",
    "2024-02-29",
    "2023-02-29",
    "1899-12-31",
    "9999-12-31",
    "2024-1-1",
    " 2024-01-01",
    "2024-01-01\n",
    "٢٠٢٤-01-01",
]
NUMBERS = "0 -0 7 7.0 7.50 -0.0 1e2 1E+21 1.5e-7 2e23 5e-324".split()
NUMBERS += [str(2**53 + 1), str(2**63), "0.1234567890123456789"]
KEYS = "id name email phone status tags role company password ssn fax Email company.name source_job".split()
KEYS += ["a/b~", "～", "😀", "", " name"]
INVALID_DOCUMENTS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[]",
    "{",
    "{} x",
    "{}]",
    '{"a":1},{"b":2}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
]
STATUSES = [200] * 14 + [201, 299, 429, 429, None, 500, 302, 400]

# Just before the spring daylight saving time transition in America/New_York.
START = datetime(2025, 3, 9, 1, 59, 58)


def write_edge_case_tables(output_dir, seed=0):
    generator = _RowGenerator(seed)
    for name, schema in SCHEMAS.items():
        rows = getattr(generator, name)()
        if name in DEDUPLICATION_KEYS:
            rows += generator.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        generator.shuffle(rows)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")


class _RowGenerator(random.Random):
    """Random row generator with one method per table, each returning a list of tuples."""

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.93 else self.choice(edge_cases)

    def numbered(self, rows):
        """Prepend increasing IDs that start negative and have gaps of widely varying sizes."""
        row_id, result = -(2**41), []
        for row in rows:
            row_id += self.mostly(self.pick(1, 2), 2**16, 2**24, 2**40)
            result.append((row_id, *row))
        return result

    def time(self, seconds=4):
        return START + timedelta(
            milliseconds=250 * self.randrange(4 * seconds),
            microseconds=self.pick(0, 0, 1),
        )

    def json_object(self, members):
        return (
            "{"
            + self.pick(",", " ,\n").join(
                f"{self.json_string(key)}:{value}" for key, value in members
            )
            + "}"
        )

    def json_string(self, text):
        return json.dumps(text, ensure_ascii=self.pick(True, False))

    def json_value(self, depth=2):
        type_index = self.randrange(7 if depth else 5)
        if type_index == 5:
            return f"[{','.join(self.json_value(depth - 1) for _ in range(self.randrange(3)))}]"
        if type_index == 6:
            return self.json_object(
                (key, self.json_value(depth - 1))
                for key in self.choices(KEYS[-6:], k=self.randrange(4))
            )
        return (
            self.json_string(self.choice(TEXTS))
            if type_index < 2
            else self.pick(*NUMBERS, "true", "false", "null")
        )

    def contact(self):
        address = self.json_object(
            [("city", self.json_value(1)), ("zone", self.json_value(1))][
                : self.randrange(3)
            ]
        )
        base_fields = {
            "id": self.pick(str(self.randrange(12)), '"7"', "7.0", self.json_value(1)),
            "name": self.json_value(),
            "email": self.mostly(self.json_string(self.choice(EMAILS)), '["a@b"]', "5"),
            "company": self.pick(
                self.json_object([("name", self.json_value()), ("address", address)]),
                self.json_value(),
            ),
        }
        members = [item for item in base_fields.items() if self.random() < 0.93]
        members += [
            (key, self.json_value())
            for key in self.choices(KEYS, k=self.pick(0, 0, 2, 5))
        ]
        return self.mostly(
            self.json_object(members),
            "{}",
            '{"id":3,"name":1,"email":2}',
            '{"name":1.0,"id":3,"email":2e0}',
        )

    def document(self):
        return self.mostly(
            self.contact(),
            *INVALID_DOCUMENTS,
            '{"deep":' + '[{"k":' * 40 + "1" + "}]" * 40 + "}",
        )

    def job_specs(self):
        def make_mapping():
            source = self.pick(
                None,
                "full_name",
                "sku",
                "price",
                "Full Name",
                "col_0",
                *KEYS[:8],
                "company.name",
            )
            target = self.mostly(self.pick("email", "email", "t", "T", "u", ""), None)
            mapping = {
                "source_field": source,
                "target_field": target,
                "required": self.pick(None, False, False, True),
            }
            return self.mostly(
                {**mapping, "default_value": self.pick(None, None, "", "d")}, None
            )

        def make_spec(job_id):
            names = (
                "limit_param",
                "offset_param",
                "page_param",
                "cursor_param",
                "response_path",
                "next_cursor_path",
            )
            paging = {name: self.mostly("p", None, "") for name in names}
            retry = {
                "max_attempts": self.pick(None, 0, 2, 9),
                "strategy": self.pick(None, "fixed", "exponential", "other"),
                "initial_delay_ms": self.pick(None, 0, 700),
                "max_delay_ms": self.pick(None, 900),
                "multiplier": self.pick(None, 0.5, 3.0),
            }
            return (
                job_id,
                self.mostly("name", None, "", " "),
                self.mostly(
                    self.pick("csv", "tsv", "table", "table", "restapi", "rest_api"),
                    None,
                    "excel",
                    "CSV",
                ),
                self.mostly("somewhere", None, ""),
                self.pick(
                    None,
                    {
                        **paging,
                        "kind": self.mostly(
                            self.pick("offset", "page", "cursor"), None, "none"
                        ),
                    },
                ),
                self.mostly(
                    [make_mapping() for _ in range(self.randrange(2, 7))], None, []
                ),
                self.pick(None, "ignore", "warn", "warn", "error"),
                self.pick(None, "error", "skip_record"),
                self.pick(None, None, "keep", "remove", "other"),
                self.pick(None, [], ["t", None], ["email", "u"]),
                *(
                    self.mostly(text, None, "")
                    for text in ("app", "entity", "made-up-token")
                ),
                self.mostly(self.pick(None, 1, 3, 50), 0, -1),
                self.pick(None, 0, 1, 40, 5000),
                self.pick(None, "full", "incremental", "incremental", "incremental"),
                self.pick("email", "email", "email", "department", "t", None),
                self.pick(None, "skip", "update", "update", "error", "other"),
                self.pick(None, retry, retry),
            )

        return self.numbered(
            [make_spec(self.pick(None, *JOBS[5:-1])) for _ in range(150)]
        )

    def csv_files(self):
        def make_file():
            sep = self.pick(None, "", ";", "\t", "\t", "|x")
            quote = self.pick(None, "", "'")
            sep, quote = self.mostly(
                (sep, quote), ("'", "'"), ("\n", None), (" ", "\\"), ("😀", "é")
            )
            delimiter = (sep or ",")[0]
            quote_char = (quote or '"')[0]
            headers = {
                "employees": ["Full Name", "Email", "Department", "Password Hash"],
                "people": ["name", "email", "department"],
            }
            feed = self.pick("employees", "people", "products")
            header = [
                self.mostly(name, "", "email", name.upper())
                for name in headers.get(feed, ["price", "sku", "title"])
            ]

            def make_cell():
                text = self.choice(self.pick(TEXTS, EMAILS)) or ""
                quoted = (
                    quote_char + text.replace(quote_char, quote_char * 2) + quote_char
                )
                minimally_quoted = quoted if {delimiter, "\n"} & set(text) else text
                return self.mostly(
                    self.pick(minimally_quoted, quoted),
                    quoted + "tail" + quote_char,
                    "a" + quote_char + "b",
                )

            line_ending = self.pick("\n", "\r\n", "\r", "\n\n")
            lines = [
                delimiter.join(header),
                *(
                    delimiter.join(make_cell() for _ in header)
                    for _ in range(self.pick(0, 2, 6, 6, 130))
                ),
            ]
            if self.random() < 0.3:
                lines.insert(
                    self.randrange(len(lines) + 1),
                    self.pick(" ", delimiter * 9, quote_char * 2, quote_char + "open"),
                )
            content = (
                self.pick("", "", "\N{BYTE ORDER MARK}")
                + line_ending.join(lines)
                + self.pick("", line_ending)
            )
            charset = self.pick(None, "", "utf-8", "utf-16le", "iso-8859-1")
            encoded = self.mostly(
                content.encode(charset or "utf-8", "replace"),
                None,
                b"",
                b"\xff",
                b"\n\n",
            )
            options = (
                sep,
                quote,
                self.pick(None, True, True, False),
                self.pick(None, 0, 0, -1, 2),
                self.mostly(charset, "klingon"),
            )
            return (
                self.choice(JOBS),
                feed,
                f"inbox/{self.randrange(99)}.csv",
                self.time(),
                *options,
                encoded,
            )

        return self.numbered([make_file() for _ in range(160)])

    def api_pages(self):
        def nest_at_path(path, value):
            for key in reversed(path.split(".")):
                value = self.json_object([(key, value)])
            return value

        def generate_pages(pull_id):
            job_id = self.choice(JOBS)
            paging = self.pick("none", "offset", "page", "cursor")
            limit = self.pick(2, 3, 3, 0, None)
            path = self.pick(
                "data", "results", "a.items", 'it\'s a "list"?', "a..b", None, ""
            )
            cursor_path = self.mostly(self.pick("next", "m.next"), None, "")
            page_count = self.pick(1, 2, 3, 9)
            offset, cursor = 0, None
            for page in range(1, page_count + 1):
                size = (
                    self.pick(0, 1)
                    if page == page_count and paging != "none"
                    else self.pick(3, 3, 4)
                )
                next_cursor = self.mostly(
                    self.pick(f'"c{page}"', f"{page}", f"{page}.0"),
                    '"c1"',
                    "1",
                    '""',
                    "null",
                    "true",
                    "[1]",
                )
                next_cursor = (
                    self.pick("null", '"c1"', next_cursor)
                    if page == page_count
                    else next_cursor
                )
                request = [
                    value if paging == name else None
                    for name, value in (
                        ("offset", offset),
                        ("page", page),
                        ("cursor", cursor),
                    )
                ]
                for _ in range(self.mostly(1, 0, 2, 2)):
                    array = f"[{','.join(self.mostly(self.contact(), 'null', '1', '[{}]') for _ in range(size))}]"
                    body = (
                        nest_at_path(path, array)[:-1]
                        + ","
                        + nest_at_path(cursor_path or "", next_cursor)[1:]
                        if path
                        else array
                    )
                    response = self.mostly(
                        (200, body),
                        (None, None),
                        (500, body),
                        (200, self.choice(INVALID_DOCUMENTS)),
                        (200, '{"a":1,"data":null}'),
                    )
                    yield pull_id, job_id, self.time(), paging, limit, path, cursor_path, *request, *response
                offset, cursor = offset + size, next_cursor.strip('"').removesuffix(
                    ".0"
                )

        pages = [page for pull_id in range(130) for page in generate_pages(pull_id)]
        return self.numbered(self.sample(pages, len(pages)))

    def person(self):
        return (
            self.choice(TEXTS),
            self.choice(EMAILS),
            self.pick(None, "", " ", "General"),
            self.pick(None, None, ""),
            self.choice(DATES),
        )

    def employee_rows(self):
        people = [self.person() for _ in range(150)]
        rows = [
            (self.choice(JOBS), self.time(1), "export.csv", line, *self.choice(people))
            for line in range(700)
        ]
        return self.numbered(
            [
                (
                    *row,
                    self.pick(
                        None, "", "p1@x.example", *[str(self.randrange(2000))] * 30
                    ),
                    "made-up-hash",
                    None,
                )
                for row in rows
            ]
        )

    def target_employees(self):
        return self.numbered(
            [(self.pick(*JOBS[:-1], "gone"), *self.person(), None) for _ in range(200)]
        )

    def contact_records(self):
        self.contacts = [
            (self.choice(JOBS), self.time(), self.document()) for _ in range(500)
        ]
        return self.numbered(self.contacts)

    def sync_state(self):
        rows = []
        for job_id, timestamp, doc in self.contacts:
            if doc not in INVALID_DOCUMENTS:
                reserialized = json.dumps(json.loads(doc), sort_keys=True, indent=1)
                key = str(json.loads(doc).get("id"))
                rows.append(
                    (
                        job_id,
                        key,
                        timestamp,
                        self.pick(doc, reserialized, reserialized, self.document()),
                    )
                )
        return self.numbered(rows)

    def product_rows(self):
        def make_product():
            price = self.pick(
                None,
                float("nan"),
                float("inf"),
                -float("inf"),
                self.random() * 10 ** self.randrange(-9, 25),
                *map(float, NUMBERS),
            )
            site = self.pick(
                None, {"city": self.choice(TEXTS), "district": self.pick(None, 0)}
            )
            maker = self.pick(None, {"brand": self.choice(TEXTS), "site": site})
            stock = self.pick(None, 0, 2**63 - 1)
            tags = self.pick(None, self.choices(TEXTS, k=self.randrange(3)))
            return (
                self.choice(JOBS),
                *self.choices(TEXTS, k=2),
                price,
                stock,
                self.pick(None, True, False),
                tags,
                maker,
            )

        return self.numbered([make_product() for _ in range(400)])

    def load_attempts(self):
        def make_result_items():
            options = {
                "index": ["0", "2", "-1", "1.0", '"1"', "4294967297"],
                "status": ['"success"', '"failed"', '""', "0", "null"],
            }
            options |= {"id": ['"r"', "5"], "error": ['"bad"', '""', "null", "{}"]}
            sampled_items = [
                [
                    (key, self.choice(values))
                    for key, values in options.items()
                    if self.random() < 0.8
                ]
                for _ in range(3)
            ]
            json_items = [
                self.mostly(self.json_object(item), "null", "3")
                for item in sampled_items[: self.randrange(4)]
            ]
            return self.mostly(f"[{','.join(json_items)}]", "null", "{}")

        def make_attempt():
            members = {
                "results": make_result_items(),
                "errors": make_result_items(),
                "created": self.pick("2", "-1", "2.0", '"2"'),
            }
            body = self.mostly(
                self.json_object(
                    item for item in members.items() if self.random() < 0.6
                ),
                *INVALID_DOCUMENTS,
            )
            retry_after = self.pick(
                None,
                "",
                "+3",
                " 30\t",
                "-1",
                "1.5",
                "0" * 30 + "7",
                str(2**64 - 1),
                str(2**64),
                "٣",
            )
            job_id = self.choice(JOBS)
            status = (
                self.choice(STATUSES)
                if job_id == "big"
                else self.mostly(self.pick(200, 429, 500, None), 401, 403)
            )
            batch = (
                self.randrange(1, 12),
                self.randrange(1, 5),
                self.time(),
                self.pick(-2, 0, 5, 900),
                self.randrange(4),
            )
            return (
                job_id,
                *batch,
                status,
                retry_after,
                self.pick(None, 30_000, self.randrange(900), self.randrange(900)),
                body,
            )

        return self.numbered([make_attempt() for _ in range(600)])

    def batch_ledger(self):
        def make_entry(job_id):
            offset = (
                self.pick(-5, 2**62, 3)
                if job_id in ("a", "gone")
                else self.randrange(200 if job_id == "big" else 30)
            )
            ids = self.pick(
                None, self.choices([*EMAILS, "unknown"], k=self.randrange(4))
            )
            return (
                job_id,
                self.pick(1, 2, 3, 4, 5, 2**20),
                offset,
                self.pick(0, 4, 9, -1),
                self.pick(0, 1),
                ids,
                self.time(),
            )

        return self.numbered(
            [
                *(make_entry(self.pick(*JOBS[:-2], "gone")) for _ in range(60)),
                ("idle", 1, 0, 0, 0, [], START),
            ]
        )

    def audit_lines(self):
        valid_timestamps = [
            f"2025-03-09T0{hour}:30:00{suffix}"
            for hour in (1, 2, 3)
            for suffix in ("Z", ".123456789Z", "+05:30", ".5-23:59")
        ]
        valid_timestamps += [
            "2025-02-01T00:00:00.0000009Z",
            "2025-01-31T23:30:00-01:00",
        ]
        invalid_timestamps = [
            "2025-02-30T00:00:00Z",
            "2025-01-01T24:00:00Z",
            "2025-01-01T00:00:60Z",
            "2025-01-01 00:00:00Z",
            "2025-01-01T00:00:00",
            "",
        ]
        event_types = [
            "job_start",
            "record_success",
            "record_failure",
            "record_failure",
            "batch_complete",
            "job_complete",
            "job_error",
        ]

        def make_line():
            required_fields = {
                "type": self.mostly(
                    f'"{self.choice(event_types)}"',
                    '"other"',
                    '"JOB_START"',
                    "1",
                    '"record\\u005ffailure"',
                ),
                "job_id": self.mostly(self.json_string(self.choice(JOBS)), "null"),
                "timestamp": json.dumps(
                    self.mostly(self.choice(valid_timestamps), *invalid_timestamps)
                ),
            }
            string_fields = {
                key: self.pick('"resume"', '"r"', '""', '"Unknown error"', "7", "null")
                for key in ("source_type", "record_id", "error")
            }
            count_keys = (
                "record_index",
                "success_count",
                "total_success",
                "total_failed",
            )
            optional_fields = {
                **string_fields,
                **{
                    key: self.pick("0", "0", "0", "1", '"1"', "1.0", "-1", str(2**63))
                    for key in count_keys
                },
            }
            members = [
                *required_fields.items(),
                *(item for item in optional_fields.items() if self.random() < 0.8),
            ]
            return "audit.jsonl", self.mostly(
                self.json_object(members), *INVALID_DOCUMENTS
            )

        return self.numbered([make_line() for _ in range(700)])

    def checkpoint_files(self):
        def make_body():
            count_keys = (
                "last_offset",
                "total_processed",
                "success_count",
                "failed_count",
            )
            members = {
                key: self.mostly(self.pick(0, 3, 8), -1, "3", 3.0, None, True)
                for key in count_keys
            }
            ids = self.mostly(
                [str(n % 7) for n in range(self.pick(0, 3, 10, 25))],
                None,
                [1],
                [None],
                "ids",
            )
            string_fields = {
                "job_id": self.mostly(self.choice(JOBS), 5),
                "timestamp": self.mostly(self.choice(TEXTS), 5),
            }
            return self.mostly(
                json.dumps(
                    {**members, **string_fields, "failed_record_ids": ids, "extra": 1},
                    indent=2,
                ),
                *INVALID_DOCUMENTS,
            )

        return [
            (
                f"checkpoints/{n}{self.mostly('.json', '.JSON', '.json.tmp')}",
                make_body(),
            )
            for n in range(150)
        ]

    def orders(self):
        return self.numbered(
            [
                (
                    self.pick(None, 1),
                    self.choice(TEXTS),
                    self.pick(None, float("nan"), 1.5),
                    self.pick(None, self.time()),
                    None,
                )
                for _ in range(250)
            ]
        )
