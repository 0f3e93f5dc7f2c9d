import io
import json
import math
import time
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace

from recordlift.storage import Output


class RecordingTransport:
    """A stub transport that returns ``answer(request)`` and logs requests from all workers to a shared file."""

    def __init__(self, file, handler):
        self.file, self.answer = Path(file), handler
        self.file.write_text("")

    def __call__(self, request):
        entry = {
            "at": time.time(),
            "url": request.url,
            "body": request.body,
            "timeout": request.timeout_secs,
        }
        with self.file.open("ab", buffering=0) as log:
            log.write(f"{json.dumps(entry | {'headers': request.headers})}\n".encode())
        return self.answer(request)

    @property
    def requests(self):
        return [
            SimpleNamespace(**json.loads(line))
            for line in self.file.read_text().split("\n")[:-1]
        ]


def wait_for(condition, timeout_secs=60):
    deadline = time.monotonic() + timeout_secs
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.02)


def rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def stored(spark, output_dir, name, file_format="parquet"):
    """Read all data ever committed to the named job output."""
    return Output(spark, f"{output_dir}/{name}", file_format).read_all()


def read_latest_output(spark, output_dir, name):
    return Output(spark, f"{output_dir}/{name}").read_latest()


def to_brute_force_tables(**dataframes):
    """Collect DataFrames into the sorted row lists that the brute-force reference jobs expect."""
    return SimpleNamespace(
        **{
            name: sorted(df.collect(), key=lambda row: row[0])
            for name, df in dataframes.items()
        }
    )


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Doubles are compared with a tolerance; expected values may be matchers."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    column_count = len(expected[0]) if expected else 0
    exact_indices = [
        index
        for index in range(column_count)
        if not any(_needs_inexact_match(row[index]) for row in expected)
    ]

    def sort_key(row):
        return repr([row[index] for index in exact_indices])

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_matches, actual_row, expected_row)
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _needs_inexact_match(value):
    return isinstance(value, float) or type(value).__module__.startswith("tests")


def _matches(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return wanted == found
