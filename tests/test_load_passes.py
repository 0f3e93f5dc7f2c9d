"""Tests for how many times a load scans its records, and for consistent edge-case handling in shared scans.

All records, hosts and tokens are dummy values.
"""

import re

from pyspark.sql import functions as F

from recordlift import migrate
from recordlift.operators.records import Records
from recordlift.sinks.api import ApiSink
from recordlift.sinks.base import Load
from recordlift.sinks.sender import ApiTarget
from recordlift.sinks.stand_ins import accept_all
from recordlift.storage import scratch_scope
from recordlift.transport import Response
from tests.helpers import RecordingTransport, rows, stored


def count_table_scans(plans_by_path, output_path, table):
    """Return the number of scans of ``table`` in the query plan of each write to ``output_path``."""
    return [
        len(re.findall(f"Location: .*{table}", plan))
        for path, plan in plans_by_path.items()
        if output_path in path
    ]


def test_load_and_retry_scan_records_once_per_step(spark, out, written):
    def build_spec(transport):
        endpoint_config = {
            "base_url": "https://target.example",
            "app": "a",
            "entity": "b",
            "auth": {"token": "made-up"},
        }
        options = {"batch_size": 2, "transport": transport, "real_time": False}
        return {
            "job": {"id": "names", "name": "Names"},
            "source": {"type": "table", "table": source_df, "order_by": "id"},
            "transform": [
                lambda records: records.reject(
                    F.expr("IF(fields.name = '', 'Unnamed', NULL)")
                )
            ],
            "target": {"type": "api", **endpoint_config, "options": options},
            "audit": {"id_field": "name"},
            "state_dir": out,
        }

    source_df = spark.createDataFrame(
        list(enumerate(["a", "a", "", None, "b", "c"])), "id bigint, name string"
    )
    migrate(
        spark,
        build_spec(lambda request: Response(500 if "null" in request.body else 200)),
    )
    retry_result = migrate(spark, build_spec(accept_all), retry_failed=True)

    assert rows(
        retry_result.records.passing().frame.select("record_index", "batch_number")
    ) == [(3, 4), (4, 4)]
    assert rows(retry_result.summary.select("total_success", "total_failed")) == [
        (5, 1)
    ]
    events_df = (
        stored(spark, out, "audit", "json")
        .groupBy("type")
        .agg(F.sort_array(F.collect_list("record_index")))
    )
    indices_by_type = dict(events_df.collect())
    assert (indices_by_type["record_success"], indices_by_type["record_failure"]) == (
        [0, 1, 3, 4, 5],
        [2, 2, 3, 4],
    )

    assert count_table_scans(written, "/payloads-", "/pending-") == [1, 1]
    assert sum(count_table_scans(written, "/scratch/", "/records-")) == 1
    assert sum(count_table_scans(written, "/audit/", "/outcomes-")) == 2
    assert count_table_scans(written, f"{out}/checkpoints/", "/ledger/") == [1, 1]


def test_failed_records_are_counted_in_batch_metrics_but_not_sent(spark, tmp_path):
    data = [
        ("a", 0, 1, 0, ("failed",), "transform", "Unwanted", ["extra"]),
        ("a", 1, 1, 0, (None,), None, None, None),
        ("a", 2, 1, 1, None, None, None, []),
        ("a", 3, 1, 2, None, "extract", "Invalid record", None),
        ("a", 4, 2, 0, ("alone in its batch",), "transform", "Unwanted", None),
        ("a", None, None, None, ("without a place",), None, None, None),
        (None, 0, 1, 0, ("without a job",), None, None, None),
    ]
    schema = """job_id string, record_index bigint, batch_number bigint, batch_index int, fields struct<name string>,
                 stage string, error string, unmapped array<string>"""
    records = Records(spark.createDataFrame(data, schema))
    transport = RecordingTransport(tmp_path / "requests", accept_all)
    sink = ApiSink(
        ApiTarget(
            "https://target.example", "made-up", transport=transport, real_time=False
        )
    )
    with scratch_scope(spark) as scope:
        sink.load(
            Load(
                records, records.frame.limit(0), "run", str(tmp_path / "journal"), scope
            )
        )
    assert [request.body for request in transport.requests] == [
        '{"records":[{"name":null}]}'
    ]
    assert rows(
        sink.answers().select("job_id", "batch_number", "record_count", "figures.*")
    ) == [("a", 1, 2, 4, 2, 1)]
