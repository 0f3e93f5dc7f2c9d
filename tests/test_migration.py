"""End-to-end migration tests: specs, outputs, reruns, failures and resumes. All people, hosts and tokens are fake."""

import json
import os
from pathlib import Path

import pytest
from pyspark import TaskContext

from recordlift import (
    BatchLoader,
    BatchResult,
    SpecError,
    migrate,
    per_record,
    read_target,
    register_loader,
    validate,
)
from recordlift.jobs.plugins import CatalogLoader
from recordlift.plans.run_log import RunLog
from recordlift.tracking.audit import EVENT_FIELDS_BY_TYPE
from recordlift.tracking.status import describe_jobs
from recordlift.transport import Response
from tests.helpers import read_latest_output, get_query_plan, rows, stored

INCREMENTAL_SYNC_BY_EMAIL = {
    "mode": "incremental",
    "incremental": {"key_field": "email"},
}


@pytest.fixture
def spec(tmp_path, out):
    """Return a spec that loads seven CSV records into a table in batches of two. The third has an invalid email."""
    emails = ["p0@x", "p1@x", "broken", "p3@x", "p4@x", "p5@x", "p6@x"]
    (tmp_path / "people.csv").write_text(
        "name,email\n" + "".join(f"n{n},{email}\n" for n, email in enumerate(emails))
    )
    return {
        "job": {"id": "people", "name": "People"},
        "source": {"type": "csv", "path": str(tmp_path / "people.csv")},
        "mapping": {
            "fields": [
                {"source": "name", "target": "full_name"},
                {"source": "email", "target": "email"},
            ]
        },
        "transform": [{"type": "field_check", "field": "email", "pattern": "@"}],
        "target": {
            "type": "table",
            "path": f"{out}/target",
            "options": {"batch_size": 2},
        },
        "audit": {"id_field": "email"},
        "state_dir": out,
    }


def make_api_target_config(transport):
    options = {"batch_size": 2, "transport": transport, "real_time": False}
    endpoint = {"base_url": "https://target.example/", "app": "hrm", "entity": "people"}
    return {
        "type": "api",
        **endpoint,
        "auth": {"token": "made-up-token"},
        "options": options,
    }


def events(spark, out):
    return [
        json.loads(row.value) for row in stored(spark, out, "audit", "text").collect()
    ]


def ledger(spark, out):
    return rows(
        stored(spark, out, "ledger").select(
            "batch_number", "last_offset", "success_count", "failed_count"
        )
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"job": {"id": "", "name": "x"}}, "job.id cannot be empty"),
        ({"job": {"id": "x"}}, "job.name cannot be empty"),
        ({"mapping": {"fields": []}}, "At least one field mapping"),
        ({"mapping": {"fields": [{"source": "a"}]}}, "needs a source and a target"),
        ({"source": {"type": "ftp"}}, "Source type 'ftp' not found"),
        ({"source": {"type": "csv"}}, "path cannot be empty"),
        ({"source": {"type": "excel", "path": "x"}}, "not supported"),
        ({"source": {"type": "restapi"}}, "URL cannot be empty"),
        (
            {
                "source": {
                    "type": "rest_api",
                    "url": "u",
                    "pagination": {"type": "page"},
                }
            },
            "response_path cannot be empty",
        ),
        ({"source": {"type": "table", "path": "x"}}, "needs order_by"),
        ({"transform": [{"type": "magic"}]}, "Transformer 'magic' not found"),
        ({"target": {"type": "fax"}}, "Target type 'fax' not found"),
        (
            {"target": {"type": "folder", "path": "x", "options": {"batch_size": 0}}},
            "Batch size must be > 0",
        ),
        (
            {"target": {**make_api_target_config(None), "auth": {}}},
            "Access token is required",
        ),
        (
            {"target": {**make_api_target_config(None), "app": ""}},
            "app cannot be empty",
        ),
        ({"sync": {"mode": "incremental"}}, "Incremental sync requires key_field"),
        ({"checkpoint": {"range_size": 3}}, "multiple of the batch size"),
    ],
)
def test_rejects_invalid_specs_without_spark_session(spec, change, message):
    with pytest.raises(SpecError, match=message):
        migrate(None, spec | change)


def test_accepts_settings_nested_under_operations(spec):
    operations = {
        "sync_mode": {
            "mode": "incremental",
            "key_field": "email",
            "conflict_strategy": "update",
        }
    }
    parsed = validate(
        spec | {"operations": operations | {"checkpoint": {"enabled": False}}}
    ).spec
    assert (parsed.sync.name, parsed.checkpoint.enabled, parsed.retry.max_attempts) == (
        "update",
        False,
        3,
    )


def test_run_writes_tracking_outputs_and_clean_rerun_clears_checkpoint(
    spark, spec, out
):
    result = migrate(spark, spec)
    assert rows(
        result.summary.select("job_id", "processed", "success", "failed", "batches")
    ) == [("people", 7, 6, 1, 3)]
    assert ledger(spark, out) == [(1, 2, 2, 0), (2, 5, 2, 1), (3, 7, 2, 0)]
    assert rows(
        stored(spark, out, "quarantine").select("source_line", "record_index", "stage")
    ) == [(4, 2, "transform")]
    assert rows(
        describe_jobs(result.state.status()).select("last_offset", "next_step")
    ) == [(7, "resume")]
    logged = events(spark, out)
    assert len(logged) == 1 + 7 + 3 + 1
    assert all(
        list(event)
        == ["type", "job_id", "timestamp", *EVENT_FIELDS_BY_TYPE[event["type"]]]
        for event in logged
    )

    rerun = migrate(spark, spec | {"transform": []})
    assert rerun.sink.table.count() == 7
    assert rerun.state.saved_checkpoints().isEmpty()
    assert len(events(spark, out)) == len(logged) + 1 + 7 + 4 + 1


def test_empty_file_clears_target_but_malformed_file_leaves_it_unchanged(spark, spec):
    migrate(spark, spec)
    Path(spec["source"]["path"]).write_text("name,email\ntoo,many,cells\n")
    result = migrate(spark, spec)
    assert (result.sink.table.count(), result.summary.first().rejected_inputs) == (6, 1)
    Path(spec["source"]["path"]).write_text("name,email\n")
    assert migrate(spark, spec).sink.table.isEmpty()


def test_full_sync_loads_nothing_if_any_file_is_malformed(spark, spec, tmp_path):
    (tmp_path / "more.csv").write_text("name,email\ncut off\n")
    spec["source"]["path"] = str(tmp_path / "*.csv")
    assert migrate(spark, spec, dry_run=True).summary().first().loadable == 0
    assert (
        migrate(spark, spec | {"sync": INCREMENTAL_SYNC_BY_EMAIL}, dry_run=True)
        .summary()
        .first()
        .loadable
        == 6
    )


def test_resume_does_not_resend_completed_jobs(spark, spec):
    df = spark.createDataFrame(
        [("a", 1, "a", "a@x"), ("b", 2, "b", "b@x")], ["job_id", "id", "name", "email"]
    )
    spec["source"] = {
        "type": "table",
        "table": df,
        "job_column": "job_id",
        "order_by": "id",
    }
    migrate(
        spark,
        spec
        | {
            "target": make_api_target_config(
                lambda request: Response(403 if "b@x" in request.body else 200)
            )
        },
    )
    resumed = migrate(
        spark,
        spec | {"target": make_api_target_config(lambda _: Response(200))},
        resume=True,
    )
    assert rows(resumed.sink.answers().select("job_id")) == [("b",)]
    assert resumed.state.saved_checkpoints().isEmpty()


def test_supports_arbitrary_field_names(spark, spec):
    names = ["e.mail address", "error", "outcome", "strategy", "stage"]
    spec |= {
        "mapping": {"fields": [{"source": "email", "target": name} for name in names]},
        "transform": [],
    }
    target_df = migrate(
        spark,
        spec
        | {"sync": {"mode": "incremental", "key_field": names[0], "conflict": "error"}},
    ).sink.table
    assert [target_df.orderBy("record_index").first()[name] for name in names] == [
        "p0@x"
    ] * 5


@pytest.mark.parametrize(
    "sync", [{}, {"mode": "incremental", "key_field": "job_id", "conflict": "update"}]
)
def test_supports_field_names_that_collide_with_metadata_columns(spark, spec, sync):
    names = [
        "job_id",
        "record_index",
        "Batch_Number",
        "batch_index",
        "sync_outcome",
        "sync_key",
        "source_line",
    ]
    mapping = {"fields": [{"source": "name", "target": name} for name in names]}
    spec |= {"mapping": mapping, "transform": [], "sync": sync}
    for _ in range(2):
        target_df = migrate(spark, spec).sink.table
        assert rows(target_df.select(*names, "_recordlift_job_id")) == [
            (*[f"n{n}"] * 7, "people") for n in range(7)
        ]


def test_source_column_named_job_id_is_treated_as_regular_field(spark, spec):
    source_df = spark.createDataFrame(
        [(2, "welder", 70), (1, "clerk", 80)], ["id", "job_id", "source_index"]
    )
    mapping = {
        "fields": [{"source": name, "target": name} for name in source_df.columns]
    }
    source = {"type": "table", "table": source_df, "order_by": "id"}
    result = migrate(
        spark, spec | {"source": source, "mapping": mapping, "transform": []}
    )
    assert rows(result.sink.table.select(source_df.columns)) == rows(source_df)
    assert rows(result.summary.select("job_id", "success")) == [("people", 2)]


@pytest.mark.parametrize(
    ("steps", "record"),
    [
        ([], {"email": "n0", "Email": "p0@x", "active": "false"}),
        ([{"type": "field_filter", "mode": "keep"}], {}),
    ],
)
def test_preserves_field_names_that_differ_only_in_case(
    spark, spec, out, steps, record
):
    fields = [
        {"source": "name", "target": "email"},
        {"source": "email", "target": "Email"},
    ]
    fields.append({"source": "active", "target": "active", "default": False})
    spec["target"]["type"] = "folder"
    migrate(spark, spec | {"mapping": {"fields": fields}, "transform": steps})
    lines = [
        json.loads(row.value) for row in stored(spark, out, "target", "text").collect()
    ]
    assert (
        len(lines) == 7
        and min(lines, key=lambda line: line["record_index"])["record"] == record
    )


def test_sends_records_without_fields_to_api(spark, spec):
    echo_target = make_api_target_config(lambda request: Response(200, request.body))
    drop_all_fields = {"type": "field_filter", "mode": "keep", "fields": []}
    result = migrate(
        spark, spec | {"transform": [drop_all_fields], "target": echo_target}
    )
    assert (
        result.sink.answers().where("batch_number = 1").first().body
        == '{"records":[{},{}]}'
    )


def test_unmapped_fields_are_reported_in_separate_output(spark, spec, out):
    spec["mapping"] = {
        "fields": [{"source": "email", "target": "email"}],
        "unmapped_fields": "warn",
    }
    result = migrate(spark, spec)
    assert "unmapped" not in result.sink.table.columns
    assert rows(read_latest_output(spark, out, "unmapped")) == [
        ("people", "name", 7, 0)
    ]
    assert rows(
        result.state.progress().select(
            "estimated_total", "processed", "warned", "eta_secs"
        )
    ) == [(7, 7, 7, 0)]


def test_reverted_change_is_delivered_again(spark, spec, out):
    spec |= {
        "sync": {
            **INCREMENTAL_SYNC_BY_EMAIL,
            "conflict": "update",
            "state_file": f"{out}/sync",
        }
    }
    spec["target"]["type"] = "folder"
    for name in ("A", "B", "A", "A"):
        Path(spec["source"]["path"]).write_text(f"name,email\n{name},one@x\n")
        migrate(spark, spec)
    assert rows(stored(spark, out, "target", "json").select("record.full_name")) == [
        ("A",),
        ("A",),
        ("B",),
    ]


@pytest.mark.parametrize("to_api", [False, True])
def test_run_retains_only_scratch_tables_referenced_by_result(
    spark, spec, tmp_path, monkeypatch, to_api
):
    monkeypatch.setattr(
        "recordlift.storage.shared_folder", lambda spark: str(tmp_path / "shared")
    )
    spec |= (
        {"target": make_api_target_config(lambda _: Response(200))}
        if to_api
        else {"sync": {**INCREMENTAL_SYNC_BY_EMAIL, "conflict": "error"}}
    )
    result = migrate(spark, spec, resume=True)
    files = result.records.frame.inputFiles() + (
        result.sink.answers().inputFiles() if to_api else []
    )
    assert {folder.name for folder in tmp_path.glob("shared/*/scratch/*")} == {
        file.split("/")[-2] for file in files
    }


def test_schemaless_records_sync_by_key_field(spark, spec):
    spec |= {
        "transform": [
            per_record(
                lambda fields: {"email": fields["email"][0], "size": len(fields)}
            )
        ]
    }
    target_df = migrate(spark, spec | {"sync": INCREMENTAL_SYNC_BY_EMAIL}).sink.table
    assert rows(target_df.selectExpr("to_json(fields)")) == [
        ('{"email":"b","size":2}',),
        ('{"email":"p","size":2}',),
    ]


def test_dry_run_previews_results_without_writing(spark, spec, out):
    preview = migrate(spark, spec, dry_run=True)
    assert tuple(preview.summary().first()) == ("people", 7, 0, 1, 6, 0, 3, 2)
    assert rows(preview.failures().select("source_line")) == [(4,)]
    payload = preview.payloads().where("batch_number = 2").first().payload
    assert (
        payload
        == '{"records":[{"full_name":"n3","email":"p3@x"},{"full_name":"n4","email":"p4@x"}]}'
    )
    assert not Path(out).exists()


@pytest.mark.parametrize(
    ("rule", "name", "failed"),
    [("skip", "old", 1), ("update", "n1", 1), ("error", "old", 2)],
)
def test_conflict_strategies(spark, spec, rule, name, failed):
    spec["target"]["initial"] = spark.createDataFrame(
        [("people", "old", "p1@x")], ["job_id", "full_name", "email"]
    )
    result = migrate(
        spark, spec | {"sync": {**INCREMENTAL_SYNC_BY_EMAIL, "conflict": rule}}
    )
    assert rows(result.sink.table.where("email = 'p1@x'").select("full_name")) == [
        (name,)
    ]
    assert (result.sink.table.count(), result.summary.first().failed) == (6, failed)


def test_halted_load_resumes_from_rejected_batch(spark, spec, out):
    def respond(request, token_is_valid):
        assert request.url == "https://target.example/api/hrm/people"
        if "p0@x" in request.body:
            return Response(207, '{"created":1,"errors":[{"index":1,"error":"taken"}]}')
        return Response(200 if token_is_valid else 401)

    spec["checkpoint"] = {"interval": 2}
    halted = migrate(
        spark,
        spec
        | {"target": make_api_target_config(lambda request: respond(request, False))},
    )
    assert halted.summary.first().error == "Authentication failed with status 401"
    assert [
        event["type"] for event in events(spark, out) if event["type"].startswith("job")
    ].count("job_error") == 1
    assert rows(
        describe_jobs(halted.state.status()).select("last_offset", "shown_ids")
    ) == [(2, ["p1@x"])]

    resumed = migrate(
        spark,
        spec
        | {"target": make_api_target_config(lambda request: respond(request, True))},
        resume=True,
    )
    assert rows(resumed.sink.answers().select("batch_number", "outcome")) == [
        (2, "accepted"),
        (3, "accepted"),
    ]
    assert rows(
        resumed.summary.select("start", "total_success", "total_failed", "error")
    ) == [("resumed", 5, 2, None)]
    assert rows(
        stored(spark, out, "quarantine")
        .where("stage = 'load'")
        .select("source_line", "error")
    ) == [(3, "taken")]
    assert sorted(
        event["source_type"] for event in events(spark, out) if "source_type" in event
    ) == ["csv", "resume"]
    assert not any(
        b"made-up-token" in file.read_bytes()
        for file in Path(out).rglob("*")
        if file.is_file()
    )


def test_crash_between_delivery_and_run_log_commit_creates_no_duplicates(
    spark, spec, out, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("private detail")

    spec["target"]["type"] = "folder"
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RunLog, "finish", raise_connection_error)
        migrate(spark, spec)
    assert [event["error"] for event in events(spark, out) if "error" in event] == [
        "Run aborted by ConnectionError"
    ]
    assert migrate(spark, spec, resume=True).summary.first().total_success == 6
    assert rows(stored(spark, out, "target", "json").select("record_index")) == [
        (0,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_rejects_checkpoint_offset_past_end_of_source(spark, spec):
    migrate(spark, spec)
    Path(spec["source"]["path"]).write_text("name,email\nonly,one@x\n")
    result = migrate(spark, spec, resume=True)
    assert rows(result.summary.select("start", "processed")) == [("refused", 0)]
    assert (
        result.sink.table.count(),
        result.state.saved_checkpoints().first().last_offset,
    ) == (6, 7)


def test_single_range_can_be_rerun(spark, spec, out):
    def run_migration(label, **options):
        source_df = spark.range(10).selectExpr(
            "concat('k', id) AS key", f"'{label}' AS name", "'a@x' AS email"
        )
        source = {"type": "table", "table": source_df, "order_by": "key"}
        return migrate(
            spark,
            spec | {"source": source, "checkpoint": {"range_size": 4, "keep": True}},
            **options,
        )

    run_migration("old")
    target_rows = (
        run_migration("new", only_range=2).sink.table.orderBy("record_index").collect()
    )
    assert [row.full_name for row in target_rows] == ["old"] * 4 + ["new"] * 4 + [
        "old"
    ] * 2
    assert rows(
        read_latest_output(spark, out, "checkpoints").select(
            "range_number", "last_offset"
        )
    ) == [(1, 4), (2, 8), (3, 10)]


def test_range_rerun_pushes_down_key_filter_and_writes_only_its_rows(
    spark, spec, tmp_path, out
):
    path, plans = str(tmp_path / "table"), []
    source_df = spark.range(10).selectExpr(
        "id * 10 AS key", "string(id) AS name", "IF(id = 1, '', 'a@x') AS email"
    )
    source_df.write.parquet(path)
    spec["source"] = {"type": "table", "path": path, "order_by": "key"}
    spec["checkpoint"], spec["target"]["changes_only"] = {"range_size": 4}, True
    spec["transform"].append(
        lambda records: plans.append(get_query_plan(records.frame, "formatted"))
        or records
    )
    full_run_rows = rows(migrate(spark, spec).sink.table.drop("sync_outcome"))
    for range_number in (2, 3):
        assert (
            rows(
                migrate(spark, spec, only_range=range_number).sink.table.drop(
                    "sync_outcome"
                )
            )
            == full_run_rows
        )
    assert "GreaterThanOrEqual(key,50), LessThanOrEqual(key,89)" in plans[1]
    assert rows(read_latest_output(spark, out, "target").select("full_name")) == [
        ("9",),
        (None,),
    ]


@pytest.mark.parametrize(("changes_only", "written"), [(False, 6), (True, 1)])
def test_sync_state_filters_out_unchanged_records(
    spark, spec, out, changes_only, written
):
    spec["target"]["changes_only"] = changes_only
    spec |= {
        "sync": {
            **INCREMENTAL_SYNC_BY_EMAIL,
            "conflict": "update",
            "state_file": f"{out}/sync",
        }
    }
    assert migrate(spark, spec).summary.first().success == 6
    source_path = Path(spec["source"]["path"])
    source_path.write_text(source_path.read_text().replace("n4", "renamed"))
    result = migrate(spark, spec)
    assert rows(result.records.to_table().select("full_name")) == [("renamed",)]
    assert (
        result.sink.table.count(),
        read_latest_output(spark, out, "target").count(),
    ) == (6, written)
    outcomes = dict(
        read_target(spark, f"{out}/target")
        .select("full_name", "sync_outcome")
        .collect()
    )
    assert outcomes == {"renamed": "updated"} | dict.fromkeys(
        ["n0", "n1", "n3", "n5", "n6"], "kept"
    )


def test_preserves_json_types_from_api_source_to_api_target(spark, spec):
    people = [
        {"name": {"first": "A", "First": [1.5, None]}, "email": "a@x"},
        {"name": 2**53 + 1, "email": "b@x"},
    ]
    source = {
        "type": "rest_api",
        "url": "https://api.example",
        "transport": lambda _: Response(200, json.dumps(people)),
    }
    result = migrate(
        spark,
        spec
        | {
            "source": source,
            "target": make_api_target_config(
                lambda request: Response(200, request.body)
            ),
        },
    )
    sent_records = json.loads(result.sink.answers().first().body)["records"]
    assert sent_records == [
        {"full_name": person["name"], "email": person["email"]} for person in people
    ]


def test_loader_lifecycle_hooks_are_called_in_order(spark, spec, out):
    calls = []

    class RecordingLoader(BatchLoader):
        def validate(self):
            calls.append("validate")

        def initialize(self):
            calls.append("initialize")
            self.refused = self.settings["refuse"]

        def load_batch(self, job_id, batch_number, records):
            rejected = {
                index: "no"
                for index, record in enumerate(records)
                if record["email"] == self.refused
            }
            return BatchResult(rejected, [f"{job_id}/{batch_number}"])

        def finalize(self, receipts):
            calls.append(sorted(row.receipt for row in receipts.collect()))

    register_loader("recording", RecordingLoader)
    migrate(
        spark,
        spec
        | {
            "target": {
                "type": "recording",
                "refuse": "p4@x",
                "options": {"batch_size": 4},
            }
        },
    )
    assert calls == ["validate", "initialize", ["people/1", "people/2"]]
    assert rows(
        stored(spark, out, "quarantine")
        .where("stage = 'load'")
        .select("batch_number", "batch_index")
    ) == [(1, 3)]


def test_task_retry_between_batches_writes_each_record_exactly_once(spark, spec, out):
    class CrashingLoader(CatalogLoader):
        def load_batch(self, job_id, batch_number, records):
            if batch_number == 2 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return CatalogLoader.load_batch(self, job_id, batch_number, records)

    register_loader("unlucky", CrashingLoader)
    spec["target"]["type"] = "unlucky"
    migrate(
        spark,
        spec
        | {
            "mapping": {"fields": [{"source": "name", "target": "sku"}]},
            "transform": [],
        },
    )
    assert rows(stored(spark, out, "target", "json").select("sku")) == [
        (f"n{n}",) for n in range(7)
    ]
