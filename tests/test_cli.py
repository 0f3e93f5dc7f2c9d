"""End-to-end CLI tests, from spec file to exit code. The token is a dummy value."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from recordlift import cli, load_spec, validate

JOB_SPEC_YAML = """
job: {id: staff, name: Staff import}
source: {type: tsv, path: "${FOLDER}/staff.tsv"}
transform:
  - type: field_mapper
    fields:
      - {source: Full Name, target: full_name, required: true}
      - {source: Email, target: email}
target: {type: table, path: "${FOLDER}/target"}
sync: {mode: incremental, incremental: {key_field: email}}
state_dir: ${FOLDER}/state
"""


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def config(tmp_path, monkeypatch):
    monkeypatch.setenv("FOLDER", str(tmp_path))
    (tmp_path / "staff.tsv").write_text("Full Name\tEmail\nAnn\tann@x.example\nBo\t\n")
    (tmp_path / "job.yaml").write_text(JOB_SPEC_YAML)
    return str(tmp_path / "job.yaml")


def test_validate_dry_run_migrate_and_status(config, tmp_path, capsys):
    assert (
        cli.main(["validate", "-c", config])
        == cli.main(["migrate", "-c", config, "--dry-run"])
        == cli.EXIT_OK
    )
    assert "staff is valid: tsv -> table" in capsys.readouterr().out
    assert not (tmp_path / "target").exists()

    assert cli.main(["migrate", "-c", config]) == cli.EXIT_INCOMPLETE
    assert "state/quarantine" in capsys.readouterr().err
    assert (
        cli.main(["status", "-c", config])
        == cli.main(["status", "-c", config, "-j", "staff"])
        == cli.EXIT_OK
    )
    stdout = capsys.readouterr().out
    assert "50.0" in stdout and "resume" in stdout


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("job: {id: '${UNSET_NAME}'}", "UNSET_NAME is not set"),
        ("token: [made-up-token", "not valid YAML"),
        ("3", "no job spec"),
    ],
)
def test_invalid_spec_error_does_not_leak_file_content(tmp_path, capsys, text, message):
    (tmp_path / "job.yml").write_text(text)
    assert cli.main(["validate", "-c", str(tmp_path / "job.yml")]) == cli.EXIT_BAD_SPEC
    stderr = capsys.readouterr().err
    assert message in stderr and "made-up-token" not in stderr


def test_status_and_retry_use_default_state_dir(config, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(
        "recordlift.plans.job_state.default_state_root",
        lambda spark: str(tmp_path / "default"),
    )
    Path(config).write_text(
        JOB_SPEC_YAML.replace("state_dir: ${FOLDER}/state", "checkpoint: {keep: true}")
    )
    assert cli.main(["status"]) == cli.EXIT_OK and "No job" in capsys.readouterr().out
    assert (
        cli.main(["migrate", "-c", config, "--progress", "0.1"]) == cli.EXIT_INCOMPLETE
    )
    assert "eta_secs" in capsys.readouterr().out
    assert cli.main(["status"]) == cli.EXIT_OK and "staff" in capsys.readouterr().out

    (tmp_path / "staff.tsv").write_text(
        "Full Name\tEmail\nAnn\tann@x.example\nBo\tbo@x.example\n"
    )
    assert (
        cli.main(["migrate", "-c", config, "--retry-failed"])
        == cli.main(["status", "-j", "staff"])
        == cli.EXIT_OK
    )
    assert "done" in capsys.readouterr().out


def test_second_process_resumes_job_without_explicit_state_dir(
    config, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "recordlift.plans.job_state.default_state_root",
        lambda spark: f"{shared_dir}/recordlift/state",
    )
    Path(config).write_text(JOB_SPEC_YAML.replace("state_dir: ${FOLDER}/state", ""))
    assert cli.main(["migrate", "-c", config]) == cli.EXIT_INCOMPLETE

    (tmp_path / "staff.tsv").write_text(
        "Full Name\tEmail\nAnn\tann@x.example\nBo\tbo@x.example\n"
    )
    script = "import sys; from recordlift.cli import main; sys.exit(main(['status']) or main(sys.argv[1:]))"
    command = [sys.executable, "-c", script, "migrate", "-c", config, "--retry-failed"]
    environment = os.environ | {
        "PYTHONPATH": str(Path(cli.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"--conf 'spark.checkpoint.dir={shared_dir}' pyspark-shell",
    }
    result = subprocess.run(
        command,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
        check=False,
    )
    assert result.returncode == cli.EXIT_OK, result.stderr
    lines = [
        line.replace(" ", "").split("|")
        for line in result.stdout.splitlines()
        if line.startswith("|")
    ]
    job_status = dict(zip(*lines[:2]))
    summary = dict(zip(*lines[-2:]))
    assert job_status["job_id"] == "staff"
    assert [summary[name] for name in ("start", "processed", "success")] == [
        "resumed",
        "1",
        "1",
    ]


def test_json_and_yaml_specs_are_equivalent(config, tmp_path):
    (tmp_path / "job.json").write_text(json.dumps(load_spec(config)))
    assert load_spec(str(tmp_path / "job.json"), {"FOLDER": "x"}) == load_spec(
        config, {"FOLDER": "x"}
    )


def test_status_reads_checkpoint_files(tmp_path, capsys):
    counts = {
        "last_offset": 20,
        "total_processed": 20,
        "success_count": 17,
        "failed_count": 3,
    }
    checkpoint = {
        "job_id": "old-job",
        **counts,
        "failed_record_ids": ["r1"],
        "timestamp": "2025-01-01T00:00:00Z",
    }
    (tmp_path / "old-job.json").write_text(json.dumps(checkpoint, indent=2))
    (tmp_path / "cut.json").write_text("{")
    cli.main(["status", "--folder", str(tmp_path)])
    assert "85.0" in capsys.readouterr().out
    cli.main(["status", "--checkpoint", str(tmp_path / "cut.json")])
    assert "corrupt" in capsys.readouterr().out


def test_runs_builtin_job(spark, awkward_dir, out):
    assert (
        cli.main(["run", "value_emptiness", "--data", awkward_dir, "--save", out])
        == cli.EXIT_OK
    )
    assert spark.read.parquet(out).count() == 400


def test_live_load_receives_base_url_and_only_requested_secrets(
    spark, monkeypatch, capsys
):
    def live_api_load(spark, data_dir, base_url, secrets):
        return spark.createDataFrame([(base_url, list(secrets))])

    monkeypatch.setattr(
        cli, "ready_made_jobs", lambda: {"live_api_load": live_api_load}
    )
    monkeypatch.setenv("KEY", "made-up")
    command = [
        "run",
        "live_api_load",
        "--data",
        "tables",
        "--base-url",
        "https://hr.example",
        "--secret",
        "KEY",
    ]
    assert (
        cli.main(command) == cli.EXIT_OK
        and "https://hr.example|[KEY]" in capsys.readouterr().out
    )
    assert (
        cli.main([*command, "--secret", "UNSET_NAME"])
        == cli.main([*command, "--out", "x"])
        == cli.EXIT_BAD_SPEC
    )


@pytest.mark.parametrize(
    "example",
    sorted(Path(__file__).parents[1].glob("examples/*.yaml")),
    ids=lambda path: path.name,
)
def test_example_specs_are_valid(example):
    validate(
        load_spec(
            str(example),
            dict.fromkeys(("OUT", "SOURCE_TOKEN", "TARGET_TOKEN"), "made-up"),
        )
    )
