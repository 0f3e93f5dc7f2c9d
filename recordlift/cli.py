"""Command-line interface: ``migrate``, ``validate`` and ``status`` for job specs, and ``run`` for ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from recordlift.errors import SpecError, require
from recordlift.jobs import ready_made_jobs
from recordlift.plans.job_state import JobState
from recordlift.plans.migration import Migration, validate
from recordlift.plans.run_log import HAS_REMAINING_WORK
from recordlift.plans.spec import JobSpec, load_spec
from recordlift.session import build_session
from recordlift.storage import scratch_scope
from recordlift.tracking import status

EXIT_OK = 0
EXIT_INCOMPLETE = 1
EXIT_BAD_SPEC = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except SpecError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_BAD_SPEC


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recordlift", description="Record migration on Spark."
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows of a result to print (default: 20)",
    )
    subparsers = parser.add_subparsers(required=True)

    command = subparsers.add_parser("migrate", help="run a job spec")
    command.add_argument(
        "-c", "--config", required=True, help="the job spec, YAML or JSON"
    )
    command.add_argument(
        "-r", "--resume", action="store_true", help="go on from the job's checkpoint"
    )
    command.add_argument(
        "--retry-failed",
        action="store_true",
        help="resume, and send the failed records again too",
    )
    command.add_argument(
        "--progress",
        type=float,
        default=30,
        help="seconds between progress reports (default: 30)",
    )
    command.add_argument(
        "--dry-run",
        action="store_true",
        help="show what would be loaded, and load nothing",
    )
    command.add_argument(
        "--only-range", type=int, help="run one range of a ranged job alone"
    )
    command.set_defaults(command=_run_migrate)

    command = subparsers.add_parser(
        "validate", help="check a job spec without reading or loading anything"
    )
    command.add_argument(
        "-c", "--config", required=True, help="the job spec, YAML or JSON"
    )
    command.set_defaults(command=_run_validate)

    command = subparsers.add_parser(
        "status", help="list checkpoints, or show one job's progress"
    )
    location_group = command.add_mutually_exclusive_group()
    location_group.add_argument(
        "-c",
        "--config",
        help="the job spec to look at (default: all without a state_dir)",
    )
    location_group.add_argument("--folder", help="a folder of JSON checkpoint files")
    location_group.add_argument("--checkpoint", help="a single JSON checkpoint file")
    command.add_argument("-j", "--job-id", help="show this job in detail")
    command.set_defaults(command=_status)

    command = subparsers.add_parser("run", help="run a ready-made job")
    command.add_argument(
        "job",
        choices=sorted(ready_made_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--data", required=True, help="the folder with the job's tables"
    )
    command.add_argument("--out", help="the folder for the job's outputs and state")
    command.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    command.add_argument("--base-url", help="the API that a live load posts to")
    command.add_argument(
        "--secret",
        action="append",
        default=[],
        help="an environment variable that tokens may name",
    )
    command.set_defaults(command=_run)
    return parser


def _run_migrate(options: argparse.Namespace) -> int:
    migration = _load_validated_migration(options.config)
    with _spark_session() as spark:
        if options.dry_run:
            preview = migration.preview(spark)
            _show_results(options, preview.summary(), preview.failures())
            return EXIT_OK
        with _progress_reporter(JobState.of(spark, migration.spec), options):
            result = migration.run(
                spark, options.resume, options.only_range, options.retry_failed
            )
    if (
        "unmapped" in result.records.metadata
        and not (unmapped := result.state.unmapped.read_latest()).isEmpty()
    ):
        print("warning: these source fields are not mapped", file=sys.stderr)
        _show_results(options, unmapped)
    _show_results(
        options,
        result.summary.drop(
            "resume_offset", "total_success", "total_failed", "total_processed"
        ),
    )
    if result.summary.where(HAS_REMAINING_WORK).isEmpty():
        return EXIT_OK
    print(
        f"Not everything was loaded; see {result.state.quarantine.path}",
        file=sys.stderr,
    )
    return EXIT_INCOMPLETE


def _run_validate(options: argparse.Namespace) -> int:
    spec = _load_validated_migration(options.config).spec
    route = f"{spec.source['type']} -> {spec.target['type']}"
    print(
        f"{spec.job_id} is valid: {route}, {spec.sync.mode} sync, batches of {spec.batch_size}"
    )
    return EXIT_OK


def _status(options: argparse.Namespace) -> int:
    with _spark_session() as spark:
        if options.folder or options.checkpoint:
            files = status.read_checkpoint_files(
                spark, options.folder or options.checkpoint
            )
            states, checkpoints = [], status.parse_checkpoints(
                status.filter_json_files(files) if options.folder else files
            )
        elif states := _load_job_states(spark, options.config):
            checkpoints = reduce(
                DataFrame.unionByName, [state.status() for state in states]
            )
        else:
            print("No job has saved a checkpoint")
            return EXIT_OK
        if options.job_id or options.checkpoint:
            _show_results(options, status.describe_jobs(checkpoints, options.job_id))
        else:
            _show_results(options, status.list_jobs(checkpoints).orderBy("list_rank"))
        _show_results(
            options, *[state.progress() for state in states if state.open_run()]
        )
    return EXIT_OK


def _run(options: argparse.Namespace) -> int:
    job = ready_made_jobs()[options.job]
    for name in options.secret:
        require(name in os.environ, f"Variable {name} is not set")
    secrets = {name: os.environ[name] for name in options.secret}
    optional_kwargs = {
        "out": options.out,
        "base_url": options.base_url,
        "secrets": secrets,
    }
    job_kwargs = {name: value for name, value in optional_kwargs.items() if value}
    for name in job_kwargs:
        require(
            name in inspect.signature(job).parameters, f"{options.job} takes no {name}"
        )
    with _spark_session() as spark:
        result = job(spark, options.data, **job_kwargs)
        if options.save:
            result.write.parquet(options.save)
            result = spark.read.parquet(options.save)
        _show_results(options, result)
    return EXIT_OK


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    spark = build_session()
    with scratch_scope(spark):
        yield spark


@contextmanager
def _progress_reporter(state: JobState, options: argparse.Namespace) -> Iterator[None]:
    def report_progress() -> None:
        while not stop_event.wait(options.progress):
            if state.open_run():
                _show_results(options, state.progress())

    stop_event = threading.Event()
    reporter_thread = threading.Thread(target=report_progress)
    reporter_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        reporter_thread.join()


def _load_job_states(spark: SparkSession, config: str | None) -> list[JobState]:
    if config is None:
        return JobState.in_default_place(spark)
    return [JobState.of(spark, JobSpec.from_dict(load_spec(config, os.environ)))]


def _load_validated_migration(path: str) -> Migration:
    return validate(load_spec(path, os.environ))


def _show_results(options: argparse.Namespace, *results: DataFrame) -> None:
    for result in results:
        result.show(options.rows, truncate=80)
