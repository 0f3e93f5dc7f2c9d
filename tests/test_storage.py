"""Tests for atomic output commits and scratch tables in the cluster's shared folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from recordlift.storage import (
    Output,
    run_in_parallel,
    materialize,
    scratch_scope,
    shared_folder,
)
from tests.helpers import rows


def test_failed_write_preserves_previous_commit(spark, out):
    table = Output(spark, out)
    table.commit(spark.range(2))
    with pytest.raises(PySparkException):
        table.commit(
            spark.range(0, 100, 1, 4).where("IF(id = 99, raise_error('lost'), true)")
        )
    assert rows(table.read_latest()) == rows(table.read_all()) == [(0,), (1,)]
    table.commit(spark.range(5, 6))
    assert (rows(table.read_latest()), table.read_all().count()) == ([(5,)], 3)


def test_commit_once_is_idempotent_after_failed_attempt(spark, out):
    log = Output(spark, out)
    with pytest.raises(PySparkException):
        log.commit_once(
            spark.range(9).where("IF(id = 8, raise_error('lost'), true)"), 1
        )
    for num_rows, commit_number in ((1, 1), (5, 1), (2, 2)):
        log.commit_once(spark.range(num_rows), commit_number)
    assert log.read_all().count() == 3


def test_reading_output_without_commits(spark, out):
    assert Output(spark, out).read_all("a int, b array<string>").dtypes == [
        ("a", "int"),
        ("b", "array<string>"),
    ]
    with pytest.raises(FileNotFoundError):
        Output(spark, out).read_latest()


def test_scratch_tables_are_written_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(
        folder in file for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_within_it(spark, out):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        (inner_df,) = run_in_parallel(spark, lambda: materialize(outer_df, "numbers"))
        committed_df = Output(spark, out).commit(inner_df)
        files = [Path(urlsplit(file).path) for file in inner_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == committed_df.count() == 3


def test_keep_last_retains_final_table_until_outer_scope_exits(spark):
    with scratch_scope(spark):
        with scratch_scope(spark, keep_last=True):
            step_df = materialize(spark.range(3), "step")
            paths = [
                Path(urlsplit(df.inputFiles()[0]).path)
                for df in (step_df, materialize(step_df, "outcome"))
            ]
        assert [path.exists() for path in paths] == [False, True]
    assert not paths[1].exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(session) == "hdfs:///shared"
