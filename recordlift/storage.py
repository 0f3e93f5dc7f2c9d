"""Job storage: scratch tables in the cluster's shared folder, and outputs that commit atomically.

Outputs are never overwritten, and a run only deletes data it wrote itself. Every write goes to a new subfolder and
becomes visible only once Spark has written its ``_SUCCESS`` marker, so readers still see the previous data if a run
is interrupted.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from itertools import count
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = StructType | str | None

_COMMIT_MARKER = re.compile(r"/((\d+)\.([^./]+)\.\w+)/_SUCCESS")
_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_made")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordlift-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/recordlift/{name}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, registered for cleanup by the enclosing ``scratch_scope``."""
    path = new_work_path(spark, f"scratch/{name}")
    _scratch_paths.get([]).append(path)
    return path


def materialize(
    rows: DataFrame, name: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so the result is computed once and survives executor loss.

    Spark knows a stored table's size, so it can broadcast a small one without first shuffling the other side of a join.
    """
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(
    spark: SparkSession, keep_last: bool = False
) -> Iterator[Callable[[], AbstractContextManager]]:
    """On exit, delete the scratch tables materialized in this scope. Consume any results that depend on them first.

    Cleanup can be deferred to the enclosing scope: ``keep_last`` defers the last table (the result of an iteration),
    and ``with scratch_scope(spark) as parent_scope`` defers tables created inside ``with parent_scope()``.
    """
    created_paths: list[str] = []
    parent_paths = _scratch_paths.get([])
    try:
        with _track_scratch_paths(created_paths):
            yield partial(_track_scratch_paths, parent_paths)
        if keep_last and created_paths:
            parent_paths.append(created_paths.pop())
    finally:
        for path in created_paths:
            _delete(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, for code that does not know the cluster's default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class Commit(NamedTuple):
    number: int
    label: str
    path: str


class Output:
    """A folder of numbered commits, written by one job at a time.

    Use ``read_all`` for append-only logs (ledger, audit trail, quarantine), which span all commits. Use
    ``read_latest`` for snapshot tables (sync target, checkpoints), where each commit replaces the whole table.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._written: list[Commit] = []

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        file_system, pattern = _resolve_hadoop_path(
            self.spark, f"{self.path}/*/_SUCCESS"
        )
        jvm = self.spark._jvm
        # Fetch the listing as a single string: a stream may have thousands of commits and each JVM call is slow.
        markers = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            file_system.globStatus(pattern)
        )
        matches = _COMMIT_MARKER.findall(
            jvm.org.apache.commons.lang3.ArrayUtils.toString(markers)
        )
        return sorted(
            Commit(int(number), label, f"{self.path}/{folder}")
            for folder, number, label in matches
        )

    def commit(self, rows: DataFrame, label: str = "run") -> DataFrame:
        """Write ``rows`` as the next commit and read them back."""
        number = max((commit.number for commit in self.commits()), default=0) + 1
        return self._write(
            rows,
            Commit(
                number,
                label,
                f"{self.path}/{number:08d}.{label}.{uuid.uuid4().hex[:8]}",
            ),
        )

    def commit_once(self, rows: DataFrame, step_number: int) -> DataFrame:
        """Commit ``rows`` idempotently under the caller's step number. An already committed step is only read back.

        No directory listing is needed, so the cost does not grow with the number of earlier steps.
        """
        commit, is_committed = self.step(step_number)
        return (
            self.read([commit], rows.schema)
            if is_committed
            else self._write(rows, commit)
        )

    def step(self, step_number: int) -> tuple[Commit, bool]:
        """Return the commit ``commit_once`` uses for a step, skipping failed attempts, and whether it is complete."""
        for attempt in count():
            commit = Commit(
                step_number, "step", f"{self.path}/{step_number:08d}.step.{attempt}"
            )
            if (
                is_committed := exists(self.spark, f"{commit.path}/_SUCCESS")
            ) or not exists(self.spark, commit.path):
                return commit, is_committed

    def withdraw(self, before: int) -> None:
        """Delete commits numbered below ``before``, but only those written by this instance."""
        while self._written and self._written[0].number < before:
            _delete(self.spark, self._written.pop(0).path)

    def read_all(self, schema: Schema = None) -> DataFrame:
        return self.read(self.commits(), schema)

    def read_latest(self, schema: Schema = None) -> DataFrame:
        return self.read(self.commits()[-1:], schema)

    def latest_or(self, initial_df: DataFrame) -> DataFrame:
        """Read the latest commit, or return ``initial_df`` if there is none."""
        commits = self.commits()
        return self.read(commits[-1:]) if commits else initial_df

    def read(self, commits: list[Commit], schema: Schema = None) -> DataFrame:
        """Read the given commits. If there are none, return an empty DataFrame, which requires ``schema``."""
        if not commits:
            if schema is None:
                raise FileNotFoundError(f"Nothing has been committed to {self.path}")
            return create_empty_table(self.spark, schema)
        return self.spark.read.load(
            [commit.path for commit in commits], self.file_format, schema
        )

    def _write(self, rows: DataFrame, commit: Commit) -> DataFrame:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(commit.path, self.file_format)
        self._written.append(commit)
        return self.read([commit], rows.schema)


class OutputFolder:
    """The named outputs of one job, stored under ``path`` (by default, a new subfolder of the shared folder)."""

    def __init__(self, spark: SparkSession, job_name: str, path: str | None = None):
        self.spark = spark
        self.path = path or new_work_path(spark, job_name)

    def __call__(self, name: str, file_format: str = "parquet") -> Output:
        return Output(self.spark, f"{self.path}/{name}", file_format)

    def commit(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Commit several Parquet outputs concurrently and read them back."""
        writes = [lambda name=name: self(name).commit(tables[name]) for name in tables]
        return dict(zip(tables, run_in_parallel(self.spark, *writes)))


@contextmanager
def _track_scratch_paths(made: list[str]) -> Iterator[None]:
    token = _scratch_paths.set(made)
    try:
        yield
    finally:
        _scratch_paths.reset(token)


def _delete(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a local, HDFS or object store path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
