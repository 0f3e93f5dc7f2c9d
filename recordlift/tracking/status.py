"""Job status from checkpoints: a listing of all jobs, and one job's progress in detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.functions.binding import with_materialized_column, let
from recordlift.functions.json_values import (
    as_array,
    as_count,
    as_string,
    get_member,
    with_parsed_object,
)
from recordlift.operators.ordinals import add_global_index
from recordlift.tracking.ledger import build_success_rate_sql

MAX_DISPLAYED_IDS = 10

# Required checkpoint fields, in addition to the string array failed_record_ids.
_TEXT_FIELDS = ("job_id", "timestamp")
_COUNT_FIELDS = ("last_offset", "total_processed", "success_count", "failed_count")


def read_checkpoint_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as input for ``parse_checkpoints``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_path", "value AS body"
    )


def filter_json_files(files: DataFrame) -> DataFrame:
    """Keep only ``.json`` files, skipping others in a checkpoint directory such as backups and partial writes."""
    return files.where("endswith(file_path, '.json')")


def parse_checkpoints(files: DataFrame) -> DataFrame:
    """Parse JSON checkpoints (``file_path``, ``body``) and validate them against their schema.

    Failed IDs are reduced to ``shown_ids`` (the first ten) and ``id_count``. If a body is not a JSON object, or a
    field is missing or has the wrong type, all columns except ``file_path`` are null.
    """
    string_ids_sql = "IF(forall(ids, id -> schema_of_variant(id) <=> 'STRING'), transform(ids, id -> string(id)), NULL)"
    typed_fields = F.struct(
        *[as_string(get_member("members", name)).alias(name) for name in _TEXT_FIELDS],
        *[as_count(get_member("members", name)).alias(name) for name in _COUNT_FIELDS],
        let(
            "ids", as_array(get_member("members", "failed_record_ids")), string_ids_sql
        ).alias("ids"),
    )
    is_valid = " AND ".join(
        f"typed.{name} IS NOT NULL" for name in (*_TEXT_FIELDS, *_COUNT_FIELDS, "ids")
    )
    parsed = with_materialized_column(
        with_parsed_object(files, "body", "members"), "typed", typed_fields
    )
    validated = parsed.selectExpr(
        "file_path", f"IF({is_valid}, typed, NULL) AS valid"
    ).select("file_path", "valid.*")
    id_summary_exprs = (
        f"slice(ids, 1, {MAX_DISPLAYED_IDS}) AS shown_ids",
        "bigint(array_size(ids)) AS id_count",
    )
    return validated.selectExpr("*", *id_summary_exprs).drop("ids")


def list_jobs(checkpoints: DataFrame) -> DataFrame:
    """Return the valid checkpoints, ranked newest first in ``list_rank``."""
    jobs = checkpoints.where("job_id IS NOT NULL").selectExpr(
        "file_path",
        "job_id",
        "total_processed",
        "success_count",
        "failed_count",
        f"{build_success_rate_sql('success_count', 'total_processed')} AS success_pct",
        "timestamp AS updated",
    )
    ranked = add_global_index(jobs, [F.desc("updated"), "file_path"], "list_rank")
    return ranked.selectExpr(
        "file_path", "list_rank + 1 AS list_rank", *jobs.columns[1:]
    )


def describe_jobs(
    checkpoints: DataFrame, job_id: str | None = None, file_path: str | None = None
) -> DataFrame:
    """Return the progress and ``next_step`` ('resume', 'done' or 'corrupt') of each checkpoint.

    ``job_id`` and ``file_path`` are optional filters. A job is matched by the ID in its checkpoint or, since the
    checkpoint may be corrupt, by the file name ``<job_id>.json``.
    """
    if file_path is not None:
        checkpoints = checkpoints.where(F.col("file_path") == file_path)
    if job_id is not None:
        matches_file_name = F.substring_index("file_path", "/", -1) == f"{job_id}.json"
        checkpoints = checkpoints.where(matches_file_name | (F.col("job_id") == job_id))
    needs_resume = (
        "failed_count > 0 OR NOT finished"
        if "finished" in checkpoints.columns
        else "failed_count > 0"
    )
    return checkpoints.selectExpr(
        "file_path",
        "job_id",
        "last_offset",
        "total_processed",
        "failed_count",
        "shown_ids",
        "id_count - array_size(shown_ids) AS more_ids",
        f"CASE WHEN job_id IS NULL THEN 'corrupt' WHEN {needs_resume} THEN 'resume' ELSE 'done' END AS next_step",
    )
