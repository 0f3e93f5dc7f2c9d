"""Split each job's records into fixed-size batches in source order, and build each batch's request payload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlift.functions.values import lower_case_escapes
from recordlift.operators.ordinals import add_running_totals
from recordlift.operators.records import Records

DEFAULT_BATCH_SIZE = 100
BATCH_KEYS = ("job_id", "batch_number")


def number_records(
    records: Records, order_by: Sequence[str], job_settings: DataFrame | None = None
) -> Records:
    """Add ``record_index`` (0-based across all of a job's records), ``passed_before`` and the job's settings."""
    counts = {"record_index": "1", "passed_before": "stage IS NULL"}
    # Break ties by sorting passing records first, so the counts are deterministic across evaluations.
    return Records(
        add_running_totals(
            records.frame,
            ["job_id"],
            order_by,
            job_settings,
            ["stage IS NOT NULL"],
            **counts,
        )
    )


def batch_columns(position: str, batch_size: int | str) -> dict[str, Column]:
    """Map a 0-based position to ``batch_number`` (1-based) and ``batch_index`` (0-based). Both arguments accept SQL."""
    return {
        "batch_number": F.expr(f"({position}) div ({batch_size}) + 1"),
        "batch_index": F.expr(f"int(({position}) % ({batch_size}))"),
    }


def assign_batches(
    records: Records,
    order_by: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    sizes: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> Records:
    """Number the records and assign passing records to batches, leaving no gaps for failed records.

    ``sizes`` optionally overrides ``batch_size`` per job. A failed record gets the batch number and index of the next
    passing record, so it is attributed to that batch. The ``sizes`` columns listed in ``carry`` are added as metadata.
    """
    job_settings = (
        None if sizes is None else sizes.select("job_id", "batch_size", *carry)
    )
    numbered = number_records(records, order_by, job_settings).frame
    columns = batch_columns(
        "passed_before",
        batch_size if sizes is None else f"coalesce(batch_size, {batch_size})",
    )
    return Records(numbered.withColumns(columns).drop("passed_before", "batch_size"))


def count_batches(records: Records, sizes: DataFrame) -> DataFrame:
    """Count the ``batches`` that ``assign_batches`` fills per job with passing records, joined with ``sizes``."""
    size_expr = f"coalesce(batch_size, {DEFAULT_BATCH_SIZE})"
    jobs = (
        records.passing()
        .frame.groupBy("job_id")
        .agg(F.count("*").alias("_passed"))
        .join(sizes, "job_id", "left")
    )
    return jobs.withColumn(
        "batches", F.expr(f"(_passed + {size_expr} - 1) div {size_expr}")
    ).drop("_passed")


def fail_whole_batches(records: Records) -> Records:
    """Make batches atomic: if any record failed, reject the rest of its batch.

    Batches must be assigned before the transformers run. Adds the metadata column ``failed_index``, the
    ``batch_index`` of the batch's first failure.
    """
    first_failure = F.min(F.expr("IF(stage IS NULL, NULL, batch_index)")).over(
        Window.partitionBy(*BATCH_KEYS)
    )
    flagged = records.with_metadata(failed_index=first_failure)
    return flagged.reject(
        F.expr("concat('Record ', string(failed_index), ' of the same batch failed')")
    )


def build_payloads(
    records: Records, with_failed: bool = False, **aggregates: Column
) -> DataFrame:
    """Return one row per batch with ``record_count`` and a JSON ``payload``, ``{"records":[...]}``, in source order.

    Batches contain only passing records. If ``with_failed`` is set, ``aggregates`` also cover the failed records
    attributed to each batch.
    """
    df = (records if with_failed else records.passing()).frame
    df = df.withColumn("_json", F.when(F.isnull("stage"), records.fields.json()))
    sorted_json = "sort_array(collect_list(IF(stage IS NULL, struct(batch_index, _json), NULL)))._json"
    batches = df.groupBy(*BATCH_KEYS).agg(
        F.expr("count_if(stage IS NULL) AS record_count"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        F.expr(
            f"""concat('{{"records":[', array_join({sorted_json}, ','), ']}}') AS payload"""
        ),
    )
    return batches.where("record_count > 0").withColumn(
        "payload", lower_case_escapes("payload")
    )
