"""Write records to a folder as JSON Lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.operators.records import Records
from recordlift.sinks.base import Load, Sink
from recordlift.storage import Output


@dataclass(frozen=True)
class FolderSink(Sink):
    """Accepts every record and writes it as one JSON line with its job ID, index, batch number, digest and ``record``.

    Records are not deduplicated across runs. Only a run that is resumed after writing but before updating the ledger
    skips the records it already wrote with the same index and content.
    """

    path: str

    def load(self, load: Load) -> Records:
        spark = load.records.frame.sparkSession
        records = load.records.passing().frame.withColumn(
            "record", load.records.fields.json()
        )
        entries = records.selectExpr(
            "job_id",
            "record_index",
            "batch_number",
            "xxhash64(record) AS digest",
            "record",
        )
        output = Output(spark, self.path, "json")
        run_commits = [
            commit for commit in output.commits() if commit.label == load.run_id
        ]
        existing = output.read(
            run_commits, "job_id string, record_index bigint, digest bigint"
        )
        lines = to_json_lines(
            entries.join(existing, existing.columns, "anti"), "record"
        )
        Output(spark, self.path, "text").commit(lines, load.run_id)
        return load.records


def to_json_lines(df: DataFrame, json_col: str) -> DataFrame:
    """Serialize each row as a JSON line, embedding the already serialized ``json_col`` as a nested value."""
    outer_json = F.to_json(
        F.struct(*[name for name in df.columns if name != json_col]),
        {"ignoreNullFields": "false"},
    )
    line = F.concat(
        F.regexp_replace(outer_json, r"\}\z", f',"{json_col}":'), json_col, F.lit("}")
    )
    return df.select(line.alias("value"))
