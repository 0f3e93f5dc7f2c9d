"""Merge records from multiple sources into one record per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlift.operators.records import Records


def stack_sources(sources: Mapping[str, tuple[Records, Sequence[str]]]) -> Records:
    """Union sources that were mapped to the same schema. Each source is paired with its integer sort columns.

    The metadata columns are ``source`` (the source name) and ``position`` (an array of the sort column values).
    """
    dfs = [
        records.frame.select(
            F.lit(name).alias("source"),
            F.array(*order_by).alias("position"),
            "fields",
            "stage",
            "error",
        )
        for name, (records, order_by) in sources.items()
    ]
    return Records(reduce(DataFrame.unionByName, dfs))


def consolidate(records: Records, key: str, priority: Sequence[str]) -> DataFrame:
    """Merge records into one row per key, with a ``<source>_records`` count for each source.

    Each field takes the latest non-null value from the first source in ``priority`` that has one.
    """
    source_rank = -F.array_position(F.lit(list(priority)), F.col("source"))
    ranked = records.to_table().withColumn(
        "rank", F.array_prepend("position", source_rank)
    )
    field_names = [name for name in records.fields.data_type.names if name != key]
    merged_fields = [
        F.max_by(name, F.when(F.isnotnull(name), F.col("rank"))).alias(name)
        for name in field_names
    ]
    source_counts = [
        F.count_if(F.col("source") == source).alias(f"{source}_records")
        for source in priority
    ]
    return ranked.groupBy(key).agg(*merged_fields, *source_counts)
