"""Skew-tolerant keyed operations that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Hot keys are detected by counting rows in this many hash buckets per shuffle partition. A bucket is skewed if it
# exceeds twice the mean, so an undetected key is at most an eighth of a balanced partition, or has only a few rows.
_SALT_BUCKETS_PER_PARTITION = 16
_SMALL_ROW_COUNT = 100


def deduplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate redelivered rows. Rows with the same ``id_col`` must be exact duplicates.

    Duplicates are dropped within each task before the shuffle, so a heavily duplicated row causes no skew. In batch
    mode Spark does this with a rank filter. The streaming state store has no such step, so one is added per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    if df.isStreaming:
        return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_col])
    ranked = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {id_col} ORDER BY {id_col}) AS _copy"
    )
    return ranked.where("_copy = 1").drop("_copy")


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row (greatest by ``order``) for each key, plus any additional ``aggregates``.

    This is an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    sort_key = f"struct({', '.join(order)})" if len(order) > 1 else order[0]
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    # One aggregate per column, rather than one for the whole row, lets Spark prune unused columns.
    latest_values = [
        F.expr(f"max_by({name}, {sort_key}) AS {name}") for name in value_cols
    ]
    return df.groupBy(*key_cols).agg(
        *latest_values,
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )


def get_latest_per_version(
    df: DataFrame, key_cols: Sequence[str], version_col: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key and version, partitioned by the key alone so that downstream windows and
    joins on the key need no second shuffle.

    Spark cannot partially aggregate before such a shuffle. Keys are therefore counted eagerly in a bounded number of
    hash buckets, and skewed buckets are pre-aggregated in a separate shuffle, reducing a hot key to one row per version.
    """
    num_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(2 * sum(bucket_sizes.values()) / num_buckets, _SMALL_ROW_COUNT)
    if skewed_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        pre_aggregated = get_latest_rows(
            df.where(bucket.isin(skewed_buckets)), [*key_cols, version_col], order
        )
        df = df.where(~bucket.isin(skewed_buckets)).unionByName(pre_aggregated)
    return get_latest_rows(df.repartition(*key_cols), [*key_cols, version_col], order)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` with a ``lookup_df`` that has one row per join key.

    Adaptive query execution broadcasts ``lookup_df`` if its runtime size allows, and otherwise splits the skewed
    partition. Splitting requires a dedicated shuffle on both sides of the join, which a ``lookup_df`` just
    aggregated by the same key would lack. The extra hash key forces that shuffle, and sorts faster than strings.
    """
    key_hash = F.expr(
        f"xxhash64({', '.join(f'string({quoted(name)})' for name in on)}) AS _key_hash"
    )
    return (
        df.select("*", key_hash)
        .join(lookup_df.select("*", key_hash), ["_key_hash", *on], how)
        .drop("_key_hash")
    )


def get_max_group_size(df: DataFrame, key_cols: Sequence[str]) -> int:
    """Return the row count of the most frequent key."""
    return df.groupBy(*key_cols).count().agg(F.max("count")).first()[0] or 0


def repartition_by_lane(df: DataFrame, owner_col: str) -> DataFrame:
    """Repartition to one partition per core, placing each owner's ``lane`` values in different ones where possible.

    Intended for network-bound tasks, whose parallelism should not depend on input size.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(num_cores, get_lane_partition(df, owner_col, "lane"))


def get_lane_partition(df: DataFrame, owner_col: str, lane: str | int) -> Column:
    """Return the partition id that ``repartition_by_lane`` assigns to an owner's lane."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return F.expr(f"int(pmod(bigint(hash({owner_col})) + {lane}, {num_cores}))")


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    order: Sequence[str] = (),
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Call ``func(key, rows)`` on each group within each partition; the caller controls the partitioning.

    ``rows`` yields tuples of the non-key columns, sorted by ``order``. Unlike with ``applyInPandas``, rows are
    streamed, so memory use does not grow with group size and many small groups share one Arrow batch.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    num_key_cols = len(key_cols)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = (
            result
            for key, group in groupby(
                iter_row_tuples(batches), key=lambda row: row[:num_key_cols]
            )
            for result in func(key, (row[num_key_cols:] for row in group))
        )
        return to_arrow_batches(output_rows, arrow_schema, rows_per_batch)

    value_cols = [name for name in df.columns if name not in key_cols]
    return (
        df.select(*key_cols, *value_cols)
        .sortWithinPartitions(*key_cols, *order)
        .mapInArrow(process_partition, schema)
    )


def iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def to_arrow_batches(
    rows: Iterator[tuple], schema: pa.Schema, rows_per_batch: int = 4096
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, rows_per_batch)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
