"""Row numbers and running totals per job, without ever sorting a whole job in one task.

A window partitioned by job would send the largest job through a single task. Instead, the sort order is split into
blocks of bounded size. Each block is numbered independently, and only the block totals are accumulated.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from recordlift.storage import materialize

# A 64-bit id splits into 16 bits within a block, 24 within a section and 24 for the section id. Regardless of the
# id distribution, no window partition exceeds 65,536 rows or 16.8 million totals.
BLOCK_BITS = 16
SECTION_BITS = 24

_MIN_ID = -(2**63)


def add_running_totals(
    rows: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    lookup_df: DataFrame | None = None,
    tiebreakers: Sequence[str] = (),
    **amounts: str,
) -> DataFrame:
    """Add an exclusive running total for each named SQL expression: its sum over the group's preceding rows.

    ``record_index="1"`` numbers each group's rows from 0. The last ``order`` column must be an integer, such as
    an id or a line number, and the columns before it define its scope, such as a file. Only the last column
    may be null, and nulls sort first. The result does not depend on how ``rows`` is partitioned.

    ``rows`` is scanned twice: once in full, and once for just the columns that the totals need. ``lookup_df`` has
    one row per group, and its columns are added too. They are carried along with the totals, which saves a join.
    Ties in ``order`` are broken by the SQL expressions in ``tiebreakers``.
    """
    *scope_cols, seq_col = order
    block_cols = [*scope_cols, "_block"]
    block_sql = f"shiftright(coalesce({seq_col}, {_MIN_ID}L), {BLOCK_BITS}) AS _block"
    blocked = rows.selectExpr("*", block_sql, *_amount_columns(amounts))
    is_integral = not scope_cols or isinstance(
        rows.schema[scope_cols[0]].dataType, IntegralType
    )
    section_sql = (
        f"shiftright({block_cols[0]}, {SECTION_BITS})" if is_integral else block_cols[0]
    )

    block_totals = _sum_by_group(blocked, [*key_cols, *block_cols], amounts).selectExpr(
        "*", f"{section_sql} AS _section"
    )
    section_offsets = _compute_start_offsets(
        _sum_by_group(block_totals, [*key_cols, "_section"], amounts),
        key_cols,
        ["_section"],
        amounts,
    )
    if lookup_df is not None:
        section_offsets = section_offsets.join(lookup_df, list(key_cols), "left")
    block_offsets = _compute_start_offsets(
        block_totals, [*key_cols, "_section"], block_cols, amounts, section_offsets
    ).drop("_section")
    return _compute_start_offsets(
        blocked,
        [*key_cols, *block_cols],
        [seq_col, *tiebreakers],
        amounts,
        block_offsets,
    ).drop("_block")


def assign_range_blocks(
    rows: DataFrame, order: Sequence[Column | str], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` evenly by ``order``. Adds the partition id as ``block``, and a ``place`` column that
    increases by one per row within each block.

    Range boundaries are sampled, so the result is materialized to keep later reads consistent. There are at most
    ``num_blocks`` ranges, which defaults to the number of shuffle partitions.
    """
    partitioned = (
        rows.repartitionByRange(num_blocks, *order)
        if num_blocks
        else rows.repartitionByRange(*order)
    )
    indexed = partitioned.sortWithinPartitions(*order).selectExpr(
        "*", "spark_partition_id() AS block", "monotonically_increasing_id() AS place"
    )
    return materialize(indexed, "ranges")


def add_global_index(
    rows: DataFrame,
    order: Sequence[Column | str],
    index_col: str,
    num_blocks: int | None = None,
) -> DataFrame:
    """Add a zero-based global row index in any sort order, such as a string column descending."""
    indexed = assign_range_blocks(rows, order, num_blocks)
    block_sizes = indexed.groupBy("block").agg(
        F.count("*").alias("start"), F.min("place").alias("first_place")
    )
    offsets = _compute_start_offsets(block_sizes, [], ["block"], ["start"]).selectExpr(
        "block", "start - first_place AS _shift"
    )
    return (
        indexed.join(offsets, "block")
        .withColumn(index_col, F.expr("place + _shift"))
        .drop("block", "place", "_shift")
    )


def _amount_columns(amounts: dict[str, str]) -> list[str]:
    return [
        f"coalesce(bigint({amount}), 0) AS {name}" for name, amount in amounts.items()
    ]


def _sum_by_group(
    rows: DataFrame, key_cols: Sequence[str], amount_cols: Collection[str]
) -> DataFrame:
    return rows.groupBy(*key_cols).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in amount_cols]
    )


def _compute_start_offsets(
    rows: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    amount_cols: Collection[str],
    group_offsets: DataFrame | None = None,
) -> DataFrame:
    """Replace each amount with its exclusive running total within the group, plus the group's start offset."""
    partition_clause = f"PARTITION BY {', '.join(key_cols)}" if key_cols else ""
    window = (
        f"({partition_clause} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    )
    local_totals = rows.withColumns(
        {name: F.expr(f"sum({name}) OVER {window} - {name}") for name in amount_cols}
    )
    if group_offsets is None:
        return local_totals
    offset_cols = {name: f"_start_{name}" for name in amount_cols}
    joined = local_totals.join(
        group_offsets.withColumnsRenamed(offset_cols), list(key_cols), "left"
    )
    return joined.withColumns(
        {name: F.expr(f"{name} + {offset_cols[name]}") for name in amount_cols}
    ).drop(*offset_cols.values())
