"""Tokenise delimited files of any size in splits, with support for line breaks inside quoted cells.

A split starts after a line feed, which is either between records or inside a quoted cell. The first pass computes each
split's final quote state for both cases. Propagating these states across splits determines which case applies, and the
second pass then tokenises each split independently. A record that crosses a boundary is emitted as fragments.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlift.operators.keyed import to_arrow_batches
from recordlift.storage import materialize

SPLIT_KEY = ["source_file", "split"]
ORDERED_FILE_WINDOW = "OVER (PARTITION BY source_file ORDER BY split)"
FILE_WINDOW = "OVER (PARTITION BY source_file)"

# Size limit for broadcasting the keys of splits that start inside a quoted cell.
MAX_BROADCAST_BYTES = 64 << 20

_END_STATES_SCHEMA = """source_file string, split bigint, file_size bigint, bytes bigint, is_valid boolean,
              opens boolean, stays_open boolean"""
_FRAGMENTS_SCHEMA = """source_file string, split bigint, place bigint, block int, raw array<string>,
                continues boolean, is_open boolean"""


@dataclass(frozen=True)
class Dialect:
    """Settings for parsing a file's bytes into cells. ``charset`` must encode a line feed as byte 10 and use that byte
    for nothing else."""

    charset: str
    sep: str
    quote: str

    def decode(self, block: bytes) -> str | None:
        try:
            return block.decode(self.charset)
        except UnicodeError:
            return None

    def ends_open(self, text: str, starts_open: bool) -> bool:
        """Return whether a block of complete lines ends inside a quoted cell. Only a cell's leading quote opens one."""
        if self.quote not in text:
            return starts_open
        sep = re.escape(self.sep)
        quote = re.escape(self.quote)
        closed_quotes_pattern = rf"(?:[^{quote}]++|(?<=[^{sep}\r\n]){quote}|{quote}(?:[^{quote}]++|{quote}{quote})*+{quote})*+"
        return (
            re.fullmatch(closed_quotes_pattern, self.quote * starts_open + text) is None
        )

    def records(self, text: str, starts_open: bool) -> list[list[str]]:
        csv.field_size_limit(2**31 - 1)
        lines = io.StringIO(self.quote * starts_open + text, newline="")
        return list(
            filter(None, csv.reader(lines, delimiter=self.sep, quotechar=self.quote))
        )


def tokenise(
    spark: SparkSession, path: str, dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    """Tokenise the files at ``path`` and return their splits and the materialized cells of their records.

    Each split row has ``SPLIT_KEY`` and flags for whether its file ``is_valid`` in the charset and
    ``ends_in_line_feed``. Each row of cells has ``SPLIT_KEY``, the ``raw`` cells and ``place``, the record's index
    among those that start in the split, or -1 if it started earlier. A row with ``continues`` or ``is_open`` set is a
    record fragment, ordered by ``block``.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS split",
        "_metadata.file_size AS file_size",
        "binary(value) AS line",
    )
    splits = _propagate_quote_state(
        materialize(
            _map_splits(lines, _scan_end_states, dialect, _END_STATES_SCHEMA),
            "csv-splits",
        )
    )
    in_quote_splits = splits.where("starts_open").select(*SPLIT_KEY, "starts_open")
    if (
        in_quote_splits.selectExpr("sum(octet_length(source_file) + 32)").first()[0]
        or 0
    ) <= MAX_BROADCAST_BYTES:
        flagged_lines = lines.join(F.broadcast(in_quote_splits), SPLIT_KEY, "left")
    else:
        flagged_lines = lines.withColumn("order", F.monotonically_increasing_id()).join(
            in_quote_splits, SPLIT_KEY, "left"
        )
        flagged_lines = flagged_lines.repartition(*SPLIT_KEY).sortWithinPartitions(
            *SPLIT_KEY, "order"
        )
    fragments = _map_splits(
        flagged_lines.select(*SPLIT_KEY, "starts_open", "line"),
        _parse_fragments,
        dialect,
        _FRAGMENTS_SCHEMA,
    )
    return splits.drop("starts_open"), materialize(fragments, "csv-cells")


def _propagate_quote_state(end_states: DataFrame) -> DataFrame:
    """Add ``starts_open`` to each split. A split either resets the quote state (it ends the same way however it
    starts), preserves it or flips it, so only the flips since the last reset need to be counted.
    """
    flip_counts = end_states.selectExpr(
        "*", f"count_if(opens AND NOT stays_open) {ORDERED_FILE_WINDOW} AS flips"
    )
    last_reset_sql = f"last(IF(opens = stays_open, int(opens) - flips, NULL), true) {ORDERED_FILE_WINDOW}"
    return flip_counts.selectExpr(
        "*", f"(coalesce({last_reset_sql}, 0) + flips) % 2 = 1 AS ends_open"
    ).selectExpr(
        *SPLIT_KEY,
        f"lag(ends_open, 1, false) {ORDERED_FILE_WINDOW} AS starts_open",
        f"bool_and(is_valid) {FILE_WINDOW} AS is_valid",
        # The byte count includes a line feed for every line, and Spark strips the three-byte byte order mark.
        f"file_size - sum(bytes) {FILE_WINDOW} NOT IN (-1, 2) AS ends_in_line_feed",
    )


def _map_splits(
    lines: DataFrame,
    process_split: Callable[..., Iterator[tuple]],
    dialect: Dialect,
    schema_ddl: str,
) -> DataFrame:
    """Call ``process_split(dialect, split, blocks)`` for each split, where ``split`` holds the values of all columns
    except ``line``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splits = groupby(_iter_blocks(batches), key=lambda item: item[0])
        rows = (
            row
            for split, items in splits
            for row in process_split(dialect, split, (block for _, block in items))
        )
        return to_arrow_batches(rows, arrow_schema)

    return lines.mapInArrow(process_partition, schema)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bytes]]:
    """Yield ``(split, block)`` pairs, where a block is the concatenated lines of one split within one Arrow batch."""
    for batch in batches:
        is_boundary = pc.or_(
            *[pc.not_equal(batch[name][1:], batch[name][:-1]) for name in SPLIT_KEY]
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(batch)]
        ):
            split = tuple(
                column[start].as_py() for column in batch.drop_columns("line").columns
            )
            yield split, b"\n".join([*batch["line"][start:end].to_pylist(), b""])


def _scan_end_states(
    dialect: Dialect, split: tuple, blocks: Iterator[bytes]
) -> Iterator[tuple]:
    size, is_valid, states = 0, True, (False, True)
    for block in blocks:
        text = dialect.decode(block)
        size = size + len(block)
        is_valid = is_valid and text is not None
        transitions = {
            state: dialect.ends_open(text or "", state) for state in set(states)
        }
        states = tuple(transitions[state] for state in states)
    yield *split, size, is_valid, *states


def _parse_fragments(
    dialect: Dialect, split: tuple, blocks: Iterator[bytes]
) -> Iterator[tuple]:
    source_file, split_offset, starts_open = split
    record_index, is_open = -1, bool(starts_open)
    for block_index, block in enumerate(blocks):
        text = dialect.decode(block) or ""
        records = dialect.records(text, is_open)
        is_continuation = is_open
        is_open = dialect.ends_open(text, is_open)
        for cells in records:
            record_index += not is_continuation
            yield source_file, split_offset, record_index, block_index, cells, is_continuation, is_open and cells is records[
                -1
            ]
            is_continuation = False
