"""Pack documents into training sequences by best-fit vector bin packing, splitting only those too long for a sequence.

Based on Ding et al., "Fewer truncations improve language modeling" (2024), with the bin scores of Panigrahy et al.,
"Heuristics for vector bin packing" (2011). Run ``chunk_documents``, ``pack_pieces``, then ``assemble_sequences``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlift.llm.texts import text_slices, sanitize_text
from recordlift.llm.tokenizer import Tokenizer
from recordlift.storage import materialize

SHARD_PIECES = 8192


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic for assigning a chunk to a sequence.

    A chunk consumes its ``n`` tokens, one of ``max_documents`` slots, and ``n * (n + 1) / 2`` causal attention pairs.
    ``max_attention`` defaults to the cost of a single chunk that fills a sequence.

    Each resource is normalized by its capacity and weighted by ``weights``. Among the sequences that fit the chunk, the
    "norm" ``rule`` minimizes the norm of the remaining capacity after placement. "dot" minimizes the dot product of
    the remaining capacity and the chunk's demand, favouring the tightest fit in the chunk's dominant resource.
    """

    max_tokens: int = 2048
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.001)
    rule: str = "norm"

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"Unknown packing rule '{self.rule}'")
        if self.capacity.min() < 1:
            raise ValueError("A sequence must have room for one token at least")

    @property
    def capacity(self) -> np.ndarray:
        attention = (
            attention_cost(self.max_tokens)
            if self.max_attention is None
            else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that fits an empty sequence under all limits."""
        return min(
            self.max_tokens, (math.isqrt(8 * int(self.capacity[2]) + 1) - 1) // 2
        )


def attention_cost(num_tokens: int | np.ndarray) -> int | np.ndarray:
    return num_tokens * (num_tokens + 1) // 2


def chunk_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into maximum-length chunks, with any remainder first.

    Returns ``doc_id``, ``document_row``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields only ``eos_id``. Each row is treated as a
    separate document because a data mix repeats rows on purpose; ``document_row`` distinguishes duplicate or null ids.
    """
    max_length = config.longest_piece

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            chunks = []
            for row_idx, text in enumerate(rows["text"].to_pylist()):
                ids = np.append(tokenizer.encode(text), eos_id).astype("<u4")
                boundaries = [0, *reversed(range(len(ids), 0, -max_length))]
                for chunk_idx, (start, end) in enumerate(pairwise(boundaries)):
                    chunks.append(
                        (
                            row_idx,
                            chunk_idx,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            row_indices, chunk_indices, starts, lengths, token_bytes = zip(*chunks)
            doc_keys = rows.select(["doc_id", "document_row"]).take(list(row_indices))
            columns = [
                *doc_keys.columns,
                pa.array(chunk_indices, pa.int32()),
                *map(pa.array, (starts, lengths, token_bytes)),
            ]
            yield pa.record_batch(
                columns, [*doc_keys.column_names, "piece", "start", "length", "ids"]
            )

    rows = documents.select(
        "doc_id", F.monotonically_increasing_id().alias("document_row"), "text"
    )
    chunk_schema = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    schema = StructType(rows.drop("text").schema.fields + chunk_schema.fields)
    return rows.withColumn("text", sanitize_text("text")).mapInArrow(
        chunk_batches, schema
    )


def pack_pieces(
    chunks: DataFrame,
    config: PackingConfig = PackingConfig(),
    shard_size: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each row from ``chunk_documents`` a ``sequence_id`` and ``offset``, preserving its other columns.

    Chunks are materialized to avoid tokenizing twice, then hash-partitioned into shards of about ``shard_size`` that
    are packed independently. This bounds memory and gives each shard the corpus's length distribution. Drop ``ids``
    beforehand if only the layout is needed.
    """
    materialized = materialize(chunks.drop("shard", "sequence_id", "offset"), "pieces")
    num_shards = max(1, math.ceil(materialized.count() / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                ("document_row", "ascending"),
                ("piece", "ascending"),
            ]
        )
        sequence_ids, offsets = pack_best_fit(shard["length"].to_numpy(), config)
        assigned = shard.append_column(
            "sequence_id",
            pa.array(sequence_ids * num_shards + shard["shard"].to_numpy()),
        )
        return assigned.append_column("offset", pa.array(offsets)).drop_columns("shard")

    schema = StructType(
        materialized.schema.fields
        + StructType.fromDDL("sequence_id bigint, offset bigint").fields
    )
    sharded = materialized.withColumn(
        "shard", F.pmod(F.xxhash64("document_row", "piece"), F.lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, plus its chunks' ``doc_ids`` and ``lengths``
    for building attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (front, ids) -> concat(front, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return their sequence ids and offsets. Ties go to the earliest sequence."""
    if len(lengths) and lengths.max() > config.longest_piece:
        raise ValueError(
            f"A piece of {lengths.max()} tokens fits no sequence; the limit is {config.longest_piece}"
        )
    capacity = config.capacity
    scale = np.array(config.weights) / capacity.astype(float) ** 2
    demands = np.stack(
        [lengths, np.ones_like(lengths), attention_cost(lengths)], axis=1
    )
    remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for chunk_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            free = remaining[:, candidates]
            costs = (
                scale @ (free - demand[:, None]) ** 2.0
                if config.rule == "norm"
                else (scale * demand) @ free
            )
            best = candidates[costs.argmin()]
        else:
            best = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[chunk_idx], offsets[chunk_idx] = (
            best,
            capacity[0] - remaining[0, best],
        )
        remaining[:, best] -= demand
    return sequence_ids, offsets
