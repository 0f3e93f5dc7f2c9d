"""Near-duplicate detection with SimHash (Charikar, 2002), using a meet-in-the-middle Hamming distance search."""

from __future__ import annotations

import json
import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.llm.selection import document_key, deduplicate_documents
from recordlift.llm.texts import make_text_udf
from recordlift.operators.components import connected_components
from recordlift.operators.keyed import join_lookup
from recordlift.storage import materialize, scratch_scope

BITS = 64
HASH_SEED = 42
SHINGLES_PER_VOTE = 1 << 16
VARIANTS_PER_TASK = 6_000_000


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (a signed 64-bit integer) and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    minimum id in the connected component. Null and blank texts get fingerprint 0 and are matched like any other.
    Duplicate rows each get a result. ``component_id`` is null only if every id in the component is null.

    Fingerprints are deduplicated before the search, so a large group of exact duplicates costs no more than one text.
    """
    fingerprints = documents.select(
        F.col(id_column).alias("id"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    with scratch_scope(documents.sparkSession, keep_last=True):
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("id").alias("least")),
            "distinct",
        )
        edges = materialize(link_fingerprints(distinct, max_distance), "links")
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        labelled = distinct.join(components, "fingerprint", "left")
        labelled = labelled.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        component_ids = labelled.groupBy("component").agg(
            F.min("least").alias("component_id")
        )
        groups = materialize(
            join_lookup(labelled, component_ids, ["component"]).select(
                "fingerprint", "component_id"
            ),
            "groups",
        )
    grouped = join_lookup(fingerprints, groups, ["fingerprint"])
    return grouped.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ``doc_id`` (nulls last), preserving all columns.

    Only the keys to drop are joined back, so the texts are not shuffled as long as those keys fit under Spark's
    broadcast threshold.
    """
    keyed = documents.select(document_key().alias("key"), "text")
    with scratch_scope(documents.sparkSession, keep_last=True):
        groups = group_near_duplicates(
            keyed, shingle_words, max_distance, id_column="key"
        )
        key_counts = groups.groupBy("key", F.expr("key != component_id AS goes")).agg(
            F.count("*").alias("rows")
        )
        duplicate_keys = materialize(key_counts.where("goes OR rows > 1"), "surplus")
    deduplicated = deduplicate_documents(
        documents, document_key(), duplicate_keys
    ).join(duplicate_keys.where("goes"), "key", "anti")
    return deduplicated.select("document.*")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint: each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` consecutive words joined by
    spaces, or all the words if there are fewer. Shingles are weighted by frequency.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [
                _compute_fingerprint(text.lower().split(), shingle_words)
                for text in encoded
            ],
            pa.int64(),
        )

    return make_text_udf(lambda: compute_fingerprints, "bigint")(text)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Each fingerprint emits its Hamming ball: all variants within ``h = max_distance // 2`` bits. Two fingerprints up to
    ``2h`` apart share a variant, so shuffling by variant co-locates them. An odd distance needs one extra bit flip on
    one side. Of ``2h + 1`` differing bits, one fingerprint has at least ``h + 1`` set, and clearing that many lands in
    the other's ball. At distance 3, a fingerprint emits the 65 variants in its ball and about 500 extra ones.

    Every fingerprint that emits a variant is within ``max_distance`` of each fingerprint whose ball contains it. Edges
    therefore go only to the smallest of those (the hub), which gives the same connected components as all pairs would.
    No variant becomes a hot key, since only fingerprints within ``h + 1`` bits of it can emit it.
    """
    radius, is_odd = divmod(max_distance, 2)
    ball_masks = [
        mask for num_bits in range(radius + 1) for mask in _bit_masks(num_bits)
    ]
    extra_masks = _bit_masks(radius + 1) if is_odd else []
    estimated_variants = fingerprints.count() * (
        len(ball_masks) + len(extra_masks) / 2 ** (radius + 1)
    )
    num_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_variants / VARIANTS_PER_TASK),
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )

    def generate_variants(masks: list[int]) -> DataFrame:
        exploded = repartitioned.withColumn(
            "mask", F.explode(F.from_json(F.lit(json.dumps(masks)), "array<bigint>"))
        )
        filtered = exploded.where(
            f"(fingerprint & mask) = mask OR bit_count(mask) <= {radius}"
        )
        return filtered.selectExpr(
            "fingerprint ^ mask AS variant", "fingerprint"
        ).repartition(num_partitions, "variant")

    hubs = (
        generate_variants(ball_masks)
        .groupBy("variant")
        .agg(F.min("fingerprint").alias("hub"))
    )
    # ``num_partitions`` is sized so each partition's hubs fit in memory; a hash join avoids sorting the larger side.
    candidates = generate_variants(ball_masks + extra_masks).join(
        hubs.hint("shuffle_hash"), "variant"
    )
    distance = F.expr("bit_count(fingerprint ^ hub)")
    in_ball = F.expr(f"bit_count(fingerprint ^ variant) <= {radius}")
    # A match on a variant outside the ball is redundant unless the pair is too far apart for their balls to overlap.
    verified = candidates.where(
        distance.between(1, max_distance) & (in_ball | (distance == max_distance))
    )
    return verified.selectExpr(
        "least(fingerprint, hub) AS a", "greatest(fingerprint, hub) AS b"
    ).distinct()


def _bit_masks(num_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly ``num_bits`` bits set."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << (BITS - 1))]
    return [sum(set_bits) for set_bits in combinations(bit_values, num_bits)]


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
