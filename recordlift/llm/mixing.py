"""Mix corpus sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Only DataFrame functions are used. Planning scans the texts once to count words. Each window covers either the documents
of one bounded shard or aggregated totals: a few rows per source, or per shard of a single source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordlift.llm.selection import document_key, deduplicate_documents
from recordlift.llm.texts import WORD_PATTERN, sanitize_text
from recordlift.operators.keyed import join_lookup
from recordlift.storage import materialize

_SHARD_KEYS = ("origin", "shard")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing corpus sources.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, the weights are assigned
    round-robin to the sources in code point order, nulls last. The target size of the mix is ``budget`` times the
    corpus word count, and no source or document is sampled more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 16
    shard_documents: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor its budget may be negative"
            )
        if min(self.max_epochs, self.block_words, self.shard_documents) < 1:
            raise ValueError(
                "max_epochs, block_words and shard_documents must be at least 1"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each document (``doc_id``, ``text``, ``source``) across all epochs.

    The budget is split into blocks, which are apportioned first to sources by target and then to each source's shards
    by size. Within a shard, documents are concatenated in seeded random order and repeated for each epoch, and the
    first ``quota`` blocks are selected. At most one document per shard is therefore partially sampled.

    The output columns are ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``shard``, ``quota``
    (the shard's block count) and ``taken``. The result does not depend on partitioning. Null text has zero words, a
    null source is treated as its own source, and rows are deduplicated on id, text and source.
    """
    doc_sizes = _compute_document_sizes(documents)
    plan = _select_blocks(doc_sizes, _compute_source_quotas(doc_sizes, config), config)
    return plan.select(
        "key",
        "key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "shard",
        "quota",
        "taken",
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed corpus, emitting each document with all its columns once per time ``plan_mix`` samples it.

    Documents are never split. The document in which a shard's last block ends is included if at least half of it is
    sampled. Documents with no words are dropped.

    Documents up to that cutoff get one more copy than the rest of the shard. The texts therefore only need to be joined
    to lookup tables with one row per source and per shard, rather than per document, which avoids shuffling them as
    long as those tables are small enough for Spark to broadcast.
    """
    doc_sizes = _compute_document_sizes(documents)
    sources = _compute_source_quotas(doc_sizes, config)
    cutoff = F.expr("max(struct(int(round(taken / size)) AS copies, place)) AS cut")
    cutoffs = materialize(
        _select_blocks(doc_sizes, sources, config)
        .where("size > 0")
        .groupBy(*_SHARD_KEYS)
        .agg(cutoff),
        "cuts",
    )

    deduplicated = deduplicate_documents(
        documents.where(sanitize_text("text").rlike(WORD_PATTERN)),
        document_key("source"),
        doc_sizes,
    )
    sharded = _assign_shards(
        deduplicated.withColumn("origin", _null_safe_source_key("document.source")),
        sources,
        config,
    )
    repeated = join_lookup(sharded, cutoffs, _SHARD_KEYS).selectExpr(
        "document", "explode(array_repeat(0, cut.copies - int(place > cut.place)))"
    )
    return repeated.select("document.*")


def apportion_sainte_lague(
    parties: DataFrame,
    group_cols: Sequence[str],
    party_col: str,
    votes_col: str,
    seats_col: str,
    output_col: str,
) -> DataFrame:
    """Allocate each group's seats to the highest Sainte-Laguë quotients, ``votes / (2 * seats_won + 1)``.

    Groups are defined by ``group_cols``, and each party's seat count is added as ``output_col``. Ties are broken by
    ascending ``party_col``, and parties with no votes get no seats.

    With ``n`` parties, each party's allocation is its rounded share of some total within ``n / 2`` of the seat count.
    This bound fixes all but a few seats per party, so only the quotients for those seats are ranked, regardless of the
    total number of seats.
    """
    group_window = Window.partitionBy(*group_cols)
    vote_share = F.coalesce(
        F.try_divide(F.col(votes_col), F.sum(votes_col).over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2
    with_bounds = parties.withColumns(
        {
            "_settled": F.greatest(
                F.floor(vote_share * (F.col(seats_col) - margin) - 0.5), F.lit(0)
            ),
            "_most": F.ceil(vote_share * (F.col(seats_col) + margin) + 0.5),
        }
    )
    with_remaining_seats = with_bounds.withColumn(
        "_open", F.col(seats_col) - F.sum("_settled").over(group_window)
    )
    candidates = with_remaining_seats.withColumn(
        "_won", F.explode(F.sequence("_settled", "_most"))
    )
    rank = F.row_number().over(
        group_window.orderBy(
            F.desc(F.col(votes_col) / (2 * F.col("_won") + 1)), party_col, "_won"
        )
    )
    ranked = candidates.withColumn(
        "_wins", (rank <= F.col("_open")) & (F.col(votes_col) > 0)
    )
    return ranked.groupBy(*parties.columns).agg(
        (F.max("_settled") + F.count_if("_wins")).alias(output_col)
    )


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize one row per ``key`` with its ``origin``, word count (``size``) and input row count (``rows``)."""
    word_count = F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN)).cast(
        "bigint"
    )
    group_cols = (
        document_key("source").alias("key"),
        _null_safe_source_key("source").alias("origin"),
        word_count.alias("size"),
    )
    return materialize(
        documents.groupBy(*group_cols).agg(F.count("*").alias("rows")), "sizes"
    )


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("source"))


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Materialize one row per ``origin`` with its totals, ``target`` and block allocation (``source_quota``)."""
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = _with_targets(totals, config)
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / config.block_words
    ).cast("bigint")
    sources = apportion_sainte_lague(
        targets.withColumn("blocks", total_blocks),
        [],
        "origin",
        "target",
        "blocks",
        "source_quota",
    )
    return materialize(sources, "sources")


def _assign_shards(
    keyed_docs: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Join source stats on ``origin``, and derive ``shard`` and a sort key (``place``) from a seeded ``key`` hash."""
    key_hash = F.xxhash64(F.lit(config.seed), "key")
    shard = F.pmod(key_hash, F.ceil(F.col("documents") / config.shard_documents))
    sort_key = F.struct(key_hash.alias("draw"), "key")
    return join_lookup(keyed_docs, sources, ["origin"]).withColumns(
        {"shard": shard, "place": sort_key}
    )


def _select_blocks(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign documents to shards, and add each shard's ``quota`` and each document's sampled word count (``taken``)."""
    sharded = _assign_shards(doc_sizes, sources, config)
    shard_sizes = sharded.groupBy(*_SHARD_KEYS, "source_quota").agg(
        F.sum("size").alias("shard_size")
    )
    quotas = apportion_sainte_lague(
        shard_sizes, ["origin"], "shard", "shard_size", "source_quota", "quota"
    ).drop("source_quota")

    shard_window = (
        Window.partitionBy(*_SHARD_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = sharded.withColumn(
        "start", F.sum("size").over(shard_window) - F.col("size")
    )
    budget_sql = (
        f"least(quota * {config.block_words}, shard_size * {config.max_epochs})"
    )
    taken_sql = f"size * ({budget_sql} div shard_size) + least(size, greatest({budget_sql} % shard_size - start, 0))"
    return with_offsets.join(quotas, list(_SHARD_KEYS)).withColumn(
        "taken", F.expr(f"IF(size > 0, {taken_sql}, 0)")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity to the others (water-filling).

    Sources saturate in order of capacity per unit weight. For each source, assuming that all earlier ones are saturated
    gives a candidate rate, in words per unit weight, for the rest. No candidate exceeds the true rate and one equals
    it, so the maximum is used.
    """
    capacity = F.col("source_size") * config.max_epochs
    weighted = sources.withColumn(
        "weight", _source_weight(F.col("origin.source"), config.weights)
    )
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(
        F.try_divide(capacity, F.col("weight")).asc_nulls_last(), "origin"
    )
    prior_capacity = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    candidate_rate = F.when(
        F.col("weight") > 0,
        (F.sum("source_size").over(global_window) * config.budget - prior_capacity)
        / remaining_weight,
    )
    with_rates = weighted.withColumn("guess", candidate_rate)
    words_per_weight = F.coalesce(F.max("guess").over(global_window), F.lit(0.0))
    return with_rates.withColumn(
        "target", F.least(capacity.cast("double"), words_per_weight * F.col("weight"))
    ).drop("guess")


def _source_weight(
    source: Column, weights: Mapping[str | None, float] | Sequence[float]
) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*weight_cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )
