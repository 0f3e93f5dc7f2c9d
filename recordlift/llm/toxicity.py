"""Score texts for toxicity with a weighted lexicon, and extend the lexicon from labelled examples."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlift.llm.lexicon import TextNormalizer, Lexicon, LexiconMatcher
from recordlift.llm.texts import min_hashes, split_words, make_text_udf, sanitize_text
from recordlift.operators.keyed import deduplicate_rows
from recordlift.storage import materialize, scratch_scope

STEM_LENGTHS = range(3, 9)
MIN_DOCUMENT_FREQUENCY = 3
MINHASH_BANDS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for lexicon training.

    Training samples at most ``max_examples`` documents per label by id hash and learns at most ``max_terms`` terms.
    These limits bound all data that is broadcast or collected.

    A term's lift is the ratio of its frequency in toxic texts to that in clean texts. A term needs a lift of at least
    ``full_lift`` to be learned. Its weight rises from 0 to 1 as the lift's lower confidence bound, at ``caution``
    standard errors, goes from ``min_lift`` to ``full_lift``. The toxicity threshold is ``threshold_share`` times the
    median density of the toxic examples.
    """

    max_examples: int = 25_000
    max_terms: int = 50_000
    min_lift: float = 3.0
    full_lift: float = 12.0
    caution: float = 2.5
    threshold_share: float = 0.4


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Score the full text, returning a struct of ``matches``, their ``density`` and a ``score`` from 0 to 1.

    The score increases with density and is 0.5 at the lexicon's threshold. Null or empty text scores 0.
    """

    def build_scorer() -> Callable[[pa.Array], pa.Array]:
        matcher = LexiconMatcher(lexicon)

        def score_batch(texts: pa.Array) -> pa.Array:
            weights, match_counts, word_counts = map(
                np.array, zip(*map(matcher.weigh, texts.to_pylist()))
            )
            densities = weights / np.maximum(word_counts + lexicon.length_prior, 1)
            scores = densities / (densities + lexicon.threshold)
            return pa.StructArray.from_arrays(
                [match_counts, densities, scores], ["matches", "density", "score"]
            )

        return score_batch

    return make_text_udf(
        build_scorer, "struct<matches bigint, density double, score double>"
    )(text)


def score_documents(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5) and ``matches`` per row, including duplicates."""
    scored = documents.select("doc_id", toxicity("text", lexicon).alias("found"))
    return scored.selectExpr(
        "doc_id", "found.score", "int(found.score >= 0.5) AS predicted", "found.matches"
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the rows whose ``text`` scores below 0.5, preserving all columns."""
    return documents.where(toxicity("text", lexicon)["score"] < 0.5)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    config: TrainingConfig = TrainingConfig(),
) -> Lexicon:
    """Extend the ``base`` lexicon with words and stems that predict ``toxic`` = 1, and calibrate its threshold.

    Label rows with a null or a value other than 0 or 1 are ignored, documents with conflicting labels count as toxic,
    and rows are deduplicated. No terms are learned unless both classes have examples. ``documents`` is scanned once.
    """
    with scratch_scope(documents.sparkSession):
        sample = materialize(
            _sample_per_label(documents, labels, config.max_examples), "sample"
        )
        examples = sample.join(
            F.broadcast(materialize(_deduplicate_examples(sample), "originals")),
            "doc_id",
            "semi",
        )
        weights = dict(base.weights)
        for term, weight in _learn_terms(examples, config).take(config.max_terms):
            weights[term] = max(weight, weights.get(term, 0.0))
        lexicon = replace(base, weights=weights)
        median_density = (
            examples.where("toxic = 1")
            .agg(F.median(toxicity("text", lexicon)["density"]))
            .first()[0]
        )
    return (
        replace(lexicon, threshold=median_density * config.threshold_share)
        if median_density
        else lexicon
    )


def _sample_per_label(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` documents per label, returning ``doc_id``, ``toxic`` and ``text``."""
    valid_labels = (
        labels.selectExpr("doc_id", "try_cast(toxic AS int) AS toxic")
        .dropna()
        .where("toxic IN (0, 1)")
    )
    deduped = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        deduped.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
        for label in (0, 1)
    )
    sampled_labels = F.broadcast(
        clean.limit(max_examples).union(toxic.limit(max_examples))
    )
    return deduplicate_rows(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id"), "doc_id"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the lowest id among examples that share a label and a MinHash band, so near-duplicates count once."""
    bands = make_text_udf(lambda: _minhash_bands, "array<bigint>")("text")
    signatures = examples.select("doc_id", "toxic", bands.alias("bands"))
    for band in range(MINHASH_BANDS):
        buckets = signatures.groupBy("toxic", F.col("bands")[band].alias("band"))
        signatures = buckets.agg(
            F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands")
        )
    return signatures.select("doc_id")


def _minhash_bands(texts: pa.Array) -> pa.Array:
    """Compute bands of two MinHash values from each text's three-word shingles, or its words if it is shorter."""
    signatures = min_hashes(split_words(texts), len(texts), 3, 2 * MINHASH_BANDS)
    return pa.array(
        (signatures[::2] ^ signatures[1::2]).T.tolist(), pa.list_(pa.int64())
    )


def _learn_terms(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return ``term`` and ``weight`` for words and stems that predict toxicity, by descending toxic frequency."""
    texts = examples.select(sanitize_text("text").alias("text"), "toxic")
    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "word string, clean bigint, toxic bigint"
    )
    sums = [F.sum(label).alias(label) for label in ("clean", "toxic")]
    word_counts = materialize(partial_counts.groupBy("word").agg(*sums), "words")
    total_clean, total_toxic = word_counts.agg(*sums).first()

    stems = [
        F.expr(f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)")
        for length in STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", F.explode(F.array("word", *stems))).where(
        "term IS NOT NULL"
    )
    terms = terms.groupBy("term").agg(
        *sums, F.count_if(F.col("toxic") > 0).alias("endings")
    )
    candidates = terms.where(
        f"IF(endswith(term, '*'), endings, toxic) >= {MIN_DOCUMENT_FREQUENCY}"
    )

    toxic = F.col("toxic")
    clean = F.col("clean")
    z = config.caution
    class_ratio = (total_clean or 0) / (total_toxic or 1)
    # Wilson score lower bound on the proportion of a term's occurrences that are in toxic documents.
    wilson_bound = (
        toxic + z * z / 2 - z * F.sqrt(toxic * clean / (toxic + clean) + z * z / 4)
    ) / (toxic + clean + z * z)
    lift_bound = wilson_bound / (1 - wilson_bound) * class_ratio
    selected = candidates.where(
        (toxic * class_ratio >= clean * config.full_lift)
        & (lift_bound > config.min_lift)
    )
    weight = F.least(
        F.log(config.full_lift / config.min_lift, lift_bound / config.min_lift),
        F.lit(1.0),
    )
    return selected.orderBy(F.desc("toxic"), "term").select(
        "term", weight.alias("weight")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the clean and toxic document frequencies of each normalized word, per batch."""
    normalize = TextNormalizer()
    for batch in batches:
        clean, toxic = Counter(), Counter()
        for text, is_toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            (toxic if is_toxic else clean).update(set(normalize(text.as_py()).split()))
        if words := list(clean.keys() | toxic.keys()):
            counts = {
                "clean": [clean.get(word, 0) for word in words],
                "toxic": [toxic.get(word, 0) for word in words],
            }
            yield pa.record_batch({"word": words, **counts})
