"""Pipeline that turns raw documents into packed training sequences using the ``recordlift.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
input table directory. Every stage except the last returns rows from ``docs`` with the schema unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordlift.llm import jobs, mixing, quality, simhash, toxicity
from recordlift.storage import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the ``labels`` table."""
    return toxicity.drop_toxic(
        docs, jobs.train_lexicon(docs, jobs.read_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are very short, are repetitive, or diverge from every language in the corpus."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mixing.mix_documents(docs, jobs.TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including upsampled copies, into sequences."""
    return jobs.build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing layout.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir``, so losing an executor never
    recomputes an earlier stage. Only the final stage's table is retained.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    with scratch_scope(spark, keep_last=True):
        for name, stage in STAGES:
            with scratch_scope(spark, keep_last=True):
                docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
