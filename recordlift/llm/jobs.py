"""Predefined jobs that run each corpus operator on a full table with production settings.

Each job is a function of ``(spark, data_dir)``. Input tables are read from ``<data_dir>/<name>.parquet``:

* ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) and, for a subset, ``labels`` (``doc_id``, ``toxic``)
* ``pages`` (``page_id``, ``url``, ``html``)
* ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``)
* ``embeddings`` (``vec_id``, ``embedding``)

Jobs that tokenize text load their vocabulary files from ``tokenizer_dir``, which defaults to TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlift.llm import (
    chat,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    token_counts,
    toxicity,
)
from recordlift.llm.lexicon import Lexicon
from recordlift.llm.tokenizer import Tokenizer, resolve_tokenizer_path
from recordlift.llm.url_templates import UrlRule, classify_urls
from recordlift.session import configure

BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 0

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
# Keywords that indicate gambling, pharmacy or advertising spam.
SPAM_WORDS = r"(?i)\b(casinos?|jackpots?|poker|bets|betting|viagra|pills|payday.loans?|ads?.track(er|ing)?|adserver)\b"

TRAINING_MIX = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
SEARCH_RELAXATION = 4.0

# Hold out 20% of the documents; their labels are never used for training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to its host's path templates.

    Templates are learned from fetched pages, which are labeled as spam if their HTML contains a spam keyword. An
    isolated keyword on a legitimate site therefore blocks nothing, while pages on a spam site are blocked even if they
    contain no keyword or have not been fetched yet.
    """
    return classify_urls(
        read_table(spark, data_dir, "pages"), F.col("html").rlike(SPAM_WORDS), URL_RULES
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition metrics, distances from its language, and keep decision."""
    return quality.assess_documents(read_table(spark, data_dir, "documents"))


def formatted_chats(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format all conversations as text with loss masks, attachments and token counts."""
    return format_plain_chats(
        read_table(spark, data_dir, "conversations"), tokenizer_dir
    )


def format_plain_chats(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversation turns that have a plain ``text`` column. Media links are converted to attachments, except in
    assistant turns."""
    parts = chat.text_to_parts(
        "text", with_links=~F.col("role").eqNullSafe("assistant")
    )
    turns = conversations.select("conv_id", "turn", "role", parts.alias("parts"))
    return chat.format_conversations(
        turns, Tokenizer(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, ``predicted`` label, and whether it was ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score_documents(
        documents, train_lexicon(documents, read_table(spark, data_dir, "labels"))
    )
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted", "matches"
    )


def train_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Train a lexicon on the labeled documents, excluding the holdout set."""
    return toxicity.learn_lexicon(documents, labels.where(f"NOT {HOLDOUT_CONDITION}"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.where("vec_id % 100 = 0"),
        10,
        SEARCH_RELAXATION,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under ``TRAINING_MIX``, its size, and its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard", "quota"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using unigram segmentation with the SentencePiece vocabulary."""
    vocabulary_path = resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary_path
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return each chunk's position, with a checksum that lets data loaders verify its token ids."""
    chunks = packing.chunk_documents(
        documents,
        Tokenizer(resolve_tokenizer_path(BPE_FILE, tokenizer_dir)),
        END_OF_DOCUMENT,
    )
    packed = packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "document_row",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and rights statements detected in each document, with their positions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash of three-word shingles and its near-duplicate group.

    Groups are formed by linking fingerprints within a Hamming distance of 3.
    """
    groups = simhash.group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
