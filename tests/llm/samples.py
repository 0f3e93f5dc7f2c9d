"""Small test corpora of synthetic texts, including deliberate edge cases."""

import random
import re
import string

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two Words",
    " padded\twith  all\nkinds\vof\fspace\r",
    "no\u00a0break\u2003em\x1cfile\x85next space",
    "ÀÉÎ İstanbul ΣΟΦΟΣ \u212aelvin straße",
    "漢字 かな 😀 𒀀𒀀 \x00 \ufffd",
    "<s> </s> <|endoftext|> [INST] \\ ▁ '' 's",
    "same line\nsame line\n\n \nsame line\r\nother",
    "x" * 30_000,
    "again and " * 40_000,
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """
    key document copies place id fingerprint component_id size origin shard taken quota target found score
    toxic assessment kept words present rules base numbered host path shape unwanted template purity length ids piece
    offset document_row dimensions position block rank section segment n_tokens col rows goes cut documents""".split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def prose(
    seed,
    words=120,
    common=("the", "of", "and", "to", "a", "in", "is", "it"),
    letters="aehinorst",
):
    """Generate sentences of random words mixed with the stop words in ``common``."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(common)
            if rng.random() < 0.4
            else "".join(rng.choices(letters, k=rng.randint(4, 8)))
        )
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def documents(spark, texts):
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.select(
        "*",
        *[F.lit("extra").alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]],
    )
