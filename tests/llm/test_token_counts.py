import struct

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from recordlift.llm import jobs
from recordlift.llm.token_counts import (
    SinglePrecisionCounter,
    UnigramCounter,
    count_tokens,
)
from recordlift.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import get_query_plan, rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def encoded_length():
    """Return a function that counts a text's tokens with the ``tokenizers`` unigram encoder."""
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE))
    )
    vocabulary = [
        (
            (
                f"\ue000{piece_id}"
                if processor.is_control(piece_id)
                else processor.id_to_piece(piece_id)
            ),
            processor.get_score(piece_id),
        )
        for piece_id in range(len(processor))
    ]
    unigram = tokenizers.Tokenizer(
        tokenizers.models.Unigram(vocabulary, processor.unk_id(), True)
    )
    return lambda text: len(unigram.encode(processor.normalize(text or "")))


def build_sentencepiece_model(scores):
    """Serialize the piece scores as a protobuf and load it as a SentencePiece unigram model."""

    def serialize_piece(piece, score, piece_type):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    proto = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


# With so few distinct scores, most texts have several optimal segmentations of different lengths.
@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab▁c", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("aabb cé", max_size=90),
)
def test_tie_breaking_and_unknown_characters_match_sentencepiece(scores, text):
    model = build_sentencepiece_model(scores)
    assert UnigramCounter(scores, byte_fallback=False).count(
        model.normalize(text)
    ) == len(model.encode(text))


# Sums of the small scores tie in exact arithmetic, so rounding picks the path. The large score triggers score resets.
@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab▁c", min_size=1, max_size=4),
        st.sampled_from([-0.1, -0.2, -0.3, -4e4]),
        min_size=1,
    ),
    st.text("aabb cé", max_size=200),
)
def test_single_precision_rounding_matches_sentencepiece(scores, text):
    model = build_sentencepiece_model(scores)
    float32_scores = {
        piece: model.get_score(model.piece_to_id(piece)) for piece in scores
    }
    counter = SinglePrecisionCounter(float32_scores, byte_fallback=False)
    assert counter.count(model.normalize(text)) == len(model.encode(text))


def test_single_precision_counts_match_sentencepiece_unigram_encoder(spark, corpus):
    path = resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE)
    # The appended protobuf field sets the model type to unigram.
    unigram = sentencepiece.SentencePieceProcessor(
        model_proto=path.read_bytes() + b"\x12\x02\x18\x01"
    )
    texts = [*EDGE_CASE_TEXTS, *(row.text for row in corpus)]
    counts_df = count_tokens(documents(spark, texts), path, single_precision=True)
    assert dict(counts_df.collect()) == {
        doc_id: len(unigram.encode(text or "")) for doc_id, text in enumerate(texts)
    }


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"abc": -2.0, "d": -1.0, "a": -1.0, "b": -1.0, "cd": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_token_counts_match_encoded_lengths(spark, corpus_dir, corpus, encoded_length):
    counts_df = jobs.unigram_token_counts(spark, corpus_dir)
    assert dict(counts_df.collect()) == {
        row.doc_id: encoded_length(row.text) for row in corpus
    }
    assert "Exchange" not in get_query_plan(counts_df)


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(
    spark, encoded_length
):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    expected = [
        (doc_id, encoded_length(text)) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows(
        count_tokens(df.union(df), resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE))
    ) == sorted(expected * 2, key=repr)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, encoded_length):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert rows(
        count_tokens(malformed_df, resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE))
    ) == [(1, encoded_length("a\ufffdb"))]


def test_empty_table(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(jobs.SENTENCEPIECE_FILE)
        ).collect()
        == []
    )
