"""Text processing helpers for the JVM and Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Workers process Arrow batches in slices of about this size, as intermediate arrays are many times larger.
SLICE_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def make_text_udf(
    init_fn: Callable[[], Callable[..., pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and any extra columns.

    ``init_fn`` runs once per task, for example to load a model. It returns a function that maps Arrow arrays to an
    array of results. That function receives slices of bounded size with no null texts.
    """

    @F.arrow_udf(return_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = init_fn()
        for batch in batches:
            parts = text_slices(batch.field(0))
            yield pa.concat_arrays(
                [process_slice(*batch[part].flatten()) for part in parts]
            )

    return lambda text, *extra_columns: compute(
        F.struct(sanitize_text(text), *extra_columns)
    )


def text_slices(texts: pa.Array) -> list[slice]:
    """Split an array of texts into slices of at most ``SLICE_BYTES``, not counting each slice's first text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(tokens).filter(is_word)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), rows.to_numpy()
    )


def window_hashes(
    values: np.ndarray, rows: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit hash of each sliding window of ``window_size`` values within a single row."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes = fibonacci_hash(
            hashes + values[offset : offset + num_windows].astype(np.uint64)
        )
    starts = np.flatnonzero(rows[:num_windows] == rows[window_size - 1 :])
    return starts, hashes[starts]


def min_hashes(
    words: TokenizedTexts, num_texts: int, shingle_words: int, num_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures over shingles of ``shingle_words`` words, with shape ``(num_hashes, num_texts)``.

    Shorter texts fall back to unigrams. Exact duplicates share all signature values, and near duplicates share most.
    """
    vocabulary, codes, rows = words
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.cast(pa.binary()).to_pylist()), np.uint64
    )[codes]
    starts, shingle_hashes = window_hashes(word_hashes, rows, shingle_words)
    is_short = np.bincount(rows, minlength=num_texts)[rows] < shingle_words
    text_idx = np.concatenate([rows[starts], rows[is_short]])
    hashes = np.concatenate([shingle_hashes, word_hashes[is_short]])
    signatures = np.full((num_hashes, num_texts), np.iinfo(np.uint64).max, np.uint64)
    for minima in signatures:
        hashes = fibonacci_hash(hashes)
        np.minimum.at(minima, text_idx, hashes)
    return signatures.view(np.int64)


def fibonacci_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using golden-ratio multiplication and an xorshift."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
