"""Locate ``tokenizers`` files and use them to encode text as token ids."""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers

# Pre-tokenization pattern for byte-level BPE, which also splits a whitespace run before its last character when a word
# follows. That rule is applied separately: without a lookahead, this pattern is faster and safe for any input length.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BEFORE_LAST_SPACE = re.compile(f"[{_SPACE}](?=[{_SPACE}][^{_SPACE}])")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the TOKENIZER_DIR environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """Encoder that produces the same ids as ``tokenizers`` with ``add_special_tokens=False``.

    The file is read at construction and serialized with the instance, so executors need no local copy. Plain
    byte-level BPE models use ``tiktoken``, which applies the same merges several times faster.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _build_merge_ranks(config) if _is_plain_byte_bpe(config) else None
        self._fast = self._general = None

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as an array of uint32 token ids."""
        if self._ranks is None or any(token in text for token in self._added):
            return self._encode_general(text)
        if self._fast is None:
            self._fast = tiktoken.Encoding(
                "bpe",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        offsets = [
            0,
            *(match.end() for match in _BEFORE_LAST_SPACE.finditer(text)),
            len(text),
        ]
        chunks = (text[start:end] for start, end in pairwise(offsets))
        return np.concatenate(
            [
                self._fast.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )

    def _encode_general(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = tokenizers.Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard pattern and applies merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    extras = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    extras += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(extras)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merged_ids == sorted(set(merged_ids)) and len(regular_tokens) == 256 + len(
        merged_ids
    )


def _build_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to merge ranks. The file encodes unprintable bytes as code points starting at U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, start=0x100))
    added_tokens = {token["content"] for token in config["added_tokens"]}
    vocab = config["model"]["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab
        if token not in added_tokens
    }
