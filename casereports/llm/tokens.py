"""Exact token ids of whole texts, fast enough for a corpus.

A byte-level BPE file is loaded as ranked byte strings, which a leaner library
encodes several times faster. Such a vocabulary never merges across the space
before a word, so for counts a text can be cut there and each distinct word is
encoded once. Texts with added tokens or with characters that Unicode versions
class differently, and vocabularies of other kinds, go through the tokenizers
library itself; the result is the same either way.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that all Unicode versions in use put into the same class of the split pattern.
_SETTLED = re.compile("[\\u0000-\\u0557\\u2000-\\u208e\\u20a0-\\ua7cd\\uac00-\\ud7a3]*")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _word_encoding(spec: dict) -> tiktoken.Encoding | None:
    """The vocabulary as ranked byte strings; None if the file asks for anything else."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = not (spec.get("normalizer") or spec.get("post_processor") or before.get("add_prefix_space"))
    if not (plain and before.get("type") == "ByteLevel" and before.get("use_regex", True) and model["type"] == "BPE"):
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if model.get("dropout") or model.get("ignore_merges") or merged != sorted(merged):
        return None
    code, added = _byte_characters(), {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(code.__getitem__, t)): i for t, i in vocab.items() if t not in added}
    return tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class _NotByWord(Exception):
    """A piece of text whose tokens depend on what stands beside it."""


class _WordCounts(dict):
    """The number of tokens of each word after a space; holds ``limit`` words at most."""

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> int:
        if not word or word[0].isspace():
            raise _NotByWord
        if len(self) >= self.limit:
            self.clear()
        count = self[word] = len(self.encode(" " + word))
        return count


class TextEncoder:
    """Token ids and token counts of texts, without special tokens at their ends.

    The strings of added tokens inside a text become those tokens, as the
    library does by default. Nothing is truncated or padded.
    """

    def __init__(self, path: str, limit: int = 600_000):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.words = _word_encoding(spec)
        if self.words is not None:
            self.word_counts = _WordCounts(self.words.encode_ordinary, limit)

    def _is_settled(self, text: str) -> bool:
        if self.words is None or any(a in text for a in self.added):
            return False
        try:
            text.encode("latin-1")  # by far the fastest test, and enough for most texts
            return True
        except UnicodeEncodeError:
            return _SETTLED.fullmatch(text) is not None

    def ids(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers in the machine's order, little-endian on all common ones."""
        if not self._is_settled(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.words.encode_ordinary(text)).tobytes()

    def count(self, text: str) -> int:
        """The number of ids; each distinct word is encoded once and then looked up."""
        if not self._is_settled(text):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        try:
            return len(self.words.encode_ordinary(first)) + sum(map(self.word_counts.__getitem__, rest))
        except _NotByWord:
            return len(self.words.encode_ordinary(text))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for a vocabulary file."""
    return TextEncoder(path)


def vocabulary_path(tokenizer_path: str | None) -> str:
    """``tokenizer_path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
