"""Byte-level BPE: texts to token ids and back, by queries over token positions.

Each task hands its texts to an embedded DuckDB. A recursive query holds one row for
every token position of each distinct word, joins neighbours with the table of
merges, and contracts each word's leftmost pair of the lowest rank until no pair can
be merged. A document's ids are those of its words in order; decoding joins ids with
the vocabulary and strings the bytes together in the order of their positions.

A vocabulary is a file of base64 byte strings with their ranks, one per line. A rank
is also the id of its byte string, as in the tiktoken library.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.sources.tables import read_table

# Contractions, then letters, numbers or signs with the space before them, then white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^\s[L][N]]+|\s+(?!\S)|\s+"""
_LONG_WORD = 64  # bytes from which a word contracts all equal pairs at a time
_WORDS = 600_000  # encoded words that a worker keeps
_BATCH_CHARS = 4 << 20  # text that goes into one query

_CONTRACT_WORDS = """
WITH RECURSIVE tokens(word, pos, token) USING KEY (word, pos) AS (
    SELECT word, pos, token FROM bytes_of_words
  UNION ALL
    SELECT word, pos, CASE WHEN pos = spot THEN made WHEN pos != gone THEN token END
    FROM tokens JOIN (
        SELECT word, (first // 4294967296)::INT AS made, (first % 4294967296)::INT AS spot, gone
        FROM (SELECT word, min(rank * 4294967296 + pos) AS first, arg_min(next_pos, rank * 4294967296 + pos) AS gone
              FROM (SELECT word, pos, token, lead(token) OVER by_pos AS next_token, lead(pos) OVER by_pos AS next_pos
                    FROM tokens WHERE token IS NOT NULL WINDOW by_pos AS (PARTITION BY word ORDER BY pos))
              JOIN merges ON lhs = token AND rhs = next_token
              GROUP BY word)) USING (word)
    WHERE token IS NOT NULL)
SELECT word, list(token ORDER BY pos) AS ids FROM tokens WHERE token IS NOT NULL GROUP BY word"""

# The same for long words. All pairs of the lowest rank are contracted in one step, unless their
# result could be part of a merge of lower rank. In a run of equal tokens every second pair counts.
_CONTRACT_LONG_WORDS = """
WITH RECURSIVE tokens(word, pos, token) USING KEY (word, pos) AS (
    SELECT word, pos, token FROM bytes_of_words
  UNION ALL
    SELECT word, pos, CASE WHEN merged THEN made WHEN NOT gone THEN token END
    FROM (SELECT *, coalesce(lag(merged) OVER (PARTITION BY word ORDER BY pos), false) AS gone
          FROM (SELECT *, coalesce(rank = made AND (pos = spot OR (is_final AND (token != next_token OR (n - run) % 2 = 0))), false) AS merged
                FROM (SELECT *, min(rank) OVER same_word AS made, arg_min(pos, rank * 4294967296 + pos) OVER same_word AS spot
                      FROM (SELECT *, max(CASE WHEN token IS DISTINCT FROM previous THEN n END)
                                        OVER (PARTITION BY word ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run
                            FROM (SELECT word, pos, token, lead(token) OVER by_pos AS next_token, lag(token) OVER by_pos AS previous,
                                         row_number() OVER by_pos AS n
                                  FROM tokens WHERE token IS NOT NULL WINDOW by_pos AS (PARTITION BY word ORDER BY pos)))
                      LEFT JOIN merges ON lhs = token AND rhs = next_token
                      WINDOW same_word AS (PARTITION BY word)))
          WHERE made IS NOT NULL))
SELECT word, list(token ORDER BY pos) AS ids FROM tokens WHERE token IS NOT NULL GROUP BY word"""


def _ranges(characters: set[str]) -> str:
    """The characters as ranges of a regex class."""
    codes = np.array(sorted(map(ord, characters)))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1) if len(codes) else []
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


@functools.lru_cache(maxsize=1)
def split_pattern() -> regex.Pattern:
    """The pattern that cuts a text into words, with letters and numbers as the tiktoken library knows them.

    Unicode versions differ in which characters are assigned, and so do libraries.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    pattern = _SPLIT
    for name, kind in (("[L]", r"\p{L}"), ("[N]", r"\p{N}")):
        finder = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        theirs, ours = set(finder.decode(finder.encode_ordinary(every))), set(regex.findall(kind, every))
        known = f"[{kind}{_ranges(theirs - ours)}]"
        pattern = pattern.replace(name, f"[{known}--[{_ranges(ours - theirs)}]]" if ours - theirs else known)
    return regex.compile(pattern, regex.V1)


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a vocabulary file with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.database = duckdb.connect(config={"threads": 1})
        merges = [(left, right, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                  if (left := self.ranks.get(token[:i])) is not None and (right := self.ranks.get(token[i:])) is not None]
        lowest: dict[int, int] = {}
        for left, right, rank in merges:
            for part in (left, right):
                lowest[part] = min(rank, lowest.get(part, rank))
        self._store("merges", {"lhs": pa.array([m[0] for m in merges], pa.int32()), "rhs": pa.array([m[1] for m in merges], pa.int32()),
                               "rank": pa.array([m[2] for m in merges], pa.int64()),
                               "is_final": [lowest.get(rank, rank) >= rank for _, _, rank in merges]})
        # A byte is held as the character of its number, since texts must be valid and parts of characters are not.
        self._store("vocabulary", {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in self.ranks]})
        self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.lengths[list(self.ranks.values())] = [len(t) for t in self.ranks]
        self._forget()

    def _store(self, name: str, columns: dict) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self._store("encoded", {"word": pa.array([], pa.int32()), "ids": pa.array([], pa.list_(pa.int32()))})

    def _learn(self, words: list[str], first: int) -> None:
        """Encode words that are new, numbered from ``first`` on."""
        raw = [w.encode() for w in words]
        numbers = np.arange(first, first + len(raw), dtype=np.int32)
        sizes = np.array([len(b) for b in raw])
        known = np.array([self.ranks.get(b, -1) for b in raw], np.int32)
        whole = np.flatnonzero(known >= 0)  # a word that is a token is never taken apart
        tokens = pa.ListArray.from_arrays(pa.array(np.arange(len(whole) + 1), pa.int32()), pa.array(known[whole]))
        self.database.register("given", pa.table({"word": numbers[whole], "ids": tokens}))
        self.database.execute("INSERT INTO encoded SELECT * FROM given")
        for some, query in ((sizes < _LONG_WORD, _CONTRACT_WORDS), (sizes >= _LONG_WORD, _CONTRACT_LONG_WORDS)):
            some = np.flatnonzero(some & (known < 0))
            if len(some):
                ends = np.cumsum(sizes[some])
                self.database.register("bytes_of_words", pa.table({
                    "word": np.repeat(numbers[some], sizes[some]),
                    "pos": (np.arange(ends[-1]) - np.repeat(ends - sizes[some], sizes[some])).astype(np.int32),
                    "token": self.single[np.frombuffer(b"".join(raw[i] for i in some), np.uint8)]}))
                self.database.execute("INSERT INTO encoded " + query)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        if len(self.numbers) > _WORDS:
            self._forget()
        first, find, numbers, parts = len(self.numbers), split_pattern().findall, self.numbers, []
        for text in texts:
            words = find(text)
            parts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
        if len(numbers) > first:
            self._learn(list(numbers)[first:], first)
        words = np.concatenate([*parts, np.zeros(0, np.int32)])
        self.database.register("given", pa.table({"word": words, "place": np.arange(len(words))}))
        ids = self.database.sql("SELECT ids FROM given JOIN encoded USING (word) ORDER BY place").to_arrow_table()["ids"].combine_chunks()
        ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
        ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[ends] - ids.offsets[0].as_py(), pa.int32()), ids.flatten())

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        flat = ids.flatten()
        self.database.register("given", pa.table({"id": flat, "place": np.arange(len(flat))}))
        text = self.database.sql("SELECT string_agg(bytes, '' ORDER BY place) FROM given JOIN vocabulary USING (id)").fetchall()[0][0] or ""
        ends = np.concatenate([[0], np.cumsum(self.lengths[flat.to_numpy()])])[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
        data = text.encode("latin-1")
        return [data[a:b] for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of this Python process for a vocabulary file."""
    return BytePairs(path)


def _slices(batches: Iterator[pa.RecordBatch], column: str, size) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices whose rows have a total size of a few megabytes, or into single rows."""
    for batch in batches:
        start, total = 0, 0
        for i, n in enumerate(map(size, batch[column])):
            if i > start and total + n > _BATCH_CHARS:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < batch.num_rows:
            yield batch.slice(start)


def encode_documents(documents: DataFrame, vocabulary: str, with_bytes: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row's whole text, without special tokens.

    A null text counts as an empty one, which has no ids; null and repeated document
    ids are kept as they are. ``with_bytes`` adds ``decoded``, what the ids stand for.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(vocabulary)
        for batch in _slices(batches, "text", lambda text: len(text.as_py() or "")):
            columns = {"doc_id": batch["doc_id"], "ids": coder.encode([text or "" for text in batch["text"].to_pylist()])}
            if with_bytes:
                columns["decoded"] = pa.array(coder.decode(columns["ids"]), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>" + (", decoded binary" if with_bytes else ""))


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and the ``decoded`` bytes of every row's ``ids``; null ids count as none."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(vocabulary)
        for batch in _slices(batches, "ids", lambda ids: 4 * len(ids)):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "decoded": pa.array(coder.decode(batch["ids"]), pa.binary())})

    rows = encoded.select(F.col("doc_id").cast("long"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(decode, "doc_id long, decoded binary")


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to.

    The default vocabulary is the one for many languages in the folder that
    TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_documents(read_table(spark, tables_dir, "documents"), vocabulary, with_bytes=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
