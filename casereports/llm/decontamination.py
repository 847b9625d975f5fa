"""Finds benchmark items inside documents, also with small changes.

If an item of m bytes occurs with at most k edits, the place shares at least
m + 1 - q (k + 1) of the item's q-grams, on diagonals that lie at most k apart.
So q-grams that a text shares with an item are counted in overlapping bands of
diagonals; few places reach that number, and these are verified by alignment.

The benchmark is the query set: it is read in blocks of bounded size, and each
block is compared with all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.sources.tables import read_table

_Q = 8  # bytes at most, so that a q-gram is a 64-bit number
_BLOCK_BYTES = 1 << 22
_PART_BYTES = 1 << 20
#: A-Z in lower case and every white space a space; lengths stay as they are.
_PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     "))
_MATCHES = "doc_id long, item_id long, n_edits long, start long, length long, text_key long"


def edits_allowed(length: int, percent: int) -> int:
    """``percent`` percent of an item's bytes."""
    return length * percent // 100


def gram_size(length: int, percent: int) -> int:
    """The longest q-grams of which an item keeps at least one through all edits it may have."""
    return min(_Q, length // (edits_allowed(length, percent) + 1))


def align(item: bytes, text: bytes, limit: int) -> tuple[int, int, int] | None:
    """The place in ``text`` nearest to ``item``: edits, start and end; None if it takes more than ``limit`` edits."""
    if (at := text.find(item)) >= 0:
        return 0, at, at + len(item)
    # Row i: edits between the item's first i bytes and a text that ends at each place.
    letters = np.frombuffer(text, np.uint8)
    places = np.arange(len(text) + 1)
    edits, starts = np.zeros(len(places), np.int64), places.copy()
    for letter in item:
        step = np.r_[edits[0] + 1, np.minimum(edits[1:] + 1, edits[:-1] + (letters != letter))]
        take = np.r_[False, edits[:-1] + (letters != letter) <= edits[1:] + 1]
        starts = np.where(take, np.r_[0, starts[:-1]], starts)
        # Bytes that only the text has: the best place to the left, plus the distance.
        source = np.minimum.accumulate((step - places) * len(places) + places) % len(places)
        edits, starts = step[source] + places - source, starts[source]
        if edits.min() > limit:
            return None
    end = int(edits.argmin())
    return (int(edits[end]), int(starts[end]), end) if edits[end] <= limit else None


class Items:
    """Benchmark items whose q-grams have one size, and the places of these."""

    def __init__(self, items: list[tuple[int, bytes]], percent: int, size: int = _Q):
        self.size = size
        self.items = [(i, t, edits_allowed(len(t), percent)) for i, t in items]
        grams, which, place = [], [], []
        for n, (_, text, _) in enumerate(self.items):
            own = _grams(text, size)
            grams.append(own)
            which.append(np.full(len(own), n))
            place.append(np.arange(len(own)))
        empty = [np.zeros(0, np.uint64)]
        grams = np.concatenate(grams or empty)
        order = np.argsort(grams, kind="stable")
        self.grams, self.start, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.which, self.place = (np.concatenate(x or empty).astype(np.int64)[order] for x in (which, place))
        self.likely = np.zeros(1 << 22, bool)  # most q-grams of a text are not here and go no further
        self.likely[_short(self.grams)] = True
        self.longest = max((len(t) for _, t, _ in self.items), default=0)
        self.edits = np.array([k for _, _, k in self.items], np.int64)
        self.least = np.array([len(t) + 1 - size * (k + 1) for _, t, k in self.items], np.int64)

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, edits, start and length of every place where an item occurs."""
        joined = b"\0".join(texts) + b"\0" * _Q
        grams = _grams(joined, self.size)
        at = np.flatnonzero(self.likely[_short(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[found] == grams[at]
        at, found = at[hit], found[hit]
        count = self.count[found]
        source = np.arange(count.sum()) + np.repeat(self.start[found] - np.cumsum(count) + count, count)
        item, diagonal = self.which[source], np.repeat(at, count) - self.place[source]
        shift = len(joined) + self.longest  # makes diagonals positive
        bands = 2 * shift + 2
        key, hits = np.unique(item * bands + (diagonal + shift) // (self.edits[item] + 1), return_counts=True)
        # Diagonals at most k apart lie in one band or in two that follow each other.
        after = np.r_[key[1:] == key[:-1] + 1, False] * np.r_[hits[1:], 0]
        enough = hits + after >= self.least[key // bands]
        starts, seen = np.cumsum([0] + [len(t) + 1 for t in texts]), {}
        which, band = np.divmod(key[enough], bands)
        if not len(which):
            return
        limits = self.edits[which]
        left = band * (limits + 1) - shift
        docs = np.clip(np.searchsorted(starts, left + 2 * limits + 1, side="right") - 1, 0, len(texts) - 1)
        # Bands that follow each other, as in a long ruled line, are one region and aligned once.
        first = np.flatnonzero(np.r_[True, (np.diff(which) != 0) | (np.diff(band) != 1) | (np.diff(docs) != 0)])
        last = np.r_[first[1:], len(which)] - 1
        for n, doc, region, wide in zip(which[first].tolist(), docs[first].tolist(), left[first].tolist(), (left[last] - left[first]).tolist()):
            item_id, text, limit = self.items[n]
            begin = max(0, region - limit - int(starts[doc]))
            place = align(text, texts[doc][begin : begin + len(text) + 4 * limit + 2 + wide], limit)
            if place:
                seen.setdefault((doc, n, begin + place[1]), (doc, item_id, place[0], begin + place[1], place[2] - place[1]))
        yield from seen.values()


def _grams(text: bytes, size: int = _Q) -> np.ndarray:
    """The ``size`` bytes from each place on as a number."""
    n = len(text) - size + 1
    grams = np.ndarray((max(n, 0),), "<u8", text + b"\0" * _Q, strides=(1,)).copy()
    return grams if size == _Q else grams & np.uint64((1 << 8 * size) - 1)


def _short(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)).astype(np.int64)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, percent: int = 10) -> DataFrame:
    """One row for each place where a document holds a benchmark item.

    An item matches with up to ``percent`` percent of its bytes inserted, deleted or
    changed; letter case of A-Z and the kind of white space don't count.
    ``start`` and ``length`` are in bytes of the UTF-8 text.

    Null and blank items match nothing; short ones are searched for like any other.
    A text that repeats itself closely around an item, such as a ruled line, counts as
    one place. Documents without text have no matches. Repeated ids are kept apart
    by row: each row that holds an item returns its own matches, with
    ``xxhash64(text)`` as ``text_key``.
    """
    spark = documents.sparkSession
    own = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    named = benchmark.select(F.col("item_id").cast("long"), "text").where("text != ''")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // _BLOCK_BYTES + 1
    found = spark.createDataFrame([], _MATCHES)
    for block in range(n_blocks):
        part = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        items = [tuple(r) for r in part.distinct().collect()]  # of a known size
        if items:
            found = found.union(own.mapInArrow(_scan(items, percent), _MATCHES))
    return found


def _scan(items: list[tuple[int, str]], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size = defaultdict(list)
        for item_id, text in items:
            if plain := text.encode().translate(_PLAIN).strip():
                by_size[gram_size(len(plain), percent)].append((item_id, plain))
        indexes = [Items(own, percent, size) for size, own in by_size.items()]
        for batch in batches:
            texts = [(t or b"").translate(_PLAIN) for t in batch["text"].cast(pa.binary()).to_pylist()]
            ids, keys, first, rows = batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), 0, []
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and (last == first or size + len(texts[last]) <= _PART_BYTES):
                    size, last = size + len(texts[last]), last + 1
                rows += [(ids[first + doc], *rest, keys[first + doc]) for index in indexes for doc, *rest in index.matches(texts[first:last])]
                first = last
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "item_id", "n_edits", "start", "length", "text_key"])

    return run


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item with at most ten percent of changes."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.drop("text_key")
