"""Ranked search over whole documents: an inverted index, and the best documents of each query.

The index is a table of posting lists. Documents are gathered into segments of
bounded size, and each row lists the documents of one segment that hold one term.
A search reads the lists of its queries' terms only. Within a segment the lists lie
end to end, with a sparse table that gives the greatest impact of a term in any range
of documents at once. The sum of these maxima bounds the score of every document in
the range. The range with the highest bound is opened first: it is split at the
document in which a term has its greatest impact, which gets its full score. A query
is done when no range left can beat its last result.

Scores are integers: a term's weight falls with the number of documents that hold it,
and its share of a document's score rises with its occurrences and falls with the
document's length.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casereports.sources.tables import read_table
from casereports.storage import new_run_dir, write_table

INDEX_SCHEMA = "segment long, term string, docs array<int>, counts array<int>, doc_ids array<long>"
_SEGMENT_BYTES = 16 << 20  # text that one segment covers; a longer document has a segment of its own
_QUERY_BYTES = 8 << 20  # query terms that are sent to all tasks at once

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest divides terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(_TERM_BYTES).split()


# ------------------------------------------------------------------- index


class _Segment:
    """Term occurrences of some documents, turned into posting lists."""

    def __init__(self, number: int):
        self.number, self.size = number, 0
        self.ids: list[int | None] = []
        self.codes: list[np.ndarray] = []
        self.vocabulary: defaultdict = defaultdict()
        self.vocabulary.default_factory = self.vocabulary.__len__

    def add(self, doc_id: int | None, text: str | None) -> None:
        found = terms_of(text)
        if found:
            self.size += len(text)
            self.ids.append(doc_id)
            self.codes.append(np.fromiter(map(self.vocabulary.__getitem__, found), np.int64, len(found)))

    def _rows(self, terms: pa.Array, sizes: np.ndarray, docs: np.ndarray, counts: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(sizes), self.number)), terms, pa.ListArray.from_arrays(ends, pa.array(docs, pa.int32())),
             pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())), ids], names=["segment", "term", "docs", "counts", "doc_ids"])

    def batches(self, rows: int = 20_000) -> Iterator[pa.RecordBatch]:
        """A row without a term for the documents, in the order of their ids, then a row for each term."""
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i]))
        lengths = np.array([len(self.codes[i]) for i in order])
        ids = pa.array([[self.ids[i] for i in order]], pa.list_(pa.int64()))
        yield self._rows(pa.array([None], pa.string()), np.array([len(order)]), np.arange(len(order)), lengths, ids)

        names = list(self.vocabulary)
        keys = np.concatenate([self.codes[i] for i in order]) * len(order) + np.repeat(np.arange(len(order)), lengths)
        keys, counts = np.unique(keys, return_counts=True)
        starts = np.searchsorted(keys, np.arange(len(names) + 1) * len(order))
        for a in range(0, len(names), rows):
            b = min(a + rows, len(names))
            part = slice(starts[a], starts[b])
            yield self._rows(pa.array(names[a:b], pa.binary()).cast(pa.string()), np.diff(starts[a : b + 1]), keys[part] % len(order),
                             counts[part], pa.nulls(b - a, pa.list_(pa.int64())))


def build_index(documents: DataFrame, path: str, segment_bytes: int = _SEGMENT_BYTES) -> DataFrame:
    """Write the posting lists of all ``documents`` (``doc_id``, ``text``) to a new ``path`` and return them.

    The row of a segment without a term holds its documents' ids and their numbers
    of terms. Documents without terms, null texts among them, are left out. Each row
    of ``documents`` counts as a document, also if ids repeat or are null.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count(TaskContext.get().partitionId() << 32)
        segment = _Segment(next(numbers))
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if segment.ids and segment.size + len(text or "") > segment_bytes:
                    yield from segment.batches()
                    segment = _Segment(next(numbers))
                segment.add(doc_id, text)
        if segment.ids:
            yield from segment.batches()

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return write_table(rows.mapInArrow(gather, INDEX_SCHEMA), path)


# ------------------------------------------------------------------ search


class _Impacts:
    """The posting lists of a segment end to end, with the greatest impact in any range of each."""

    def __init__(self, n_docs: int, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self.n_docs, self.docs, self.impacts = n_docs, docs, impacts
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        self.keys = np.repeat(np.arange(len(sizes)), sizes) * n_docs + docs
        # Row j holds the place of the greatest of 2**j impacts from each place on, the first of equals.
        self.table, width = [np.arange(len(docs), dtype=np.int32)], 1
        while 2 * width <= sizes.max():
            a = self.table[-1]
            b = np.append(a[width:], np.full(width, len(docs) - 1, np.int32))
            self.table.append(np.where(impacts[a] >= impacts[b], a, b))
            width *= 2
        self.table = np.stack(self.table)

    def greatest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The places of the greatest impacts in the ranges, none of which is empty."""
        level = np.frexp(stop - start)[1] - 1
        a, b = self.table[level, start], self.table[level, stop - (1 << level)]
        return np.where(self.impacts[a] >= self.impacts[b], a, b)

    def find(self, lists: np.ndarray, docs: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each document stands, or would stand, in a range of its list, and whether it is there."""
        at = np.clip(np.searchsorted(self.keys, lists * self.n_docs + docs), start, stop)
        return at, (at < stop) & (self.docs[np.minimum(at, len(self.docs) - 1)] == docs)


class _Search:
    """Best-first search of one segment for many queries, each a step ahead at a time.

    A range of documents is kept with the part of every posting list that lies in it.
    """

    def __init__(self, lists: _Impacts, queries: list[np.ndarray], k: int):
        self.lists, self.k = lists, k
        self.open: list[list] = [[] for _ in queries]
        self.found: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.least = np.zeros(len(queries), np.int64)  # the last result's score, once there are k
        sizes, terms = [len(q) for q in queries], np.concatenate(queries)
        every = np.arange(len(queries))
        self._add(every, np.zeros_like(every), np.full_like(every, lists.n_docs), np.repeat(every, sizes),
                  np.stack([terms, lists.ends[terms], lists.ends[terms + 1]]))

    def _add(self, query: np.ndarray, low: np.ndarray, high: np.ndarray, owner: np.ndarray, parts: np.ndarray) -> None:
        """Bound ranges and keep those that can still matter. ``parts`` has the list, start and stop of each part."""
        some = parts[2] > parts[1]
        owner, parts = owner[some], parts[:, some]
        if not len(owner):
            return
        sizes = np.bincount(owner, minlength=len(query))
        kept = np.flatnonzero(sizes)
        sizes, query, low, high = sizes[kept], query[kept], low[kept], high[kept]
        first = np.cumsum(sizes) - sizes
        top = self.lists.greatest(parts[1], parts[2])
        impact = self.lists.impacts[top]
        bound, most = np.add.reduceat(impact, first), np.maximum.reduceat(impact, first)
        split = np.minimum.reduceat(np.where(impact == np.repeat(most, sizes), self.lists.docs[top], self.lists.n_docs), first)
        good = np.flatnonzero((bound >= self.least[query]) & (bound > 0))
        for q, b, a, z, s, f, n in zip(*(x[good].tolist() for x in (query, bound, low, high, split, first, sizes))):
            heapq.heappush(self.open[q], (-b, a, z, s, parts[:, f : f + n]))

    def _next(self, q: int) -> tuple | None:
        if not self.open[q]:
            return None
        best, found = heapq.heappop(self.open[q]), self.found[q]
        if len(found) == self.k and best[:2] > (-found[0][0], -found[0][1]):
            self.open[q].clear()  # neither this range nor any later one holds a better document
            return None
        return best

    def results(self) -> list[list[tuple[int, int]]]:
        """For each query up to k pairs of score and negative place of the document, in no order."""
        active = range(len(self.open))
        while True:
            ranges = [(q, r) for q in active if (r := self._next(q)) is not None]
            active = [q for q, _ in ranges]
            if not ranges:
                return self.found
            query = np.array(active)
            _, low, high, split, parts = zip(*(r for _, r in ranges))
            low, high, split = np.array(low), np.array(high), np.array(split)
            sizes = np.array([p.shape[1] for p in parts])
            terms, start, stop = parts = np.concatenate(parts, axis=1)
            owner = np.repeat(np.arange(len(query)), sizes)
            at, there = self.lists.find(terms, split[owner], start, stop)
            impact = np.where(there, self.lists.impacts[np.minimum(at, len(self.lists.docs) - 1)], 0)
            for q, score, doc in zip(query.tolist(), np.add.reduceat(impact, np.cumsum(sizes) - sizes).tolist(), split.tolist()):
                found = self.found[q]
                (heapq.heappush if len(found) < self.k else heapq.heappushpop)(found, (score, -doc))
                if len(found) == self.k:
                    self.least[q] = found[0][0]
            self._add(np.tile(query, 2), np.concatenate([low, split + 1]), np.concatenate([split, high]),
                      np.concatenate([owner, owner + len(query)]),
                      np.concatenate([np.stack([terms, start, at]), np.stack([terms, at + there, stop])], axis=1))


def _segment_results(segment: pa.Table, queries: list[tuple[int, dict[str, int]]], n_docs: int, n_terms: int, k: int) -> pa.Table:
    """The best documents of one segment for each query, given as its number and its terms' weights."""
    terms = segment["term"].to_pylist()
    about = terms.index(None)
    lengths, ids = segment["counts"][about].as_py(), segment["doc_ids"][about].as_py()
    # Python's integers: the product can exceed 64 bits in a large collection.
    longer = np.array([10 + 90 * n * n_docs // n_terms for n in lengths], np.int64)
    weights: dict[str, int] = {}
    for _, weighted in queries:
        weights.update(weighted)
    rows = [i for i, t in enumerate(terms) if weights.get(t, 0) > 0]
    place = {terms[i]: n for n, i in enumerate(rows)}
    asked = [(number, np.array(sorted(place[t] for t in weighted if t in place), np.int64)) for number, weighted in queries]
    asked = [(number, lists) for number, lists in asked if len(lists)]
    out: list[tuple] = []
    if asked:
        held = segment.select(["docs", "counts"]).take(pa.array(rows)).combine_chunks()
        sizes = pc.list_value_length(held["docs"]).to_numpy()
        docs = held["docs"].combine_chunks().flatten().to_numpy().astype(np.int64)
        counts = held["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        impacts = np.repeat([weights[terms[i]] for i in rows], sizes) * (1_000_000_000 * counts // (1000 * counts + 8 * longer[docs]))
        found = _Search(_Impacts(len(ids), sizes, docs, impacts), [lists for _, lists in asked], k).results()
        out = [(number, ids[-doc], score) for (number, _), best in zip(asked, found) for score, doc in best]
    numbers, doc_ids, scores = zip(*out) if out else ((), (), ())
    return pa.table([pa.array(numbers, pa.int64()), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())],
                    names=["query", "doc_id", "score"])


def search(index: DataFrame, queries: DataFrame, path: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` above 0.

    ``queries`` has ``item_id`` and ``text``. Rows equal in both are one query; a
    query without terms finds nothing. Equal scores rank by document id, null ids
    last. Queries go to the tasks in blocks of a few megabytes, and each block reads
    the posting lists of its own terms. Tables are written below ``path``.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[t.decode() for t in dict.fromkeys(terms_of(text))] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["item_id"], batch["query"], pa.array(found, pa.list_(pa.string()))],
                                             names=["item_id", "query", "terms"])

    rows = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    rows = write_table(rows.withColumn("query", F.monotonically_increasing_id()), path + "/queries")
    asked = write_table(rows.mapInArrow(split, "item_id long, query long, terms array<string>"), path + "/query_terms")
    wanted = asked.select("query", F.explode("terms").alias("term"))
    blocks = 1 + (wanted.agg(F.sum(F.octet_length("term") + 8)).first()[0] or 0) // _QUERY_BYTES
    about = index.where("term IS NULL")
    n_docs, n_terms = about.agg(F.sum(F.size("docs")), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c))).first()

    def searcher(weighted: list[tuple[int, dict[str, int]]]):
        return lambda segment: _segment_results(segment, weighted, n_docs, n_terms, k)

    best = None
    for block in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
        # A block of queries is small by its definition, so its terms can go to every task.
        lists = index.join(F.broadcast(own.select("term").distinct()), "term", "left_semi")
        holders = {r.term: r.n for r in lists.groupBy("term").agg(F.sum(F.size("docs")).alias("n")).collect()}
        terms: defaultdict[int, dict[str, int]] = defaultdict(dict)
        for query, term in own.collect():
            if term in holders:
                terms[query][term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
        found = lists.unionByName(about).groupBy("segment").applyInArrow(searcher(sorted(terms.items())), "query long, doc_id long, score long")
        best = found if best is None else best.union(found)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(rows.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    path = new_run_dir(spark, "ranked_search")
    index = build_index(read_table(spark, tables_dir, "documents"), path + "/index")
    return search(index, read_table(spark, tables_dir, "benchmark"), path)
