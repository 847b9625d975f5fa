"""Finds documents that are nearly the same, by the words they share.

A document is the set of its word shingles. Documents with equal sets form a
class, of which only the smallest id goes on. Each class gets a sketch of fixed
length: in every round each shingle is thrown into one of the sketch's places,
where the smallest value of the earliest round stays, and the last rounds fill
each place in turn. So no place stays empty, however short the text, and the
share of equal places estimates the similarity of two sets closely.

Classes that agree in a band of places become neighbours. Neighbourhoods are then
searched on the full sets: starting at one document, its links among those not
yet reached are confirmed, then theirs, and so on. No list of pairs is made. A
neighbourhood too large for one task is cut into blocks, and its first document is
sent to each of them. Most documents of a large group are linked with that one;
only the rest are compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.llm.words import WordKeys, mix, shingle_set
from casereports.operators.components import connected_components
from casereports.sources.tables import read_table
from casereports.storage import new_run_dir

_BANDS, _ROWS = 24, 4  # two sets of similarity 0.8 share no band once in 300,000 times
_PLACES = _BANDS * _ROWS
_BLOCK_SHINGLES = 1 << 20  # searched together in one task, times two
_MEMBER = ["doc_id", "text_key", "home", "places"]
_PLACE = "struct<rest:int,block:int>"


def similarity_sketches(sets: list[np.ndarray], places: int = _PLACES) -> np.ndarray:
    """One row of ``places`` numbers for each non-empty set of 64-bit keys."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keys = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    sketch = np.full(len(sets) * places, ~np.uint64(0))
    for turn in range(2 * places):
        thrown = mix(keys + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        if turn < places:
            place = ((thrown >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - places
        np.minimum.at(sketch, owner * places + place, np.uint64(turn << 32) | (thrown & np.uint64(0xFFFFFFFF)))
        missing = (sketch.reshape(-1, places) == ~np.uint64(0)).any(1)
        if not missing.any():
            break
        if not missing.all():
            more = missing[owner]
            owner, keys = owner[more], keys[more]
    return sketch.reshape(-1, places)


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    parts = sketch.reshape(len(sketch), _BANDS, _ROWS)
    keys = np.broadcast_to(np.arange(_BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(_ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.astype(np.int64)


def _sets(texts: pa.Array, size: int, words: WordKeys) -> list[np.ndarray]:
    """The shingle set of each text: 64-bit keys of ``size`` words in a row, A-Z in lower case."""
    return [shingle_set(words.of((t or b"").lower().split()), size) for t in texts.cast(pa.binary()).to_pylist()]


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordKeys()
        for batch in batches:
            for part in (batch[i : i + 1000] for i in range(0, batch.num_rows, 1000)):
                sets = _sets(part["text"], size, words)
                full = [i for i, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                for i, keys in zip(full, _band_keys(similarity_sketches([sets[i] for i in full]))):
                    bands[i] = keys
                digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]),
                     pa.array(digests[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "n_shingles", "d1", "d2", "bands"])

    return run


def _with_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordKeys()
        for batch in batches:
            for part in (batch[i : i + 1000] for i in range(0, batch.num_rows, 1000)):
                sets = pa.array([s.tobytes() for s in _sets(part["text"], size, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([part[c] for c in _MEMBER] + [sets], names=[*_MEMBER, "shingles"])

    return run


class _Holders:
    """Which of the members still ``open`` hold each shingle."""

    def __init__(self, shingle: np.ndarray, member: np.ndarray, n_shingles: int, open_: np.ndarray):
        keep = open_[member]
        self.member = member[keep]
        self.count = np.bincount(shingle[keep], minlength=n_shingles)
        self.start = np.cumsum(self.count) - self.count

    def shared(self, shingles: np.ndarray, members: int) -> np.ndarray:
        """How many of ``shingles`` each member holds."""
        count, start = self.count[shingles], self.start[shingles]
        at = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        return np.bincount(self.member[at], minlength=members)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set it is connected with.

    Two sets are linked if their intersection is at least ``percent`` percent of
    their union. Every set is compared with all that are not yet reached.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    offsets = np.r_[0, np.cumsum(sizes)]
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = np.argsort(shingle, kind="stable")
    member, ordered, kinds = np.repeat(np.arange(n), sizes)[by_shingle], shingle[by_shingle], int(shingle.max()) + 1
    open_, group = np.ones(n, bool), np.arange(n)
    holders, left, held = _Holders(ordered, member, kinds, open_), n, n
    for first in range(n):
        if not open_[first]:
            continue
        open_[first], waiting, left = False, [first], left - 1
        while waiting and left:
            x = waiting.pop()
            if 2 * left < held:
                holders, held = _Holders(ordered, member, kinds, open_), left
            shared = holders.shared(shingle[offsets[x] : offsets[x + 1]], len(sets))
            found = np.flatnonzero(open_ & (shared > 0) & (100 * shared >= percent * (sizes[x] + sizes - shared)))
            open_[found], group[found], left = False, first, left - len(found)
            waiting.extend(found.tolist())
    return group


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
        group = linked_groups([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        ids, keys = table["doc_id"].to_numpy(), table["text_key"].to_numpy()
        return pa.table({"a_id": ids, "a_key": keys, "b_id": ids[group], "b_key": keys[group]})

    return run


def _part(node: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(node), parts).cast("int")


def _upto(parts: str) -> Column:
    return F.sequence(F.lit(0), F.col(parts) - 1)


def _places(rest: Column, blocks: Column) -> Column:
    return F.transform(blocks, lambda block: F.struct(rest.cast("int").alias("rest"), block.cast("int").alias("block")))


def _links(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Each member with the first one it is connected with, in each of the ``places`` where it is searched."""
    rows = texts.join(members.select(*_MEMBER), ["doc_id", "text_key"]).select(*_MEMBER, "text")
    sets = rows.mapInArrow(_with_sets(size), f"doc_id long, text_key long, home long, places array<{_PLACE}>, shingles binary")
    placed = sets.select("doc_id", "text_key", "home", F.explode("places").alias("place"), "shingles")
    return placed.groupBy("home", "place").applyInArrow(_search(percent), "a_id long, a_key long, b_id long, b_key long")


def _rest_and_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """Places in which members not connected with the first of their neighbourhood meet all its blocks.

    The rest of a neighbourhood is cut into parts of a block's size. A member that is
    connected with the first one is sent once for each such part, mostly one, and
    not at all if there is no rest.
    """
    node = F.struct("doc_id", "text_key")
    to_first = links.select(F.col("a_id").alias("doc_id"), F.col("a_key").alias("text_key"),
                            F.struct(F.col("b_id").alias("doc_id"), F.col("b_key").alias("text_key")).alias("hood")).distinct()
    settled = members.join(to_first.withColumn("is_rest", F.lit(False)), ["doc_id", "text_key", "hood"], "left").withColumn(
        "is_rest", F.coalesce("is_rest", F.lit(True)))
    parts = settled.where("is_rest").groupBy("hood").agg(
        (F.floor(F.sum("n_shingles") / _BLOCK_SHINGLES).cast("int") + 1).alias("parts"))
    own_block = F.transform(_upto("parts"), lambda part: F.struct(part.alias("rest"), F.col("block").alias("block")))
    all_blocks = _places(_part("node", F.col("parts")), _upto("blocks"))
    return settled.join(parts, "hood").withColumn("node", node).withColumn(
        "places", F.when(F.col("is_rest"), F.array_union(own_block, all_blocks)).otherwise(own_block))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if they share at least ``percent`` percent of all their
    shingles of ``shingle_words`` words; a shorter text is one shingle.
    ``component_id`` is the smallest id that links lead to, and the document of
    that id is kept.

    A text without words, also a null one, is linked with nothing and kept. Rows
    without an id can't be named: they are kept, have no component and link
    nothing. ``text_key`` is ``xxhash64(text)`` and tells documents of the same id
    apart; rows that share both count as one document.
    """
    spark = documents.sparkSession
    run = new_run_dir(spark, "near-duplicates")
    own = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    own.mapInArrow(_sketches(shingle_words), "doc_id long, text_key long, n_shingles long, d1 long, d2 long, bands array<long>"
                   ).write.parquet(f"{run}/sketches")
    sketches = spark.read.parquet(f"{run}/sketches")

    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    document = F.struct("doc_id", "text_key")
    classes = named.groupBy("d1", "d2").agg(F.min(document).alias("first"), F.any_value("n_shingles").alias("n_shingles"),
                                            F.any_value("bands").alias("bands"))
    in_band = classes.select("first", F.explode("bands").alias("band"))
    leaders = in_band.groupBy("band").agg(F.min("first").alias("leader"), F.max("first").alias("last")).where("leader < last")
    near = in_band.join(leaders, "band").select(F.col("first").alias("a"), F.col("leader").alias("b"))
    hoods = connected_components(spark, near, f"{run}/neighbours").withColumnRenamed("component", "hood")

    sized = classes.select(F.col("first").alias("node"), "n_shingles").join(hoods, "node")
    weights = sized.groupBy("hood").agg(F.sum("n_shingles").alias("weight"))
    total, largest = weights.agg(F.sum("weight"), F.max("weight")).first()
    # Small neighbourhoods share a task; a large one has blocks of its own.
    shared_homes = (total or 0) // _BLOCK_SHINGLES + 1
    blocks = F.floor(F.col("weight") / _BLOCK_SHINGLES).cast("int") + 1
    members = sized.join(weights.select("hood", blocks.alias("blocks")), "hood").select(
        "node.doc_id", "node.text_key", "hood", "n_shingles", "blocks", _part("node", F.col("blocks")).alias("block"),
        F.when(F.col("blocks") > 1, F.xxhash64("hood")).otherwise(-1 - F.pmod(F.xxhash64("hood"), F.lit(shared_homes))).alias("home"))
    is_first = F.struct("doc_id", "text_key") == F.col("hood")
    once = members.withColumn("places", F.when(is_first, _places(F.lit(0), _upto("blocks"))).otherwise(
        _places(F.lit(0), F.array("block"))))
    _links(own, once, shingle_words, percent).write.parquet(f"{run}/found/turn=1")
    if (largest or 0) >= _BLOCK_SHINGLES:
        again = _rest_and_blocks(members.where("blocks > 1"), spark.read.parquet(f"{run}/found/turn=1"))
        _links(own, again, shingle_words, percent).write.parquet(f"{run}/found/turn=2")
    links = spark.read.parquet(f"{run}/found")
    end = lambda side: F.struct(F.col(f"{side}_id").alias("doc_id"), F.col(f"{side}_key").alias("text_key")).alias(side)
    found = connected_components(spark, links.select(end("a"), end("b")), f"{run}/links")

    of_class = classes.select("d1", "d2", "first").join(found, F.col("first") == F.col("node"), "left").select(
        "d1", "d2", F.coalesce("component", "first").alias("component"))
    result = sketches.select("doc_id", "text_key", "n_shingles", "d1", "d2").join(of_class, ["d1", "d2"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(document)
    return result.select("doc_id", "text_key", "n_shingles", component["doc_id"].alias("component_id"),
                         (document == component).alias("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents whose four-word shingles agree by 80 percent."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4).drop("text_key")
