"""Removes passages that an earlier document already has, byte by byte.

Every string of ``length`` bytes that also starts in a document with a smaller id
is removed. A full suffix array has an entry for each byte; here only one byte in
seventeen starts an entry. Of all 16-byte strings inside a window, the one with
the smallest hash is its anchor. Equal windows have equal anchors at the same
offset, so it is enough to compare the surroundings of anchors.

1. Documents are dealt into chunks of a few megabytes. Each chunk sends the sorted
   keys of its anchors to buckets, which are ranges of leading bytes with borders
   taken from a sample. A bucket sorts its keys and tells each chunk which of them
   other chunks have too. Most text ends here.
2. Chunks send the surroundings of these anchors, each distinct one once, to the
   same buckets. There all windows around them are sorted and compared, and the
   smallest document of each is found.
3. Chunks drop the covered bytes.

A passage that a third of all documents hold is sent once per chunk, not once per
document. Equal keys always fall into one bucket, so none is split at a border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.llm.words import mix
from casereports.sources.tables import read_table

_GRAM = 16
_CHUNK_BYTES = 1 << 22
_PART_BYTES = 1 << 20
_BUCKET_BYTES = 1 << 24  # of text, whose anchors meet in one bucket
_SAMPLE_BYTES = 1 << 23
_NO_ID = np.iinfo(np.int64).min


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values, reach = best(values[:-reach], values[reach:]), 2 * reach
    return best(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def anchors(text: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place and key of each anchor, and the windows it is the anchor of.

    ``ends`` says where each of the documents in ``text`` ends; windows that cross
    an end don't count. Bit o is set for the window that starts o bytes before.
    A key has the first three bytes above and a hash of all sixteen below.
    """
    offsets = length - _GRAM + 1
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).copy()
    key = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])
    rank = (key >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = np.zeros(len(rank) + offsets - 1, np.uint32)
    windows = least[offsets - 1 : len(rank)]
    windows[:] = _sliding(np.minimum, rank, offsets)
    for end in ends.tolist():
        windows[max(end - length + 1, 0) : end] = 0
    at = np.flatnonzero(rank == _sliding(np.maximum, least, offsets))
    own, of = rank[at], np.zeros(len(at), np.uint64)
    for o in range(offsets):
        of |= (least[at + (offsets - 1 - o)] == own).astype(np.uint64) << np.uint64(o)
    first = eight[at].byteswap() & ~np.uint64((1 << 40) - 1)
    return at, first | key[at] >> np.uint64(24), of


class _Chunk:
    """The documents of a chunk in ascending id, joined; the same for every step."""

    def __init__(self, table: pa.Table):
        ids = table["doc_id"].fill_null(_NO_ID)
        table = pa.table({"id": ids, "doc_id": table["doc_id"], "text": table["text"].cast(pa.binary()).fill_null(b"")})
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids, self.doc_id = table["id"].to_numpy(), table["doc_id"]
        texts = table["text"].to_pylist()
        self.text = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]]

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of all documents, computed over parts that fit into a processor's cache."""
        found, first = [], 0
        while first < len(self.ends):
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, begin + _PART_BYTES, side="right")))
            end = self.ends[last - 1]
            at, key, of = anchors(self.text[begin:end], self.ends[first:last] - begin, length)
            found.append((at + begin, key, of))
            first = last
        return tuple(map(np.concatenate, zip(*found)))


def _dealt(key: np.ndarray, borders: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket that has any of the sorted keys, and which."""
    cuts = np.r_[0, np.searchsorted(key, borders), len(key)]
    yield from ((int(b), slice(cuts[b], cuts[b + 1])) for b in np.flatnonzero(np.diff(cuts)))


def _blobs(rows: list[tuple], schema: str) -> pa.Table:
    """Rows of numbers and arrays; each array is stored as its bytes."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({name: pa.array([bytes(x) if kind == "binary" else x for x in column],
                                    pa.binary() if kind == "binary" else pa.int64())
                     for name, kind, column in zip(names, kinds, columns)})


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _by_chunk(chunk: np.ndarray, *arrays: np.ndarray) -> list[tuple]:
    """The arrays cut into one row for each chunk."""
    order = np.argsort(chunk, kind="stable")
    chunks, starts = np.unique(chunk[order], return_index=True)
    parts = [np.split(a[order], starts[1:]) for a in arrays]
    return list(zip(chunks.tolist(), *parts)) if len(chunks) else []


_KEYS = "bucket long, chunk long, keys binary"
_SHARED = "chunk long, keys binary"
_AROUND = "bucket long, chunk long, smallest binary, around binary, windows binary, places binary, of binary, ids binary"
_FOUND = "chunk long, places binary, windows binary"
_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _send_keys(length: int, borders: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        keys = np.unique(_Chunk(table).anchors(length)[1])
        chunk = table["chunk"][0].as_py()
        return _blobs([(bucket, chunk, keys[part]) for bucket, part in _dealt(keys, borders)], _KEYS)

    return run


def _shared_keys(table: pa.Table) -> pa.Table:
    """Keys that two chunks have, returned to each of them."""
    keys = _joined(table["keys"], "<u8")
    chunk = np.repeat(table["chunk"].to_numpy(), [len(k) // 8 for k in table["keys"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    order = order[np.r_[False, equal] | np.r_[equal, False]]
    return _blobs(_by_chunk(chunk[order], keys[order]), _SHARED)


def _send_surroundings(length: int, borders: np.ndarray):
    before, size = length - _GRAM, 2 * length - _GRAM

    def run(documents: pa.Table, shared: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return _blobs([], _AROUND)
        chunk = _Chunk(documents)
        at, key, windows = chunk.anchors(length)
        of = np.searchsorted(chunk.ends, at, side="right")
        order = np.argsort(key, kind="stable")  # within a key by document
        at, key, windows, of = at[order], key[order], windows[order], of[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
        count = np.diff(np.r_[first, len(key)])
        here = chunk.ids[of[first + count - 1]] != chunk.ids[of[first]]
        keep = np.repeat(here | np.isin(key[first], _joined(shared["keys"], "<u8")), count)
        at, key, windows, of = at[keep], key[keep], windows[keep], of[keep]

        padded = np.frombuffer(bytes(before) + chunk.text + bytes(length), np.uint8)
        around = np.lib.stride_tricks.sliding_window_view(padded, size)[at]
        same = windows.copy()
        for i in range(0, size - size % 8, 8):
            same = mix(same + np.ascontiguousarray(around[:, i : i + 8]).view("<u8").ravel())
        tail = np.zeros((len(at), 8), np.uint8)
        tail[:, : size % 8] = around[:, size - size % 8 :]
        same = mix(same + tail.view("<u8").ravel())
        order = np.lexsort((of, same, key))
        at, key, windows, of, around, same = (x[order] for x in (at, key, windows, of, around, same))
        first = np.flatnonzero(np.r_[True, (same[1:] != same[:-1]) | (key[1:] != key[:-1])]) if len(at) else np.zeros(0, np.int64)
        number = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(at)]))
        rows, name, packer = [], documents["chunk"][0].as_py(), zstandard.ZstdCompressor(3)
        for bucket, part in _dealt(key[first], borders):
            places = slice(first[part.start], first[part.stop] if part.stop < len(first) else len(at))
            rows.append((bucket, name, chunk.ids[of[first[part]]], packer.compress(around[first[part]]), windows[first[part]],
                         at[places].astype("<u4"), (number[places] - part.start).astype("<u4"),
                         chunk.ids[of[places]] > chunk.ids[of[first[number[places]]]]))
        return _blobs(rows, _AROUND)

    return run


def _compare_windows(length: int):
    """Which windows around the anchors also start in a smaller document."""
    offsets, size = length - _GRAM + 1, 2 * length - _GRAM
    words = -(-length // 8)

    def run(table: pa.Table) -> pa.Table:
        smallest, windows = _joined(table["smallest"], "<i8"), _joined(table["windows"], "<u8")
        around = b"".join(map(zstandard.ZstdDecompressor().decompress, table["around"].to_pylist()))
        around = np.frombuffer(around, np.uint8).reshape(-1, size)
        found = np.zeros(len(smallest), np.uint64)
        for o in range(offsets):
            rows = np.flatnonzero(windows >> np.uint64(o) & np.uint64(1))
            if len(rows) < 2:
                continue
            text = np.zeros((len(rows), words * 8), np.uint8)
            text[:, :length] = around[rows, offsets - 1 - o : offsets - 1 - o + length]
            text = text.view("<u8")
            key = text[:, 0]
            for i in range(1, words):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + text[:, i])
            order = np.argsort(key, kind="stable")
            key = key[order]
            new = np.r_[True, key[1:] != key[:-1]]
            same = np.flatnonzero(~new)  # equal hashes: compare the strings themselves
            new[same] = (text[order[same]] != text[order[same - 1]]).any(1)
            first = np.flatnonzero(new)
            least = np.repeat(np.minimum.reduceat(smallest[rows[order]], first), np.diff(np.r_[first, len(order)]))
            hit = rows[order][least < smallest[rows[order]]]
            found[hit] |= np.uint64(1 << o)
        counts = np.array([len(s) // 8 for s in table["smallest"].to_pylist()])
        places = [len(p) // 4 for p in table["places"].to_pylist()]
        of = _joined(table["of"], "<u4") + np.repeat(np.cumsum(counts) - counts, places)
        # A later document of the same chunk has all windows from the first one.
        removed = np.where(_joined(table["ids"], bool), windows[of], found[of])
        some = np.flatnonzero(removed)
        chunk = np.repeat(table["chunk"].to_numpy(), places)
        return _blobs(_by_chunk(chunk[some], _joined(table["places"], "<u4")[some], removed[some]), _FOUND)

    return run


def _drop(length: int):
    def run(documents: pa.Table, found: pa.Table) -> pa.Table:
        if not documents.num_rows:
            return pa.table({n: pa.array([], t) for n, t in zip(
                ("doc_id", "n_bytes", "n_removed", "n_spans", "kept"), [pa.int64()] * 4 + [pa.binary()])})
        chunk = _Chunk(documents)
        places, windows = _joined(found["places"], "<u4").astype(np.int64), _joined(found["windows"], "<u8")
        begins = np.zeros(len(chunk.text) + 1, np.int32)
        for o in range(length - _GRAM + 1):
            begins[places[windows >> np.uint64(o) & np.uint64(1) == 1] - o] = 1
        begun = np.cumsum(begins)
        gone = begun[:-1] - np.r_[np.zeros(min(length, len(begun) - 1), begun.dtype), begun[: max(len(begun) - 1 - length, 0)]] > 0
        opens = gone & ~np.r_[False, gone[:-1]]
        opens[chunk.starts[chunk.starts < len(gone)]] |= gone[chunk.starts[chunk.starts < len(gone)]]
        totals = [np.r_[0, np.cumsum(x)] for x in (gone, opens)]
        n_removed, n_spans = (t[chunk.ends] - t[chunk.starts] for t in totals)
        kept = np.frombuffer(chunk.text, np.uint8)[~gone].tobytes()
        ends = chunk.ends - totals[0][chunk.ends]
        texts = [kept[a:b] for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]
        return pa.table({"doc_id": chunk.doc_id, "n_bytes": chunk.ends - chunk.starts, "n_removed": n_removed,
                         "n_spans": n_spans, "kept": pa.array(texts, pa.binary())})

    return run


def _borders(documents: DataFrame, total: int, length: int) -> np.ndarray:
    """Keys that cut all anchors into buckets of about equal size, from a sample of the texts."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = anchors(text or b"", np.array([len(text or b"")]), length)[1][::16]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["key"])

    n = total // _BUCKET_BYTES
    sample = documents.select("text").sample(min(1.0, _SAMPLE_BYTES / max(total, 1)), seed=0)
    found = np.sort(sample.mapInArrow(keys, "key long").toArrow()["key"].to_numpy().view(np.uint64)) if n else []
    return found[np.arange(1, n + 1) * len(found) // (n + 1)] if len(found) else np.zeros(0, np.uint64)


def drop_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the passages of ``length`` bytes or more that a document with a smaller id has.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches)
    and ``kept``, the remaining bytes of the UTF-8 text. All strings are judged on the
    input, so of several copies the one with the smallest id stays whole. ``length``
    is from 17 to 79.

    A null text is an empty one. A null id counts as smaller than all others. Rows
    that share an id take nothing from each other.
    """
    if not _GRAM < length < _GRAM + 64:
        raise ValueError("length must be from 17 to 79")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    borders = _borders(documents, total, length)
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(total // _CHUNK_BYTES + 1)).alias("chunk")
    # Every step below reads the same shuffled texts.
    dealt = documents.select(chunk, F.col("doc_id").cast("long"), "text").repartition("chunk")
    by_chunk = lambda df: df.groupBy("chunk")
    keys = by_chunk(dealt).applyInArrow(_send_keys(length, borders), _KEYS)
    shared = keys.groupBy("bucket").applyInArrow(_shared_keys, _SHARED)
    around = by_chunk(dealt).cogroup(by_chunk(shared)).applyInArrow(_send_surroundings(length, borders), _AROUND)
    found = around.groupBy("bucket").applyInArrow(_compare_windows(length), _FOUND)
    return by_chunk(dealt).cogroup(by_chunk(found)).applyInArrow(_drop(length), _KEPT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops passages of 50 bytes or more that an earlier document has, and returns a digest of what is left."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
