"""Removes lines that many documents share, such as banners and licence lines.

Only 128-bit hashes of lines are shuffled, never text. They are partitioned by
range and sorted by document, so each task reads the documents of one line in
order, and a line that a third of all documents hold is cut into many ranges.
The result is one compressed bitmap for each document that loses lines.

Two lines are the same if they are equal without spaces and control characters
U+0009 to U+000D at both ends and with A-Z in lower case. Blank lines are never
shared lines.

Odd rows: a null text is one blank line. Each distinct pair of id and text is a
document of its own, a null id included; exact copies of such a pair count once
and lose the same lines. Other columns are kept as they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casereports.sources.tables import read_table

_BLANK = b" \t\n\x0b\x0c\r"
_LINE = ["h1", "h2"]
_KEY = [*_LINE, "doc_id", "text_key"]
_HASHES = "h1 long, h2 long, doc_id long, text_key long, positions binary"
#: docs: documents that a row stands for when a line's documents are counted.
_SHARED = "h1 long, h2 long, doc_id long, text_key long, positions binary, docs long, settled boolean"


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct line of a document, with its positions in order."""
    for batch in batches:
        digests, rows, positions = [], [], []
        for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            found: dict[bytes, list[int]] = {}
            for at, line in enumerate((text or b"").split(b"\n")):
                if key := line.strip(_BLANK).lower():
                    found.setdefault(key, []).append(at)
            digests.extend(map(xxhash.xxh3_128_digest, found))
            positions.extend(np.array(p, "<u4").tobytes() for p in found.values())
            rows.extend([row] * len(found))
        halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch["doc_id"].take(at), batch["text_key"].take(at),
             pa.array(positions, pa.binary())], names=[*_KEY, "positions"])


def _changes(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Whether each row but the first differs from the one before in any of ``columns``."""
    differs = np.zeros(max(rows.num_rows - 1, 0), bool)
    for column in map(rows.column, columns):
        for values in (column.fill_null(0).to_numpy(), column.is_null().to_numpy()):
            differs |= values[1:] != values[:-1]
    return differs


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves out rows that equal the one before: copies of a document with the same id."""
    last = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch] if last is None else [last, batch])
            new = _changes(rows, _KEY)
            yield batch.filter(pa.array(np.r_[True, new] if last is None else new))
            last = batch[-1:]


def _shared_lines(min_documents: int, keep_first: bool):
    """Reads hashes in order and returns the rows of lines that enough documents hold.

    The first and the last line of a task may go on in the next task. Their
    rows are returned unsettled, at most ``min_documents`` of them.
    """

    def emit(rows: pa.Table, edge: bool) -> Iterator[pa.RecordBatch]:
        first = np.r_[True, _changes(rows, _LINE)]
        starts = np.flatnonzero(first)
        docs = np.diff(np.r_[starts, rows.num_rows])
        enough = np.repeat(docs >= min_documents, docs)
        settled = enough & ~first if edge or keep_first else enough
        at = np.flatnonzero(enough | edge)
        out = rows.take(pa.array(at))
        out = out.append_column("docs", pa.array(np.where(first, np.repeat(docs, docs), 0)[at]))
        yield from out.append_column("settled", pa.array(settled[at])).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opening = None, True
        for batch in _without_copies(batches):
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            change = np.flatnonzero(_changes(rows, _LINE)) + 1
            if len(change) and opening:
                yield from emit(rows[: change[0]], True)
                rows, change, opening = rows[change[0] :], change - change[0], False
            if len(change) and change[-1]:
                yield from emit(rows[: change[-1]], False)
                rows = rows[change[-1] :]
            held = rows
        if held is not None:
            yield from emit(held, True)

    return run


def _bitmaps(keep_first: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bitmaps, dropped = [], []
            for lines in batch["lines"].to_pylist():
                at = []
                for line in lines:
                    own = np.frombuffer(line["positions"], "<u4").astype(np.int64)
                    at.append(own[1:] if line["keeps_first"] else own)
                at = np.concatenate(at)
                keep = np.ones((int(at.max(initial=-1)) // 8 + 1) * 8, bool)
                keep[at] = False
                dropped.append(len(at))
                bitmaps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(dropped, pa.int64()), pa.array(bitmaps, pa.binary())],
                names=["doc_id", "text_key", "n_dropped", "keep_bitmap"])

    return run


def line_keep_bitmaps(documents: DataFrame, min_documents: int = 10, keep_first: bool = False,
                      keep_repeats: bool = False) -> DataFrame:
    """Which lines each document keeps, for the documents that lose any.

    A line that at least ``min_documents`` documents hold is dropped wherever it
    stands; with ``keep_first`` its first place in the document of the smallest
    id stays, and with ``keep_repeats`` its further places in that document too,
    so that of many copies of a text one stays whole. ``keep_bitmap`` is zlib-compressed and has one bit a line, 1 for
    kept, highest bit first; lines past its end are kept. ``text_key`` is
    ``xxhash64(text)`` and tells documents of the same id apart.
    """
    own = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    hashes = own.mapInArrow(_line_hashes, _HASHES)
    ordered = hashes.repartitionByRange(*_KEY).sortWithinPartitions(*_KEY)
    shared = ordered.mapInArrow(_shared_lines(min_documents, keep_first), _SHARED)
    # Settled rows are spread by document; the few others meet by line.
    line = Window.partitionBy("settled", F.when(F.col("settled"), F.col("doc_id")).otherwise(F.col("h1")),
                              F.when(F.col("settled"), F.col("text_key")).otherwise(F.col("h2")))
    document = F.struct("doc_id", "text_key")
    dropped = (shared.withColumn("total", F.sum("docs").over(line)).withColumn("first", F.min(document).over(line))
               .where(F.col("settled") | (F.col("total") >= min_documents))
               .withColumn("keeps_first", ~F.col("settled") & F.lit(keep_first) & (F.col("first") == document)))
    if keep_repeats:
        dropped = dropped.where("NOT keeps_first")
    grouped = dropped.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("positions", "keeps_first")).alias("lines"))
    return grouped.mapInArrow(_bitmaps(keep_first), "doc_id long, text_key long, n_dropped long, keep_bitmap binary")


def _kept_text(least_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
            lengths, dropped = [text.count(b"\n") + 1 for text in texts], batch["n_dropped"].to_pylist()
            for i, bitmap in enumerate(batch["keep_bitmap"].to_pylist()):
                if bitmap is not None:
                    gone = np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)) == 0)
                    gone = set(gone.tolist())
                    kept = b"\n".join(line for at, line in enumerate(texts[i].split(b"\n")) if at not in gone)
                    if kept.strip() and len(kept) < least_share * len(texts[i]):
                        dropped[i] = 0
                    else:
                        texts[i] = kept
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], pa.array(texts, pa.binary()), pa.array(lengths, pa.int64()), pa.array(dropped, pa.int64())],
                names=["rest", "kept_text", "n_lines", "n_dropped"])

    return run


def drop_lines(documents: DataFrame, bitmaps: DataFrame, least_share: float = 0.0) -> DataFrame:
    """Every document without the lines that ``bitmaps`` drops.

    Returns ``rest``, a struct of the columns other than the text, so that no
    name can clash, ``kept_text``, ``n_lines`` before dropping and ``n_dropped``. A
    null text counts as an empty one. A document that would keep something, but less
    than ``least_share`` of its text, loses nothing: what is left would be a fragment.
    """
    rest = F.struct(*[documents[c] for c in documents.columns if c != "text"]).alias("rest")
    rows = documents.select(rest, "text", F.xxhash64("text").alias("text_key"))
    found = bitmaps.select(F.struct("doc_id", "text_key").alias("of"), "n_dropped", "keep_bitmap")
    same = rows["rest.doc_id"].eqNullSafe(found["of.doc_id"]) & (rows["text_key"] == found["of.text_key"])
    joined = rows.join(found, same, "left").select("rest", "text", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
                                                   "keep_bitmap")
    schema = T.StructType([joined.schema["rest"], T.StructField("kept_text", T.BinaryType()),
                           T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(_kept_text(least_share), schema).withColumn("kept_text", F.col("kept_text").cast("string"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops the lines that at least ten documents hold, and returns a digest of what each document keeps."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_lines(documents, line_keep_bitmaps(documents, min_documents=10))
    return kept.select("rest.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
