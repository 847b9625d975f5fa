"""Writes a corpus as compressed token ids in document order, and reads it back.

A file is a row of blocks (see ``token_codec``), each followed by a line feed. A
block holds whole documents; its table lists their ids and lengths. The files of
a folder, in the order of their names, hold the documents in ascending id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casereports.llm.binary_files import read_files, write_records
from casereports.llm.token_codec import block_at, decode_block, encode_block
from casereports.llm.tokens import text_encoder, vocabulary_path
from casereports.sources.tables import read_table
from casereports.storage import new_run_dir

_BLOCK_IDS = 1 << 20
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("length", "<u8")])


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 0) -> None:
    """Write the ids of every document to the new folder ``path``, in ascending ``doc_id``.

    Each document ends with ``end_id``; a null text is an empty document. Rows
    without an id come first, and rows that share one stand side by side.
    """
    vocabulary = vocabulary_path(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table, held, size = text_encoder(vocabulary), [], [], 0

        def block() -> pa.RecordBatch:
            listed = zlib.compress(np.array(table, _DOCUMENT).tobytes())
            data = encode_block(np.frombuffer(b"".join(held), "<u4"), listed)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["block"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.ids(text or "") + end
                if held and size + len(ids) // 4 > _BLOCK_IDS:
                    yield block()
                    table, held, size = [], [], 0
                table.append((doc_id or 0, doc_id is not None, len(ids) // 4))
                held.append(ids)
                size += len(ids) // 4
        if held:
            yield block()

    ordered = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    write_records(ordered.mapInArrow(blocks, "block binary"), "block", path, b"\n", records_per_file=16)


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of ids in each file, from the headers of its blocks."""
    for batch in batches:
        totals = []
        for content in batch["content"]:
            data, at, total = memoryview(content.as_buffer()), 0, 0
            while at < len(data):
                n, _, end = block_at(data, at)
                at, total = end + 1, total + n
            totals.append(total)
        yield pa.RecordBatch.from_arrays([batch["path"], pa.array(totals, pa.int64())], names=["path", "n_ids"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document of each file, a block at a time."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            data, at, before = memoryview(content.as_buffer()), 0, 0
            while at < len(data):
                _, listed, end = block_at(data, at)
                table = np.frombuffer(zlib.decompress(listed), _DOCUMENT)
                ends = np.cumsum(table["length"].astype(np.int64))
                ids = pa.py_buffer(decode_block(data, at))
                offsets = pa.py_buffer(np.r_[0, ends * 4].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(table)), pa.array(table["doc_id"], mask=table["known"] == 0),
                     pa.array(before + ends - table["length"].astype(np.int64)), pa.array(table["length"].astype(np.int64)),
                     pa.BinaryArray.from_buffers(pa.binary(), len(table), [None, offsets, ids])],
                    names=["path", "doc_id", "start_in_file", "n_tokens", "ids"])
                at, before = end + 1, before + int(ends[-1])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document."""
    files = read_files(spark, path)
    in_order = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    before = files.mapInArrow(_lengths, "path string, n_ids long").select(
        "path", F.coalesce(F.sum("n_ids").over(in_order), F.lit(0)).alias("before"))
    documents = files.mapInArrow(_documents, "path string, doc_id long, start_in_file long, n_tokens long, ids binary")
    return documents.join(F.broadcast(before), "path").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document as token ids, reads the files back, and returns place and checksum of each document."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
