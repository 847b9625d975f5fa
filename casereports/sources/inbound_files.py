"""Decodes inbound case-report files, CSV exports and workbooks, into the raw rows table.

A table of files (``path``, ``dataset_id``, ``loaded_at``, ``bytes``) is decoded
where it is read and written as one table in three parts: the rows, the headers of
every accepted file, and the rejected files with the reason. A task first goes
through a file to its end and then decodes it again for output, so a damaged file
gives no rows, never stops the job, and no decoded file is held in memory.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from casereports.schema import RAW_TEXT_COLUMNS
from casereports.sources.ingest import ROW_COLUMNS
from casereports.sources.workbook_cells import sheet_rows
from casereports.storage import write_table

Record = list[str | None]
_BATCH_ROWS = 2000
_LONE_RETURN = re.compile("\r(?!\n)")
_DECODED = ("dataset_id string, source_file string, row_pos bigint, loaded_at timestamp, "
            + ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS) + ", headers array<string>, reason string, part string")


class RejectedFile(Exception):
    """Why a file gives no rows."""


def csv_records(content: bytes) -> Iterator[Record]:
    """The records of a comma-separated UTF-8 file. A line without characters is none."""
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as error:
        raise RejectedFile(f"not valid UTF-8 at byte {error.start}") from None
    csv.field_size_limit(len(text) + 1)  # a field may be as long as its file
    # The csv module allows no carriage return within a field, so another character stands for it.
    text, found = _LONE_RETURN.subn(stand_in := next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text), text)
    for record in csv.reader(io.StringIO(text, newline="\n")):
        if record:
            yield [cell.replace(stand_in, "\r") for cell in record] if found else record


def workbook_records(content: bytes) -> Iterator[Record]:
    """The first sheet's rows down to the last one with a cell, blank rows between them included."""
    expected = 1
    for number, cells in sheet_rows(content):
        if not cells:
            continue
        yield from ([] for _ in range(number - expected))
        yield [cells.get(i) for i in range(max(cells) + 1)]
        expected = number + 1


def _positions(headers: Record) -> list[int | None]:
    """Where each raw column stands; columns without a header are None."""
    names = [(h or "").strip().lower() for h in headers]
    twice = sorted({n for n in names if n and names.count(n) > 1})
    if twice:
        raise RejectedFile("colliding headers: " + ", ".join(twice))
    return [names.index(c) if c in names else None for c in RAW_TEXT_COLUMNS]


def _decoder(records: Callable[[bytes], Iterator[Record]]):
    schema = pa.schema([pa.field("row_pos", pa.int64()), *[pa.field(c, pa.string()) for c in RAW_TEXT_COLUMNS],
                        pa.field("headers", pa.list_(pa.string())), pa.field("reason", pa.string()),
                        pa.field("part", pa.string())])
    blank = (None,) * len(RAW_TEXT_COLUMNS)

    def rows(content: bytes) -> Iterator[tuple]:
        found = records(content)
        headers = next(found, [])
        at = _positions(headers)
        yield 0, *blank, [h or "" for h in headers], None, "headers"
        for number, record in enumerate(found, 1):
            cells = (record[i] or None if i is not None and i < len(record) else None for i in at)
            yield number, *cells, None, None, "rows"

    def file_rows(content: bytes) -> Iterator[tuple]:
        """All rows of a file, or its rejection: a file that breaks off gives no rows."""
        try:
            for _ in rows(content):
                pass
        except Exception as error:  # whatever is wrong with a file becomes its reason
            reason = str(error) if isinstance(error, RejectedFile) else f"unreadable: {type(error).__name__}: {error}"
            return iter([(None, *blank, None, reason, "rejected")])
        return rows(content)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = file_rows(batch["bytes"][i].as_py() or b"")
                while part := list(islice(found, _BATCH_ROWS)):
                    columns = dict(zip(schema.names, map(pa.array, zip(*part), schema.types)))
                    for target, source in (("dataset_id", "dataset_id"), ("source_file", "path"), ("loaded_at", "loaded_at")):
                        columns[target] = pa.repeat(batch[source][i], len(part))
                    names = [*ROW_COLUMNS, "headers", "reason", "part"]
                    yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return decode


def ingest_files(files: DataFrame, records: Callable[[bytes], Iterator[Record]], path: str) -> DataFrame:
    """Decode ``files`` into the new table ``path``; :func:`file_rows` and its neighbours read its parts."""
    decoded = files.select("path", "dataset_id", "loaded_at", "bytes").mapInArrow(_decoder(records), _DECODED)
    return write_table(decoded, path, "part", ["source_file", "row_pos"])


def file_rows(ingested: DataFrame) -> DataFrame:
    """The raw rows of accepted files: cells as they were, empty ones null."""
    return ingested.where("part = 'rows'").select(*ROW_COLUMNS)


def file_headers(ingested: DataFrame) -> DataFrame:
    """The header cells of every accepted file, also of files without rows."""
    return ingested.where("part = 'headers'").select("source_file", "dataset_id", "loaded_at", "headers")


def rejected_files(ingested: DataFrame) -> DataFrame:
    """Every rejected file with the reason."""
    return ingested.where("part = 'rejected'").select("source_file", "dataset_id", "loaded_at", "reason")
