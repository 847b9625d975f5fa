"""Packs documents into training sequences of several lengths with almost no padding.

Documents are cut into full windows of the longest length. What is left of each
goes to the tier of the shortest window that holds it. A tier's windows are
opened by its own documents, the longest tier first, and their gaps are filled
from shorter tiers. Windows of every tier are therefore full; each task leaves
at most one sequence that needs padding. No row is shuffled.

Each step group holds sequences of one length with the same number of tokens,
so that devices that train on a group finish together.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.llm.tokens import text_encoder, vocabulary_path
from casereports.sources.tables import read_table

_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
           "window long, step_group long")
_NAMES = [field.split()[0] for field in _PIECES.split(", ")]
_HELD_TOKENS = 1 << 20  # packed together; more documents fill gaps better and take more memory
_GROUP_TOKENS = 1 << 16


class _Piece:
    """Token ids of one document from ``start`` on."""

    __slots__ = ("doc_id", "doc_tokens", "ids", "start")

    def __init__(self, doc_id, start: int, ids: np.ndarray, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def cut(self, n: int) -> tuple[_Piece, _Piece]:
        return (_Piece(self.doc_id, self.start, self.ids[:n], self.doc_tokens),
                _Piece(self.doc_id, self.start + n, self.ids[n:], self.doc_tokens))


class _Packer:
    """Fills the windows of one task."""

    def __init__(self, windows: list[int], task: int):
        self.windows = sorted(windows)
        self.first_id = task << 32
        self.tiers = {w: deque() for w in self.windows}
        self.held = dict.fromkeys(self.windows, 0)  # tokens in each tier
        self.sequences = 0
        self.tokens = dict.fromkeys(self.windows, 0)
        self.rows: list[tuple] = []

    def add(self, piece: _Piece) -> None:
        longest = self.windows[-1]
        while len(piece.ids) >= longest:
            full, piece = piece.cut(longest)
            self.close([full], longest)
        self.hold(piece)

    def hold(self, piece: _Piece) -> None:
        if len(piece.ids):
            tier = next(w for w in self.windows if w >= len(piece.ids))
            self.tiers[tier].append(piece)
            self.held[tier] += len(piece.ids)

    def close(self, pieces: list[_Piece], window: int) -> None:
        offset, group = 0, self.tokens[window] // _GROUP_TOKENS
        group = self.first_id + group * len(self.windows) + self.windows.index(window)
        for p in pieces:
            self.rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens,
                              self.first_id + self.sequences, offset, window, group))
            offset += len(p.ids)
        self.sequences += 1
        self.tokens[window] += window

    def pack(self, last: bool) -> None:
        """Close every window that the held documents can fill; with ``last`` also the rest."""
        for at in range(len(self.windows) - 1, -1, -1):
            window = self.windows[at]
            while self.tiers[window] and (last or sum(self.held[w] for w in self.windows[: at + 1]) >= window):
                pieces, room = [], window
                while room and (piece := self.next_piece(at, room)):
                    if len(piece.ids) > room:
                        piece, rest = piece.cut(room)
                        self.hold(rest)
                    pieces.append(piece)
                    room -= len(piece.ids)
                self.close(pieces, window if not room else self.windows[-1])

    def next_piece(self, at: int, room: int) -> _Piece | None:
        """The window's own tier opens it; then comes the longest tier that surely fits, else the shortest one to cut."""
        if room == self.windows[at]:
            order = [self.windows[at]]
        else:
            below = self.windows[: at + 1]
            order = [w for w in reversed(below) if w <= room] + [w for w in below if w > room]
        for w in order:
            if self.tiers[w]:
                piece = self.tiers[w].popleft()
                self.held[w] -= len(piece.ids)
                return piece
        return None


def pack_documents(documents: DataFrame, windows: tuple[int, ...] = (128, 256, 512, 1024),
                   tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence and its ``ids``.

    Each document ends with ``end_id``. ``ids`` are little-endian unsigned 32-bit
    integers and ``start`` counts the document's ids before the piece. A sequence
    is ``window`` tokens long; only the last one of a task may need padding, up
    to the longest window. ``windows`` should be powers of two.

    A null text is an empty document: its end id alone. Null and repeated ids
    are kept; each row is packed as a document of its own.
    """
    path, windows = vocabulary_path(tokenizer_path), sorted(windows)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = text_encoder(path), _Packer(windows, TaskContext.get().partitionId())

        def rows() -> Iterator[pa.RecordBatch]:
            if packer.rows:
                columns = [pa.array(c, pa.binary() if name == "ids" else pa.int64())
                           for name, c in zip(_NAMES, zip(*packer.rows))]
                packer.rows = []
                yield pa.RecordBatch.from_arrays(columns, names=_NAMES)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.frombuffer(encoder.ids(text or "") + end, "<u4")
                packer.add(_Piece(doc_id, 0, ids, len(ids)))
                if sum(packer.held.values()) >= _HELD_TOKENS:
                    packer.pack(last=False)
                if len(packer.rows) >= 2000:
                    yield from rows()
        packer.pack(last=True)
        yield from rows()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs every document into sequences of at most 1,024 tokens, and returns a checksum of each piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "window", "step_group")
