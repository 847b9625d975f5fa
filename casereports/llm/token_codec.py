"""Compresses token ids with an adaptive range coder, a block at a time.

Each id is predicted from the two ids before it, from one, or from none. Tables
remember which id came last after each pair and after each single id. Adaptive
odds mix the three: they say how often the pair's guess is right, the single
id's guess, or neither, given which guesses exist and whether they agree. If
neither is right, the id is coded by its frequency so far. A block starts with
empty tables, so each can be decoded alone, and it has checksums of its code and
its ids.

A block's ids are laid out in lanes that advance together and share the tables,
so that numpy handles one id of every lane per step. Encoder and decoder make
the same updates in the same order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TKB1"
_HEADER = struct.Struct("<4sIIIIIII")  # magic, ids, lanes, vocabulary, words, table bytes, crc of code, crc of ids
_LANES, _STEPS = 4096, 256
_PAIRS = 18  # bits of a pair's place in its table
_ODDS, _IDS = np.uint64(12), np.uint64(18)  # bits of the sum of odds and of the sum of all ids' frequencies
_TOP, _LEAST = np.uint64(1 << 48), np.uint64(1 << 40)
_WORD, _TO_WORD = np.uint64(16), np.uint64(48)


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Whole numbers over zero in proportion to each row of counts, with the sum ``total``."""
    room = total - counts.shape[-1]
    out = 1 + counts * room // np.maximum(counts.sum(-1, keepdims=True), 1)
    out[..., 0] += total - out.sum(-1)
    return out


class _Model:
    """Guesses and frequencies; changed in the same way while encoding and decoding.

    Guesses are held plus one, so that zero means none. An outcome is four times
    the situation, of eight, plus which guess was right, or 2 for neither.
    """

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.pairs, self.singles = np.zeros(1 << _PAIRS, np.uint32), np.zeros(vocabulary, np.uint32)
        self.pair = self.single = np.zeros(lanes, np.int64)
        self.counts = np.ones((8, 4), np.int64) * [1, 1, 1, 0]
        self.seen, self.new, self.steps = np.zeros(vocabulary, np.int64), [], 0
        self.count()

    def count(self) -> None:
        """Work out the frequencies of ids from all ids so far.

        One more place, which stands for no id, takes up the whole range.
        """
        if self.new:
            self.seen += np.bincount(np.concatenate(self.new), minlength=self.vocabulary)
            self.new = []
        share = _shares(self.seen, 1 << int(_IDS))
        self.start = np.r_[np.cumsum(share) - share, 0].astype(np.uint64)
        self.share = np.r_[share, 1 << int(_IDS)].astype(np.uint64)
        self.slots = None

    def id_at(self, slot: np.ndarray) -> np.ndarray:
        if self.slots is None:
            self.slots = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.share[:-1].astype(np.int64))
        return self.slots.take(slot.astype(np.int64), mode="clip")

    def guess(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both guesses of every lane, and four times its situation."""
        if self.steps % 4 == 0:
            odds = np.zeros((8, 4), np.uint64)
            odds[:, :3] = _shares(self.counts[:, :3], 1 << int(_ODDS))
            self.odds, self.before = odds.ravel(), (np.cumsum(odds, 1) - odds).ravel()
        two, one = self.pairs.take(self.pair), self.singles.take(self.single)
        return two, one, (two != 0) * 16 + (one != 0) * 8 + (two == one) * 4

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        self.counts += np.bincount(outcome, minlength=32).reshape(8, 4)
        self.pairs[self.pair] = self.singles[self.single] = ids + np.uint32(1)  # of lanes with one place, the last stays
        mixed = (self.single.astype(np.uint32) * np.uint32(0x9E3779B1) ^ ids) * np.uint32(0x85EBCA6B)
        self.pair, self.single = (mixed >> np.uint32(32 - _PAIRS)).astype(np.int64), ids.astype(np.int64)
        self.new.append(ids)
        self.steps += 1
        if self.steps % 32 == 0 or self.steps in (1, 2, 4, 8, 16):
            self.count()


class _Lanes:
    """The range of every lane: ``span`` numbers from ``low`` on."""

    def __init__(self, lanes: int):
        self.low, self.span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))

    def narrow(self, start: np.ndarray, share: np.ndarray, unit: np.ndarray) -> None:
        self.low += start * unit
        self.span = share * unit

    def settled(self) -> np.ndarray:
        """Lanes whose highest word can't change any more; a range about to run out is cut so that it can't."""
        same = (self.low ^ (self.low + self.span)) < _TOP
        if len(short := np.flatnonzero((self.span < _LEAST) & ~same)):
            self.span[short] = -self.low[short] & (_LEAST - np.uint64(1))
            same[short] = True
        return same

    def shift(self, at: np.ndarray) -> None:
        by = at * _WORD
        self.low <<= by
        self.span <<= by


def encode_block(ids: np.ndarray, table: bytes = b"") -> bytes:
    """One block: its header, ``table`` as it is (what the caller wants to keep with the ids), and the code."""
    n = len(ids)
    lanes = max(1, min(_LANES, -(-n // _STEPS)))
    steps = -(-n // lanes)
    vocabulary = int(ids.max(initial=0)) + 1
    grid = np.zeros(lanes * steps, np.uint32)
    grid[:n] = ids
    model, coder, of, words = _Model(lanes, vocabulary), _Lanes(lanes), [], []
    for now in np.ascontiguousarray(grid.reshape(lanes, steps).T):
        two, one, outcome = model.guess()
        guessed = now + np.uint32(1)
        missed = guessed != two
        outcome += missed
        outcome += missed & (guessed != one)
        coder.narrow(model.before.take(outcome), model.odds.take(outcome), coder.span >> _ODDS)
        place = (now.astype(np.int64) - vocabulary) * (outcome & 3 == 2) + vocabulary
        coder.narrow(model.start.take(place), model.share.take(place), coder.span >> _IDS)
        while len(lane := np.flatnonzero(at := coder.settled())):
            of.append(lane.astype(np.uint16))
            words.append((coder.low.take(lane) >> _TO_WORD).astype("<u2"))
            coder.shift(at)
        model.learn(now, outcome)
    last = coder.low + (_LEAST - np.uint64(1)) & ~(_LEAST - np.uint64(1))  # within the range; zeros follow two words
    for shift in (48, 32):
        of.append(np.arange(lanes, dtype=np.uint16))
        words.append((last >> np.uint64(shift)).astype("<u2"))
    of = np.concatenate(of)
    words = np.concatenate(words)[np.argsort(of, kind="stable")]
    code = np.bincount(of, minlength=lanes).astype("<u4").tobytes() + words.tobytes()
    return _HEADER.pack(MAGIC, n, lanes, vocabulary, len(words), len(table), zlib.crc32(table + code),
                        zlib.crc32(ids.astype("<u4").tobytes())) + table + code


def block_at(data: memoryview, at: int) -> tuple[int, bytes, int]:
    """Number of ids, table and end of the block that starts at ``at``, without decoding it."""
    magic, n, lanes, _, words, table, _, _ = _HEADER.unpack_from(data, at)
    if magic != MAGIC:
        raise ValueError(f"no token block at byte {at}")
    begin = at + _HEADER.size
    return n, bytes(data[begin : begin + table]), begin + table + 4 * lanes + 2 * words


def decode_block(data: memoryview, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at ``at``; raises ValueError if a checksum differs."""
    _, n, lanes, vocabulary, n_words, table, code_crc, ids_crc = _HEADER.unpack_from(data, at)
    begin, end = at + _HEADER.size, block_at(data, at)[2]
    if zlib.crc32(data[begin:end]) != code_crc:
        raise ValueError(f"damaged token block at byte {at}")
    counts = np.frombuffer(data, "<u4", lanes, begin + table).astype(np.int64)
    words = np.r_[np.frombuffer(data, "<u2", n_words, begin + table + 4 * lanes), np.zeros(1, "<u2")].astype(np.uint64)
    ends = np.cumsum(counts)
    following = ends - counts

    def read(at: np.ndarray) -> np.ndarray:
        place = following.take(at)
        following[at] = place + 1
        return words.take(np.where(place < ends.take(at), place, n_words))

    model, coder, code = _Model(lanes, vocabulary), _Lanes(lanes), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << _WORD | read(np.arange(lanes))
    grid = np.zeros((-(-n // lanes), lanes), np.uint32)
    for now in grid:
        two, one, outcome = model.guess()
        unit = coder.span >> _ODDS
        slot = (code - coder.low) // unit
        outcome += (slot >= model.before.take(outcome + 1)).astype(np.int64) + (slot >= model.before.take(outcome + 2))
        coder.narrow(model.before.take(outcome), model.odds.take(outcome), unit)
        unit = coder.span >> _IDS
        which = outcome & 3
        place = (model.id_at((code - coder.low) // unit) - vocabulary) * (which == 2) + vocabulary
        coder.narrow(model.start.take(place), model.share.take(place), unit)
        now[:] = place * (which == 2) + (two.astype(np.int64) - 1) * (which == 0) + (one.astype(np.int64) - 1) * (which == 1)
        while len(lane := np.flatnonzero(at := coder.settled())):
            coder.shift(at)
            code <<= at * _WORD
            code[lane] |= read(lane)
        model.learn(now, outcome)
    ids = grid.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != ids_crc:
        raise ValueError(f"damaged token block at byte {at}")
    return ids
