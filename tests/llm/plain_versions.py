"""Plain Python statements of what the corpus operators return, for small inputs.

They follow the definitions word for word and compare everything with everything.
Rows are (id, text) pairs; a null text is None.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANK = " \t\n\x0b\x0c\r"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def shared_lines(rows, min_documents=10):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[_lower(line.strip(BLANK))].add(i)
    gone = {key for key, ids in holders.items() if key and len(ids) >= min_documents}
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if _lower(line.strip(BLANK)) not in gone]
        out[i] = (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))
    return out


def quality(rows):
    out = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        out[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                  len(repeated), failed)
    return out


def near_duplicates(rows, size=4, percent=80):
    sets = {}
    for i, text in rows:
        words = WORD.findall(_lower(text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    holders = defaultdict(list)
    for i, own in sets.items():
        for shingle in own:
            holders[shingle].append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        for j, shared in Counter(j for s in own for j in holders[s] if j < i).items():
            if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def repeated_passages(rows, length=50):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first[data[k : k + length]] = min(i, first.get(data[k : k + length], i))
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < i:
                gone[k : k + length] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out[i] = (len(data), int(gone.sum()), spans, _sha(np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return out


def known_secrets(rows):
    forms = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
             ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile(r"[0-9a-f]+"), 0, 16)]
    out = {}
    for i, text in rows:
        found = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(forms)
                 for m in pattern.finditer(text or "") if len(m[group]) >= least]
        listed = ",".join(f"{forms[k][0]}:{a}:{b}" for a, k, b in sorted(found))
        out[i] = (*[sum(k == n for _, k, _ in found) for n in range(3)], _sha(listed), listed)
    return out


def token_ids(rows, tokenizer, end=(0,)):
    return {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end] for i, text in rows}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def ranked(rows, items, k=10):
    """Scores every document for every item."""
    words = [(i, re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text or ""))) for i, text in rows]
    words = [(i, Counter(found), len(found)) for i, found in words if found]
    total, holders = sum(n for _, _, n in words), Counter(t for _, found, _ in words for t in found)
    out = []
    for item, text in items:
        terms, best = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text or ""))), []
        for i, found, n in words:
            m = 100 - 90 + 90 * n * len(words) // total
            score = sum(int(1000 * math.log((2 * len(words) + 2) / (2 * holders[t] + 1))) * (1000000000 * found[t] // (1000 * found[t] + 8 * m))
                        for t in terms & found.keys())
            if score:
                best.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(best)[:k], 1)]
    return out


def near_spellings(words, least_length=7, least_count=2, ratio=10):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= least_length and n >= least_count}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {w: sorted((v for v in counts if one_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
