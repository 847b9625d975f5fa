"""Ranked search, byte-level BPE and spelling groups against plain versions, and on odd rows."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken

import plain_versions as plain
from casereports.llm import byte_pairs, ranked_search, spelling


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with words of very different frequency, copies, and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioutnrsdlé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choice(words[: rng.choice([5, 40, 300])]).title() for _ in range(rng.randint(1, 120))) for _ in range(150)]
    texts += [texts[3]] * 25 + [None, "", " -- ", "one", "ONE, two; 2 日本語 one", "x" * 5000]
    return [(7 * i % 181, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3).cache()


@pytest.mark.parametrize("k, segment_bytes", [(10, 1 << 24), (3, 4000), (1, 1)])
def test_ranked_search(spark, documents, rows, tmp_path, k, segment_bytes):
    items = [(i, " ".join((text or "").split()[:12])) for i, text in rows[::6]] + [(900, "one"), (901, None), (902, "!"), (903, "unheard")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    index = ranked_search.build_index(documents, str(tmp_path / "index"), segment_bytes)
    got = sorted(tuple(r) for r in ranked_search.search(index, queries.union(queries), str(tmp_path), k).collect())
    assert got == sorted(plain.ranked(rows, items, k))


def test_queries_in_several_blocks(spark, documents, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(ranked_search, "_QUERY_BYTES", 500)
    items = [(i, text) for i, text in rows[:40]]
    index = ranked_search.build_index(documents, str(tmp_path / "index"))
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"), str(tmp_path))
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain.ranked(rows, items))


def test_ranked_search_of_odd_rows(spark, tmp_path):
    odd = [(None, "same words here"), (None, None), (4, "same words here"), (4, "same words here"), (2, "words"), (9, "other")]
    docs = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "1 AS term", "2 AS segment", "3 AS docs")
    items = [(None, "same words"), (1, "same"), (1, "words")]
    queries = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "5 AS query")
    index = ranked_search.build_index(docs, str(tmp_path / "index"))
    assert sorted(map(str, map(tuple, ranked_search.search(index, queries, str(tmp_path)).collect()))) == sorted(map(str, plain.ranked(odd, items)))
    empty = ranked_search.build_index(docs.limit(0), str(tmp_path / "none"))
    assert ranked_search.search(empty, queries, str(tmp_path / "a")).count() == 0
    assert ranked_search.search(index, queries.limit(0), str(tmp_path / "b")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


TEXTS = [None, "", " ", "  two  spaces \n\n and lines\t", "It's we'll THEY'D 12 345 x²", "日本語のとても長い文章" * 30, "x" * 100_000, "=" * 999,
         "abcabcabd" * 60, "\u0000\u001c\u0085  é ՘ ꟎ 𑷠 🙂🏽", "<|endoftext|> naïve Übergröße", "xaaaaaay" * 40]


def test_byte_pairs_match_the_library(spark, vocabulary):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("library", pat_str=pattern, mergeable_ranks=byte_pairs.read_ranks(vocabulary), special_tokens={})
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("aeinrst  \n.,é語0'", k=rng.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS ids", "2 AS decoded").repartition(3)
    coded = byte_pairs.encode_documents(docs, vocabulary, with_bytes=True).cache()
    got = {r.doc_id: r for r in coded.collect()}
    assert {i: r.ids for i, r in got.items()} == {i: library.encode_ordinary(text or "") for i, text in enumerate(texts)}
    assert {i: bytes(r.decoded).decode() for i, r in got.items()} == {i: text or "" for i, text in enumerate(texts)}
    assert {tuple(r) for r in byte_pairs.decode_documents(coded, vocabulary).collect()} == {(i, r.decoded) for i, r in got.items()}
    assert byte_pairs.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_byte_pairs_forget_words(vocabulary, monkeypatch):
    coder = byte_pairs.BytePairs(vocabulary)
    once = coder.encode(["some unheardof words", "words unheardof"]).to_pylist()
    monkeypatch.setattr(byte_pairs, "_WORDS", 2)
    assert coder.encode(["some unheardof words", "words unheardof"]).to_pylist() == once and len(coder.numbers) == 4


def test_encoded_documents(spark, tmp_path, vocabulary):
    spark.createDataFrame([(1, "Hello, hello"), (None, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in byte_pairs.encoded_documents(spark, str(tmp_path), vocabulary).collect()}
    ids = byte_pairs.BytePairs(vocabulary).encode(["Hello, hello"]).to_pylist()[0]
    digest = lambda data: sha256(data).hexdigest()
    assert got == {1: (len(ids), digest(",".join(map(str, ids)).encode()), digest(b"Hello, hello")), None: (0, digest(b""), digest(b""))}


def test_spelling_variants(spark, tmp_path):
    rng = random.Random(8)
    # Made-up words, some with up to two characters changed.
    words = ["".join(rng.choice("aabbcé") for _ in range(rng.randint(6, 8))) for _ in range(60)]
    found = []
    for word in words:
        found += [word] * rng.choice([1, 2, 30, 400, 5000])
        for _ in range(12):
            changed = list(word)
            for _ in range(rng.randint(1, 2)):
                i = rng.randrange(len(changed))
                changed[i] = rng.choice(["", "a", "b", "ç", changed[i] * 2])
            found += ["".join(changed)] * rng.choice([1, 2, 3, 25])
    occurrences = spark.createDataFrame([(w,) for w in [*found, None, ""]], "word string").selectExpr("word", "1 AS n", "2 AS prefix").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(occurrences, str(tmp_path / "a")).collect()}
    want = plain.near_spellings(found)
    assert got == want
    assert any(root != form for form, root, *_ in want.values() if form) and any(n > 5 for _, _, _, n, _ in want.values())
    assert spelling.spelling_variants(occurrences.limit(0), str(tmp_path / "b")).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Überlong WORDÀS short x_abcdefgh9"), (2, None), (None, "sevenly")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.document_words(docs).collect()] == [(1, "Überlong"), (1, "abcdefgh"), (None, "sevenly")]
