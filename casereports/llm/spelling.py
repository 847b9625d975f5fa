"""Groups the spellings of a word: finds words that differ in one character.

Each word gets a terminator, and all rotations of all words are sorted. A rotation
that ends in the character that differs shares everything before it with that of the
other word; and a word with one character less is, rotated as a whole, just that
beginning. So near words stand together as a range of rotations with a common prefix.
A range holds at most one word for each character that can stand in the gap. A scan
of it gives each word the number of its near words and the most frequent of them;
pairs are never listed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casereports.storage import write_table

END = "\n"  # the terminator, which stands in no word
WORD_CHARACTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 7
LEAST_COUNT = 2
LEAST_RATIO = 10  # how much more frequent than a misspelling its form is


def document_words(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every word of at least ``least_length`` letters in the whole texts.

    Words are runs of Latin letters, with A-Z in lower case. A null text has none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{WORD_CHARACTERS}{{{least_length},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word"))


def word_counts(words: DataFrame, path: str, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Write the distinct ``word`` values with their number ``n`` to a new ``path`` and return them.

    Null, short and rare words are left out. A very frequent word is counted within
    each task first, so it costs no more than any other.
    """
    counts = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return write_table(counts.where(F.col("n") >= least_count), path)


def _neighbours(members: Column) -> Column:
    """Each word of a range with its number of near words there and the first of them in the order of ``members``.

    Members are either whole words or have one character left out. At most one is whole.
    """
    gaps = F.filter(members, lambda m: ~m["is_whole"])
    whole = F.get(F.filter(members, lambda m: m["is_whole"]), F.lit(0))
    longer = F.filter(gaps, lambda m: m["is_first"])

    def name(m: Column) -> Column:
        return F.when(m.isNotNull(), F.struct(m["order"].alias("order"), m["word"].alias("word")))

    def entry(m: Column, count: Column, near: Column) -> Column:
        return F.struct(m["word"].alias("word"), (-m["order"]).alias("n"), count.cast("long").alias("n_near"), near.alias("near"))

    def in_gap(m: Column) -> Column:
        other = name(F.get(gaps, F.when(F.get(gaps, F.lit(0))["word"] == m["word"], 1).otherwise(0)))
        shorter = F.when(m["is_first"], name(whole))
        return entry(m, F.size(gaps) - 1 + shorter.isNotNull().cast("int"), F.least(other, shorter))

    of_whole = F.transform(F.filter(members, lambda m: m["is_whole"]), lambda m: entry(m, F.size(longer), name(F.get(longer, F.lit(0)))))
    return F.concat(F.transform(gaps, in_gap), of_whole)


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` and ``near``: how many words differ in one character, and the most frequent of them.

    ``counts`` has distinct words with their ``n``. Among equally frequent words the
    smallest is taken. ``near`` is null if there is none, else it has ``word`` and
    ``order``, the negative of its ``n``.
    """
    at = F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("at")
    # Leaving out any of several equal neighbours gives the same shorter word, which counts once.
    gaps = counts.select("word", "n", at).select(
        F.expr(f"concat(substr(word, at + 1), '{END}', substr(word, 1, at - 1))").alias("prefix"), "word", "n", F.lit(False).alias("is_whole"),
        F.expr("at = 1 OR substr(word, at, 1) != substr(word, at - 1, 1)").alias("is_first"))
    whole = counts.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at")).select(
        F.expr(f"concat(substr(word, at + 1), '{END}', substr(word, 1, at))").alias("prefix"), "word", "n", F.lit(True), F.lit(False))
    rotations = gaps.union(whole).repartitionByRange("prefix").sortWithinPartitions("prefix")
    member = F.struct((-F.col("n")).alias("order"), "word", "is_whole", "is_first")
    ranges = rotations.groupBy("prefix").agg(F.array_sort(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    found = ranges.select(F.inline(_neighbours(F.col("members"))))
    alone = counts.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast(found.schema["near"].dataType))
    return found.union(alone).groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def _roots(forms: DataFrame, steps: int, path: str) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow from it in up to ``steps`` steps.

    Each round doubles the steps taken so far.
    """
    roots = write_table(forms.select("word", F.col("form").alias("root")), f"{path}/0")
    for turn in range(1, 1 + math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("last"))
        roots = write_table(roots.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root")), f"{path}/{turn}")
    return roots


def spelling_variants(words: DataFrame, path: str, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Distinct words with their number of near words, the form each is probably a spelling of, and that form's root.

    ``words`` has a ``word`` per occurrence. A word's ``form`` is its most frequent
    near word, if that is at least ``least_ratio`` times as frequent, else null.
    ``root`` is where the forms of forms end, the word itself if it has none. Tables
    are written below ``path``.
    """
    counts = word_counts(words, path + "/counts", least_length, least_count)
    is_form = -F.col("near.order") >= least_ratio * F.col("n")
    near = write_table(near_words(counts).select(
        "word", "n", "n_near", F.when(is_form, F.col("near.word")).alias("form"), F.when(is_form, -F.col("near.order")).alias("form_n")), path + "/near")
    # Each form is so many times as frequent as the one before, which bounds their number.
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = _roots(near.where("form IS NOT NULL"), math.floor(math.log(most, least_ratio)) + 1, path + "/roots")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
