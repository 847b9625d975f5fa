"""Claim-level checks of drafted sections beyond the number check.

* :func:`sentence_trace` links each number of each sentence to the top-level
  evidence keys whose member vouches for it.
* :func:`term_grounding` flags reaction terms a text mentions that its packet
  does not contain. Candidate mentions come from an equi-join of the text's
  words with each term's first word, never by pairing every text with every
  term.
* :func:`claim_support` scores each sentence by the share of its content words
  that occur in the packet, a lexical stand-in for a second judging model.

All three are projections and joins of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casereports.functions.cells import strip_outer_space
from casereports.functions.numbers import (
    JSON_STRING_TOKEN,
    decode_json_string,
    is_valid_json,
    json_scalar_numbers,
    text_numbers,
)

# JSON tokens including structure, for attributing values to top-level members.
JSON_ANY_TOKEN = JSON_STRING_TOKEN + r"|-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|[{}\[\]:,]"
WORD = r"(?U)[\p{L}\p{N}]+"
# A word, or a single character that is neither part of a word nor white space.
WORD_OR_SIGN = r"(?U)[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"

# Common English function words ignored when scoring claim support.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "have", "in", "is", "it",
    "its", "of", "on", "or", "that", "the", "their", "there", "these", "this", "to", "was", "were",
    "which", "with",
]


def sentences(text: Column) -> Column:
    """Text cut after each '.', '!' or '?' followed by white space; pieces trimmed, empties dropped."""
    pieces = F.split(F.coalesce(text, F.lit("")), r"(?U)(?<=[.!?])(?=\s)")
    return F.filter(F.transform(pieces, strip_outer_space), lambda s: s != "")


def member_tokens(doc: Column) -> Column:
    """(key token, value token) pairs: every scalar token tagged with its top-level member's key.

    A fold over the document's tokens tracks nesting depth; at depth one, a
    string in key position opens a new member and is itself attributed to it.
    """
    tokens = F.regexp_extract_all(doc, F.lit(JSON_ANY_TOKEN), F.lit(0))
    init = F.struct(
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("key"),
        F.lit(False).alias("expect_key"),
        F.array().cast("array<struct<k:string,t:string>>").alias("out"),
    )

    def step(acc: Column, t: Column) -> Column:
        depth, key, expect, out = acc["depth"], acc["key"], acc["expect_key"], acc["out"]
        opening = t.isin("{", "[")
        closing = t.isin("}", "]")
        new_depth = F.when(opening, depth + 1).when(closing, depth - 1).otherwise(depth)
        is_value = ~t.isin("{", "}", "[", "]", ":", ",")
        is_key = is_value & (depth == 1) & expect & t.startswith('"')
        new_key = F.when(is_key, t).otherwise(key)
        new_expect = (
            F.when((t == "{") & (depth == 0), F.lit(True))
            .when((t == ",") & (depth == 1), F.lit(True))
            .when(is_key, F.lit(False))
            .otherwise(expect)
        )
        pair = F.named_struct(F.lit("k"), new_key, F.lit("t"), t)
        new_out = F.when(is_value & (depth >= 1), F.concat(out, F.array(pair))).otherwise(out)
        return F.named_struct(
            F.lit("depth"), new_depth, F.lit("key"), new_key, F.lit("expect_key"), new_expect, F.lit("out"), new_out
        )

    return F.aggregate(tokens, init, step)["out"]


def vouched_numbers(doc: Column) -> Column:
    """(key token, number) pairs: each number a document vouches for with its top-level member's key."""
    pairs = F.transform(member_tokens(doc), lambda p: F.transform(
        json_scalar_numbers(p["t"]), lambda n: F.named_struct(F.lit("k"), p["k"], F.lit("n"), n)))
    found = F.array_distinct(F.filter(F.flatten(pairs), lambda v: v["k"].isNotNull()))
    return F.when(is_valid_json(doc), found).otherwise(F.array().cast("array<struct<k:string,n:string>>"))


def sentence_trace(drafts: DataFrame) -> DataFrame:
    """One row per draft, sentence and distinct number, with the evidence keys vouching for it.

    A packet is read once per draft, before its text is cut into sentences.
    """
    packets = drafts.select("draft_id", "generated_text", vouched_numbers(F.col("evidence_json")).alias("vouched"))
    d = packets.select("draft_id", F.posexplode(sentences(F.col("generated_text"))).alias("pos", "sentence"), "vouched")
    per_number = d.select(
        "draft_id",
        (F.col("pos") + 1).cast("int").alias("sentence_ord"),
        "sentence",
        F.explode(F.array_distinct(text_numbers(F.col("sentence")))).alias("number"),
        "vouched",
    )
    vouching = F.filter("vouched", lambda v: v["n"] == F.col("number"))
    keys = F.array_sort(F.array_distinct(F.transform(vouching, lambda v: decode_json_string(v["k"]))))
    return per_number.select("draft_id", "sentence_ord", "number", "sentence", keys.alias("supporting_keys"))


def normal_term(c: Column) -> Column:
    """A term as it is compared: trimmed and lower-cased."""
    return F.lower(strip_outer_space(c))


def reaction_vocabulary(prepared: DataFrame) -> DataFrame:
    """Distinct reaction terms, trimmed and lower-cased, with the word or sign each one is looked up by.

    It is the term's first word, or its first sign if the term has no word.
    """
    terms = prepared.where(F.col("patient_reaction_reactionmeddrapt").isNotNull()).select(
        normal_term(F.col("patient_reaction_reactionmeddrapt")).alias("term")
    ).distinct()
    word = F.regexp_extract("term", WORD, 0)
    return terms.withColumn("first_word", F.when(word != "", word).otherwise(F.regexp_extract("term", WORD_OR_SIGN, 0)))


def mention_pattern(term: Column) -> Column:
    """Regex matching ``term`` literally with no letter or digit directly before or after it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.concat(F.lit(r"(?U)(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))


def packet_strings(doc: Column) -> Column:
    """Every key and string value of a JSON packet at any depth, trimmed and lower-cased."""
    strings = F.regexp_extract_all(doc, F.lit(JSON_STRING_TOKEN), F.lit(0))
    return F.array_distinct(F.transform(strings, lambda s: normal_term(decode_json_string(s))))


def mentioned_terms(texts: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """``texts`` with a row for each vocabulary ``term`` that their lower-cased ``text`` mentions.

    Candidates come from an equi-join of each text's distinct words and signs
    with those the terms are looked up by, so a text meets only the terms that
    could occur in it. Only ``key`` takes part in that join; the text is fetched
    for the candidates, which an exact whole-term match confirms.
    """
    words = texts.select(key, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD_OR_SIGN), F.lit(0)))).alias("first_word"))
    candidates = words.join(vocabulary.select("first_word", "term"), "first_word").select(key, "term")
    return candidates.join(texts, key).where(F.regexp_like(F.col("text"), mention_pattern(F.col("term"))))


def term_grounding(drafts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Reaction terms each draft mentions that its packet does not contain."""
    texts = drafts.dropDuplicates(["draft_id"]).select(
        "draft_id", "dataset_id", "section_id", F.lower(F.coalesce("generated_text", F.lit(""))).alias("text"),
        packet_strings(F.col("evidence_json")).alias("packet"))
    return mentioned_terms(texts, "draft_id", vocabulary).where(~F.array_contains("packet", F.col("term"))).select(
        "draft_id", "term", "dataset_id", "section_id")


def content_words(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.array_distinct(
        F.filter(words, lambda w: (F.length(w) > 1) & ~w.rlike(r"^[0-9]+$") & ~F.array_contains(stop, w))
    )


def claim_support(drafts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per draft and sentence: share of content words found in the packet's words, and a flag.

    A sentence is supported when at least ``threshold`` of its content words
    occur among the words of the packet's keys and string values; sentences
    without content words are supported.
    """
    per = drafts.select(
        "draft_id",
        "dataset_id",
        "report_id",
        "section_id",
        F.posexplode(sentences(F.col("generated_text"))).alias("pos", "sentence"),
        content_words(F.array_join(F.regexp_extract_all("evidence_json", F.lit(JSON_STRING_TOKEN), F.lit(0)), " ")).alias("vocab"),
    )
    words = content_words(F.col("sentence"))
    shared = F.size(F.array_intersect(words, F.col("vocab")))
    total = F.size(words)
    score = F.when(total == 0, F.lit(1.0)).otherwise(shared / total)
    return per.select(
        "draft_id",
        "dataset_id",
        "report_id",
        "section_id",
        (F.col("pos") + 1).cast("int").alias("sentence_ord"),
        "sentence",
        score.cast("double").alias("support"),
        (score >= threshold).alias("is_supported"),
    )


def judge_sections(drafts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per draft: how many sentences the lexical judge finds supported, and its verdict.

    ``claims_supported`` holds when every sentence is supported; ``judged_grounded``
    also requires the number check to pass.
    """
    from casereports.operators.grounding import with_verdict

    per = claim_support(drafts, threshold).groupBy("draft_id").agg(
        F.count("*").cast("int").alias("n_sentences"),
        F.count_if("is_supported").cast("int").alias("n_supported"),
        F.min("support").alias("min_support"),
    )
    graded = with_verdict(drafts).select("draft_id", "dataset_id", "report_id", "section_id", "is_grounded")
    out = graded.join(per, "draft_id", "left")
    return out.select(
        "draft_id",
        "dataset_id",
        "report_id",
        "section_id",
        F.coalesce("n_sentences", F.lit(0)).alias("n_sentences"),
        F.coalesce("n_supported", F.lit(0)).alias("n_supported"),
        F.coalesce("min_support", F.lit(1.0)).alias("min_support"),
        (F.coalesce("n_sentences", F.lit(0)) == F.coalesce("n_supported", F.lit(0))).alias("claims_supported"),
        "is_grounded",
        ((F.coalesce("n_sentences", F.lit(0)) == F.coalesce("n_supported", F.lit(0))) & F.col("is_grounded")).alias(
            "judged_grounded"
        ),
    )
