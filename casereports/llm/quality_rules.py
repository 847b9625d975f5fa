"""Quality rules for documents, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores what was measured
and one bit for each failed rule. A policy is a named set of rules, so a new
policy needs no new pass over the texts, and how much each rule removes on its
own is a count over the bits.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casereports.sources.tables import read_table

_SYMBOLS = b"#*$%&|<>"
_WINDOW = 8
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words", "n_stuttered_words"]

#: Rules in the order of their bits, each true for a document that fails it.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "many_capitals": "100 * n_capital_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "stutter": "100 * n_stuttered_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
}
#: Versioned policies: the rules that a document must pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def repeated_window_words(words: list[bytes], window: int = _WINDOW) -> int:
    """Words that lie in a run of ``window`` words which occurs twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    runs, width, kinds = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), 1, len(numbers)
    while width < window:  # number the distinct runs of twice the width, until they are long enough
        step = min(width, window - width)
        runs = runs[:-step] * kinds + runs[step:]
        width += step
        if width < window and kinds**4 < 1 << 62:
            kinds *= kinds
            continue
        distinct, runs = np.unique(runs, return_inverse=True)
        kinds = len(distinct)
    if kinds == n:
        return 0
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: bytes) -> tuple[int, ...]:
    """The values of ``_MEASURES``. Words are runs of bytes other than space and U+0009 to U+000D."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace"))
    symbols = len(joined) - len(joined.translate(None, _SYMBOLS))
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_window_words(words), len(lines),
            sum(map(bytes.isupper, words)), sum(map(operator.eq, words, words[1:])))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [measure_text(t or b"") for t in batch["text"].cast(pa.binary()).to_pylist()]
        columns = np.array(values, np.int64).reshape(-1, len(_MEASURES)).T
        yield pa.RecordBatch.from_arrays([batch["rest"], batch["text"], *map(pa.array, columns)],
                                         names=["rest", "text", *_MEASURES])


def quality_ledger(documents: DataFrame, rules: dict[str, str] = RULES, with_text: bool = False) -> DataFrame:
    """One row for each document: ``rest`` (its other columns), the measurements and ``failures``.

    Bit i of ``failures`` is set if the document fails the i-th rule. A null or
    empty text has no words. No row is merged, dropped or moved.
    """
    rest = F.struct(*[documents[c] for c in documents.columns if c != "text"]).alias("rest")
    rows = documents.select(rest, "text")
    schema = T.StructType([rows.schema["rest"], rows.schema["text"], *(T.StructField(m, T.LongType()) for m in _MEASURES)])
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    ledger = rows.mapInArrow(_measure, schema).withColumn("failures", failures)
    return ledger if with_text else ledger.drop("text")


def policy_mask(policy: str, rules: dict[str, str] = RULES) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, name in enumerate(rules) if name in POLICIES[policy])


def passes(policy: str, rules: dict[str, str] = RULES) -> Column:
    """Whether a row of the ledger passes all rules of a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def rule_ablation(ledger: DataFrame, policy: str, rules: dict[str, str] = RULES) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many would be kept without it."""
    mask = policy_mask(policy, rules)
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    by_bits = ledger.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                               for i, name in enumerate(rules) if mask >> i & 1]))
    return (by_bits.select("failed", "n", rule.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures every document and judges it by the current policy."""
    ledger = quality_ledger(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select("rest.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")
