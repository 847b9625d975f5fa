"""Turns a raw corpus into packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, tables_dir) that works on all that the
stage before has kept. Its result is written and read again, so a stage can be
repeated alone and no plan grows over stages. All stages but the last return the
columns of the documents they were given.

Odd rows: null texts have no words and go in the first stage. Rows without an id
are kept unless their own text fails. Further columns are carried along under
their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.llm.decontamination import benchmark_matches
from casereports.llm.line_dedup import drop_lines, line_keep_bitmaps
from casereports.llm.near_duplicates import near_duplicate_groups
from casereports.llm.packing import pack_documents
from casereports.llm.quality_rules import passes, quality_ledger
from casereports.sources.tables import read_table
from casereports.storage import new_run_dir


def _documents(docs: DataFrame, rows: DataFrame, text: str) -> DataFrame:
    """Rows of ``rest`` and a text column with the columns of ``docs``."""
    own = {c: F.col("rest").getField(c) for c in docs.columns if c != "text"} | {"text": F.col(text)}
    if "n_chars" in own:
        own["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[own[c].alias(c) for c in docs.columns])


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without those whose id and text ``gone`` names; documents without an id are told apart by text."""
    same = docs["doc_id"].cast("long").eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["text_key"])
    return docs.join(gone, same, "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return _documents(docs, quality_ledger(docs, with_text=True).where(passes("v1")), "text")


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold, each of which stays in one document.

    So one of many copies of a text stays whole. Documents that have nothing left are
    left out. Those of which less than half would be left stay whole: they are near
    copies of others, and the next stage keeps one of each group.
    """
    kept = drop_lines(docs, line_keep_bitmaps(docs, keep_first=True, keep_repeats=True), least_share=0.5)
    return _documents(docs, kept.where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"[^ \t-\r]")), "kept_text")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("NOT kept").select("doc_id", "text_key"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id", "text_key").distinct())


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of up to 1,024 tokens, one row for each piece of a document."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences."""
    docs, path = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        out = f"{path}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
