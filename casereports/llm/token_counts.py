"""Counts the tokens of each document without keeping any token ids.

A word's tokens are counted once in a Python worker and then looked up for
every document that holds the word, so the work per word is a table lookup.
The lookup table is kept per worker and bounded; no word leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.llm.tokens import text_encoder, vocabulary_path
from casereports.sources.tables import read_table


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` of every row's whole text, in the rows' order.

    A null text counts as an empty one; null and repeated ids are kept as they are.
    """
    path = vocabulary_path(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            tokens = [encoder.count(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long"), "text",
                            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 512 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
