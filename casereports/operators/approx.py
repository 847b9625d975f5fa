"""Approximate dataset dashboards for very large inputs.

* Distinct cases per dataset come from HyperLogLog sketches
  (``approx_count_distinct``): each task ships one small sketch per dataset,
  never the case ids.
* Leading reaction terms come from counts per term, summed up in each task before
  they are shuffled. Every term is counted, so the figures are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casereports.operators.prepare import CASE_KEY, FILE_ORDER


def approx_case_volume(prepared: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cases (null id counted as one case) and serious share per dataset.

    The serious share needs each case's first row, so it is taken from a
    per-case ``min_by`` aggregate whose partial step keeps one row per case
    and task; the case count uses only the sketch.
    """
    sketch = prepared.groupBy("dataset_id").agg(
        F.approx_count_distinct("safetyreportid", rsd).alias("ids"),
        F.max(F.col("safetyreportid").isNull().cast("int")).alias("has_null"),
    )
    firsts = prepared.groupBy(*CASE_KEY).agg(F.min_by("is_serious", F.struct(*FILE_ORDER)).alias("s"))
    share = firsts.groupBy("dataset_id").agg((F.count_if("s") / F.count("*")).alias("estimated_serious_share"))
    return sketch.join(share, "dataset_id").select(
        "dataset_id",
        (F.col("ids") + F.col("has_null")).cast("double").alias("estimated_cases"),
        F.col("estimated_serious_share").cast("double"),
    )


def approx_top_reactions(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Up to k leading reaction terms per dataset with their counts, in one pass.

    Memory stays bounded without a limit on terms: grouped counts spill to disk.
    """
    counts = prepared.where(F.col("patient_reaction_reactionmeddrapt").isNotNull()).groupBy(
        "dataset_id", F.col("patient_reaction_reactionmeddrapt").alias("reaction")
    ).agg(F.count("*").cast("double").alias("estimated_n"))
    leading = Window.partitionBy("dataset_id").orderBy(F.col("estimated_n").desc(), F.col("reaction").asc())
    return counts.withColumn("ord", F.row_number().over(leading).cast("int")).where(F.col("ord") <= k)
