"""What case narratives say, checked against the facts of their dataset and the coded reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casereports.functions.numbers import text_numbers, unsupported
from casereports.operators.claims import mentioned_terms, normal_term, reaction_vocabulary
from casereports.operators.prepare import CASE_KEY, FILE_ORDER
from casereports.sources.ingest import ROW_KEY


def fact_numbers(facts: DataFrame) -> DataFrame:
    """Per dataset the distinct numbers its facts state: every count and the number tokens of labels and texts."""
    stated = F.concat(
        F.when(F.col("n").isNotNull(), F.array(F.col("n").cast("string"))).otherwise(F.array().cast("array<string>")),
        text_numbers(F.col("label")), text_numbers(F.col("text")))
    return facts.select("dataset_id", F.explode(stated).alias("number")).groupBy("dataset_id").agg(
        F.collect_set("number").alias("fact_numbers"))


def case_narrative_numbers(delivered: DataFrame, facts: DataFrame) -> DataFrame:
    """Per case with a narrative: the numbers its narratives state, and those no fact of the dataset states.

    ``delivered`` may hold copies of rows. Texts become number tokens where they
    are read, so no narrative is shuffled.
    """
    found = delivered.where(F.col("case_narrative").isNotNull()).select(
        *CASE_KEY, *FILE_ORDER, text_numbers(F.col("case_narrative")).alias("numbers")).dropDuplicates(ROW_KEY)
    entry = F.struct(*FILE_ORDER, "numbers")
    cases = found.groupBy(*CASE_KEY).agg(
        F.count("*").alias("n_narratives"), F.array_sort(F.collect_list(entry)).alias("entries"))
    return cases.join(fact_numbers(facts), "dataset_id", "left").select(
        *CASE_KEY, "n_narratives", F.flatten(F.col("entries.numbers")).alias("numbers"), "fact_numbers",
    ).select(*CASE_KEY, "n_narratives", "numbers",
             unsupported(F.col("numbers"), F.col("fact_numbers")).alias("unsupported_numbers"))


def uncoded_narrative_reactions(delivered: DataFrame) -> DataFrame:
    """Reaction terms that a case's narratives mention and its coded reactions lack, with the number of narratives.

    The vocabulary is every coded reaction of any case. ``delivered`` may hold copies
    of rows, which count once. Terms within longer terms count too, and so do
    negated ones.
    """
    reaction = normal_term(F.col("patient_reaction_reactionmeddrapt"))
    row = F.struct(*ROW_KEY)
    told = delivered.where("case_narrative IS NOT NULL").select(row.alias("row"), *CASE_KEY, F.lower("case_narrative").alias("text"))
    found = mentioned_terms(told, "row", reaction_vocabulary(delivered).where("term != ''"))
    mentions = found.groupBy(*CASE_KEY, "term").agg(F.count_distinct("row").alias("n_narratives"))
    coded = delivered.select("dataset_id", F.col("safetyreportid").alias("coded_id"), reaction.alias("term")).where("term IS NOT NULL").distinct()
    return mentions.join(coded, (mentions["dataset_id"] == coded["dataset_id"]) & (mentions["term"] == coded["term"])
                         & mentions["safetyreportid"].eqNullSafe(coded["coded_id"]), "left_anti")
