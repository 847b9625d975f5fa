"""Row preparation and case deduplication.

A case is a ``(dataset_id, safetyreportid)`` pair; ids compare exactly and all
rows of a dataset without an id form one case. File order is ``loaded_at``,
then ``source_file``, then ``row_pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casereports.functions.cells import (
    age_band,
    flag_serious,
    parse_age,
    parse_report_date,
    report_version,
)
from casereports.schema import SERIOUSNESS_CRITERIA

CASE_KEY = ["dataset_id", "safetyreportid"]
FILE_ORDER = ["loaded_at", "source_file", "row_pos"]

# The prepared columns that row- and case-grain facts read. Free text such as
# the narrative is left out, so a facts run never copies it.
FACT_ROW_COLUMNS = CASE_KEY + FILE_ORDER + [
    "receive_date",
    "is_serious",
    "age_group",
    "patient_patientsex",
    "occurcountry",
    "patient_reaction_reactionmeddrapt",
    "patient_reaction_reactionoutcome",
] + SERIOUSNESS_CRITERIA


def prepare_case_rows(rows: DataFrame) -> DataFrame:
    """Add receive_date, is_serious, age and age_group to ingested rows."""
    return (
        rows.withColumn("receive_date", parse_report_date(F.col("receivedate")))
        .withColumn("is_serious", flag_serious(F.col("serious")))
        .withColumn("age", parse_age(F.col("patient_patientonsetage")))
        .withColumn("age_group", age_band(F.col("age")))
    )


def _first_per_case(prepared: DataFrame, order) -> DataFrame:
    # row_number() == 1 plans as a per-partition group limit before the shuffle
    # and a final one after it, so even a hot case (such as the null id of a
    # large dataset) sends at most one row per map task across the network.
    # Sorting by a number first spares comparing ids that begin alike.
    w = Window.partitionBy(F.xxhash64(*CASE_KEY), *CASE_KEY).orderBy(*order)
    return (
        prepared.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedup_cases(prepared: DataFrame) -> DataFrame:
    """The whole first row, in file order, of every case."""
    return _first_per_case(prepared, [F.col(c).asc() for c in FILE_ORDER])


def dedup_latest_version(prepared: DataFrame) -> DataFrame:
    """Each case's latest follow-up: highest version, then latest receipt date, then file order."""
    ranked = prepared.withColumn("version", report_version(F.col("safetyreportversion"))).withColumn(
        "_receipt", parse_report_date(F.col("receiptdate"))
    )
    order = [F.col("version").desc_nulls_last(), F.col("_receipt").desc_nulls_last()] + [
        F.col(c).asc() for c in FILE_ORDER
    ]
    return _first_per_case(ranked, order).drop("_receipt")


def case_listing(prepared: DataFrame) -> DataFrame:
    """One line per case: first-row attributes, distinct reactions over all rows, row count.

    A single aggregation by case key: the first row is picked with ``min_by``
    on the file-order key and the reactions are gathered as a set, both with
    map-side partial aggregation, so a case with very many rows never ships
    them all to one task. The set is bounded by the distinct reaction terms.
    """
    first = F.struct("receive_date", "is_serious", "age_group", "patient_patientsex", "occurcountry")
    agg = prepared.groupBy(*CASE_KEY).agg(
        F.min_by(first, F.struct(*FILE_ORDER)).alias("_first"),
        F.array_sort(F.collect_set("patient_reaction_reactionmeddrapt")).alias("reactions"),
        F.count("*").alias("n_rows"),
    )
    return agg.select(
        "dataset_id",
        "safetyreportid",
        "_first.receive_date",
        "_first.is_serious",
        "_first.age_group",
        "_first.patient_patientsex",
        "_first.occurcountry",
        "reactions",
        "n_rows",
    )
