"""Input quality profile: missing and unparseable cells before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casereports.schema import ANALYSED_COLUMNS

# Analysed columns whose text is parsed, and the derived column a parse fills.
PARSED_COLUMNS = {"receivedate": "receive_date", "patient_patientonsetage": "age_group"}


def input_quality_profile(registry: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row per dataset with rows and per analysed column.

    n_missing counts null cells after ingest (markers and absent columns
    included); n_unparsed counts non-null cells whose parse gave null (dates,
    ages); present tells whether the dataset's accepted files have the column.
    One aggregation per dataset computes every count in a single pass.
    """
    aggs = [F.count("*").alias("n_rows")]
    for c in ANALYSED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"missing__{c}"))
        derived = PARSED_COLUMNS.get(c)
        unparsed = F.count_if(F.col(c).isNotNull() & F.col(derived).isNull()) if derived else F.lit(0)
        aggs.append(unparsed.alias(f"unparsed__{c}"))
    per = prepared.groupBy("dataset_id").agg(*aggs)
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"missing__{c}").cast("bigint").alias("n_missing"),
                    F.col(f"unparsed__{c}").cast("bigint").alias("n_unparsed"),
                )
                for c in ANALYSED_COLUMNS
            ]
        )
    )
    long = per.select("dataset_id", "n_rows", entries.alias("e"))
    return long.join(registry.select("dataset_id", "present_columns"), "dataset_id", "left").select(
        "dataset_id",
        F.col("e.column_name").alias("column_name"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("e.n_missing").alias("n_missing"),
        F.col("e.n_unparsed").alias("n_unparsed"),
        F.coalesce(F.array_contains("present_columns", F.col("e.column_name")), F.lit(False)).alias("present"),
    )
