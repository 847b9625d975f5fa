"""Case-report exports delivered as CSV files instead of spreadsheets.

Each CSV file has a header row naming the row columns (dataset_id,
source_file, row_pos, loaded_at and the twenty raw text columns, in any
order and letter case). Every cell is read as text with an explicit schema;
row_pos and loaded_at are then converted with guarded casts. Values keep
their outer spaces, quoted fields may span lines, and the rows then go
through the same acceptance, marker and copy rules as spreadsheet rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casereports.sources import ingest

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
# Timestamps in exports keep microseconds and the zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_text_schema() -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in ingest.ROW_COLUMNS])


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows of every CSV export below ``path``, typed like the rows table."""
    raw = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(export_text_schema()).csv(path)
    return raw.select(
        "dataset_id",
        "source_file",
        F.col("row_pos").try_cast("bigint").alias("row_pos"),
        F.try_to_timestamp("loaded_at", F.lit(CSV_TIMESTAMP_FORMAT)).alias("loaded_at"),
        *ingest.RAW_TEXT_COLUMNS,
    )


def write_csv_exports(rows: DataFrame, path: str, partition_by: str = "dataset_id") -> str:
    """Write rows as compressed CSV exports (one folder per dataset) that :func:`read_csv_exports` reads back."""
    out = rows.select(
        *[F.col(c) for c in ingest.ROW_COLUMNS if c != partition_by], F.col(partition_by)
    )
    (
        out.write.mode("errorifexists")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("compression", "gzip")
        .partitionBy(partition_by)
        .csv(path)
    )
    return path


def ingest_csv_exports(spark: SparkSession, path: str, source_files: DataFrame) -> DataFrame:
    """Accepted, cleaned rows of the CSV exports, one copy per (source_file, row_pos)."""
    rows = read_csv_exports(spark, path)
    return ingest.ingest_case_reports(source_files, rows)
