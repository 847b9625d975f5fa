"""Jobs that decode inbound files into the raw rows table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casereports.sources import inbound_files
from casereports.sources.tables import read_table
from casereports.storage import new_run_dir


def ingest_raw_csv_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode CSV exports with their own headers; write rows, headers and rejected files, return the rows."""
    path = (out_dir or new_run_dir(spark, "ingest_raw_csv_files")) + "/files"
    files = read_table(spark, tables_dir, "csv_exports")
    return inbound_files.file_rows(inbound_files.ingest_files(files, inbound_files.csv_records, path))


def ingest_workbooks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the first sheet of workbooks; write rows, headers and rejected files, return the rows."""
    path = (out_dir or new_run_dir(spark, "ingest_workbooks")) + "/files"
    files = read_table(spark, tables_dir, "workbooks")
    return inbound_files.file_rows(inbound_files.ingest_files(files, inbound_files.workbook_records, path))
