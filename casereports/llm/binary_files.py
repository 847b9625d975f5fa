"""Files of binary records, written and read by Spark itself.

Spark has no writer for plain binary files, but its text writer copies the
bytes of a string as they are and puts a separator of any bytes after each. A
file format that allows such a separator between records can so be written with
Spark's commit protocol, on any storage that Spark can write, and a lost
executor leaves no half-written file behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(records: DataFrame, column: str, path: str, separator: bytes, records_per_file: int) -> None:
    """Write the bytes of ``column`` to files in the new folder ``path``, ``separator`` after each record."""
    (records.select(F.col(column).cast("string").alias("value")).write
     .option("encoding", "ISO-8859-1").option("lineSep", separator.decode("latin-1"))
     .option("maxRecordsPerFile", records_per_file).mode("errorifexists").text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every file in a folder. A file is held in memory whole."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
