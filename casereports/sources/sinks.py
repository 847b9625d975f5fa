"""Writers for report documents and the audit table, and their readers.

Every export is a new version below the path the caller names, and readers of
that path get the newest complete one. Published reports are kept per dataset
and report instead: each pair of document and audit log has its own folder, whose
newest run counts. Readers apply explicit schemas, so what is read back has
exactly the written columns and types.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.schema import AUDIT_SCHEMA
from casereports.storage import new_version, newest_release, release

# Microsecond timestamps survive a JSON round trip only with an explicit format.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
REPORT_KEY = ["dataset_id", "report_id"]
# Folders of a published file, outermost first.
PUBLISHED_FOLDERS = [*REPORT_KEY, "last_micros", "run_id", "revision", "part"]
PUBLISHED_AUDIT = ("array<struct<section_id:string,evidence_json:string,generated_text:string,is_grounded:boolean,"
                   "unsupported_numbers:array<string>>>")


def _newest(spark: SparkSession, path: str) -> str:
    version = newest_release(spark, path)
    if version is None:
        raise FileNotFoundError(f"no export has been completed at {path}")
    return version


def write_markdown_reports(documents: DataFrame, path: str) -> str:
    """One UTF-8 Markdown file per (dataset_id, report_id), in ``dataset_id=/report_id=`` folders.

    Each document is one text record; the text writer ends it with a newline.
    Rows are first clustered on the folder keys, so every folder gets one file.
    """
    version = new_version()
    (
        documents.select(*REPORT_KEY, "document")
        .repartition(*REPORT_KEY)
        .write.mode("errorifexists")
        .partitionBy(*REPORT_KEY)
        .option("encoding", "UTF-8")
        .text(f"{path}/{version}")
    )
    release(documents.sparkSession, path, version)
    return path


def read_markdown_reports(spark: SparkSession, path: str) -> DataFrame:
    """The newest documents of :func:`write_markdown_reports`, the writer's final newline removed."""
    schema, version = "value string, dataset_id string, report_id string", _newest(spark, path)
    if spark.read.text(version).columns == ["value"]:  # an export without documents has no folders
        raw = spark.createDataFrame([], schema)
    else:
        raw = spark.read.schema(schema).text(version, wholetext=True)
    return raw.select(*REPORT_KEY, F.regexp_replace("value", "\n\\z", "").alias("document"))


def write_audit_json(audit: DataFrame, path: str) -> str:
    """The audit table as UTF-8 JSON Lines, one object per record."""
    version = new_version()
    (
        audit.write.mode("errorifexists")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .json(f"{path}/{version}")
    )
    release(audit.sparkSession, path, version)
    return path


def read_audit_json(spark: SparkSession, path: str) -> DataFrame:
    """The newest audit records of :func:`write_audit_json`, read back with the audit schema."""
    return (
        spark.read.schema(AUDIT_SCHEMA)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(_newest(spark, path))
    )


def _published(spark: SparkSession, path: str) -> DataFrame | None:
    """Each pair's newest run with its document and its audit log as JSON text."""
    schema = ", ".join(f"{c} {'bigint' if c == 'last_micros' else 'string'}" for c in ["value", *PUBLISHED_FOLDERS])
    try:
        files = spark.read.schema(schema).text(path, wholetext=True)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    order = F.struct("last_micros", "run_id", "revision")

    def newest(part: str):
        text = F.max_by("value", F.when(F.col("part") == part, order))
        return F.regexp_replace(text, "\n\\z", "").alias(part)

    return files.groupBy(*REPORT_KEY).agg(F.max(order)["run_id"].alias("run_id"), newest("document"), newest("audit"))


def publish_reports(reports: DataFrame, path: str) -> str:
    """Publish documents beside their audit logs, one folder per (dataset_id, report_id).

    ``reports`` has dataset_id, report_id, run_id, last_at (when the run was last
    drafted), document and audit. Both parts of a run are written by one job, so they
    become visible together. What is current already is not written again, and an
    older run never takes the place of a newer one.
    """
    new = reports.select(*REPORT_KEY, F.unix_micros("last_at").alias("last_micros"), "run_id", "document",
                         F.to_json("audit").alias("audit"))
    current = _published(reports.sparkSession, path)
    if current is not None:
        same = [new[c].eqNullSafe(current[c]) for c in [*REPORT_KEY, "run_id", "document", "audit"]]
        new = new.join(current, same, "left_anti")
    parts = F.explode(F.create_map(F.lit("document"), "document", F.lit("audit"), "audit")).alias("part", "value")
    (
        new.withColumn("revision", F.lit(new_version()))
        .select(*PUBLISHED_FOLDERS[:-1], parts)
        .repartition(*REPORT_KEY)
        .write.mode("append")
        .partitionBy(*PUBLISHED_FOLDERS)
        .option("encoding", "UTF-8")
        .text(path)
    )
    return path


def read_published_reports(spark: SparkSession, path: str) -> DataFrame:
    """The newest document of every dataset and report with the audit log of the same run."""
    current = _published(spark, path)
    if current is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return current.withColumn("audit", F.from_json("audit", PUBLISHED_AUDIT))
