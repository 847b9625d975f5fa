"""End-to-end report runs: facts, scoped evidence, drafts, grounding, documents and audit.

A run computes the facts of every dataset once, builds every configured
section's packet and prompt, drafts each section with the generator exactly
once, grades every draft (error placeholders included) and writes one
short-layout Markdown document per dataset and report plus the audit table.

Drafts are written to ``<out_dir>/narratives`` before anything reads them, so
the documents and the audit always see the same text even if Spark recomputes
a stage. They are written slice by slice: a run that stops midway keeps its
finished slices, and restarting it with the same ``out_dir`` drafts only the
sections that have no written draft yet. Readers of ``<out_dir>/reports``,
``<out_dir>/full-reports`` and ``<out_dir>/audit`` always get the newest version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.operators import documents, generate, grounding
from casereports.operators.evidence import SECTION_KEY
from casereports.plans.sections import SectionStages
from casereports.sources.sinks import read_markdown_reports, write_markdown_reports
from casereports.storage import new_run_dir, new_version, read_or_none, release

RESULT_COLUMNS = [
    "dataset_id",
    "report_id",
    "section_id",
    "section_ord",
    "evidence_json",
    "generated_text",
    "error",
    "is_grounded",
    "text_numbers_found",
    "evidence_numbers_found",
    "unsupported_numbers",
]


def _written_narratives(spark: SparkSession, narratives_dir: str) -> DataFrame | None:
    return read_or_none(spark, narratives_dir + "/slice-*", generate.NARRATIVE_SCHEMA)


class ReportRun:
    """One report run over a folder of tables, writing below ``out_dir``.

    Sections are drafted in ``slices`` jobs of about equal size, each dealt to
    ``partitions`` tasks; more slices lose less when a run is stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        out_dir: str | None = None,
        factory: generate.GeneratorFactory = generate.template_factory,
        report_ids: list[str] | None = None,
        partitions: int | None = None,
        slices: int = 8,
    ):
        self.spark = spark
        self.out_dir = out_dir or new_run_dir(spark, "report_run")
        self.stages = SectionStages(spark, tables_dir, materialize=True)
        self.stages.run_dir = f"{self.out_dir}/stages-{uuid.uuid4().hex}"
        self.stages.report_ids = report_ids
        self.factory = factory
        self.partitions = partitions
        self.slices = slices

    def draft(self) -> DataFrame:
        """Draft every section without a written draft, then return all written drafts."""
        narratives_dir = self.out_dir + "/narratives"
        prompts = self.stages.prompts
        done = _written_narratives(self.spark, narratives_dir)
        todo = prompts if done is None else prompts.join(done.select(*SECTION_KEY), SECTION_KEY, "left_anti")
        todo = todo.select(*SECTION_KEY, "messages", F.pmod(F.xxhash64(*SECTION_KEY), F.lit(self.slices)).alias("slice"))
        pending_dir = f"{self.out_dir}/pending-{uuid.uuid4().hex}"
        todo.write.mode("errorifexists").partitionBy("slice").parquet(pending_dir)
        pending = self.spark.read.schema(todo.schema).parquet(pending_dir)
        for number in range(self.slices):
            drafted = generate.generate_sections(pending.where(F.col("slice") == number), self.factory, self.partitions)
            drafted.write.mode("errorifexists").parquet(f"{narratives_dir}/slice-{uuid.uuid4().hex}")
        return _written_narratives(self.spark, narratives_dir).dropDuplicates(SECTION_KEY)

    def results(self) -> DataFrame:
        """One graded row per configured section; writes documents and the audit table."""
        narratives = self.draft()
        graded = grounding.with_verdict(
            self.stages.fanout.select(*SECTION_KEY, "section_ord", "report_title", "section_title")
            .join(self.stages.packets, SECTION_KEY)
            .join(narratives, SECTION_KEY, "left")
        )
        version = new_version()
        audit_dir = f"{self.out_dir}/audit/{version}"
        graded.write.mode("errorifexists").parquet(audit_dir)
        release(self.spark, f"{self.out_dir}/audit", version)
        audit = self.spark.read.schema(graded.schema).parquet(audit_dir)
        self.audit = audit
        self.write_documents(audit)
        return audit.select(*RESULT_COLUMNS)

    def write_documents(self, audit: DataFrame) -> str:
        keys = ["dataset_id", "report_id"]
        body = documents.gather_sections(audit, keys + ["report_title"], [F.col("section_ord")])
        docs = body.select(
            *keys, documents.short_layout(F.col("report_title"), F.col("body"), F.col("n_fragments")).alias("document")
        )
        return write_markdown_reports(docs, f"{self.out_dir}/reports")


def report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               factory: generate.GeneratorFactory = generate.template_factory) -> DataFrame:
    """Run every configured report for every dataset with the given generator."""
    return ReportRun(spark, tables_dir, out_dir, factory).results()


def generate_sections(spark: SparkSession, tables_dir: str,
                      factory: generate.GeneratorFactory = generate.template_factory) -> DataFrame:
    """Drafted text of every configured section, one generator call per section."""
    run = ReportRun(spark, tables_dir, None, factory)
    return run.draft()


def full_periodic_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         factory: generate.GeneratorFactory = generate.template_factory,
                         report_id: str = "PERIODIC_ADE") -> DataFrame:
    """Full-layout periodic report per dataset: period header, sections, closing sections.

    Writes each document as UTF-8 Markdown (one folder per dataset) and the
    audit table, and returns the documents.
    """
    run = ReportRun(spark, tables_dir, out_dir, factory, report_ids=[report_id])
    run.results()
    audit = run.audit
    keys = ["dataset_id", "report_id"]
    body = documents.gather_sections(audit, keys + ["report_title"], [F.col("section_ord")])
    period = period_text(run)
    doc = body.join(period, "dataset_id").select(
        *keys,
        documents.full_layout(
            F.col("report_title"), F.col("start_text"), F.col("end_text"), F.col("body"),
            F.col("n_fragments"), F.col("dataset_id"),
        ).alias("document"),
    )
    path = write_markdown_reports(doc, f"{run.out_dir}/full-reports")
    return read_markdown_reports(spark, path)


def period_text(run: ReportRun) -> DataFrame:
    """Reporting-period text per dataset from the run's facts table."""
    facts = run.stages.facts.where(F.col("metric") == "reporting_period")
    return facts.groupBy("dataset_id").agg(
        F.max(F.when(F.col("label") == "start_date", F.col("text"))).alias("start_text"),
        F.max(F.when(F.col("label") == "end_date", F.col("text"))).alias("end_text"),
    )

