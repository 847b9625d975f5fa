"""Jobs that route each dataset's facts to its configured report sections."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from casereports.operators import evidence
from casereports.plans.facts import CaseReportStages


class SectionStages(CaseReportStages):
    """Case-report stages plus the section fan-out, scoped evidence and packets."""

    report_ids: list[str] | None = None

    @cached_property
    def report_sections(self) -> DataFrame:
        return self.tables.report_sections

    @cached_property
    def fanout(self) -> DataFrame:
        return evidence.section_fanout(self.safety_datasets, self.report_sections, self.report_ids)

    @cached_property
    def evidence(self) -> DataFrame:
        return evidence.section_evidence(self.fanout, self.facts)

    @cached_property
    def packets(self) -> DataFrame:
        return evidence.evidence_packets(self.fanout, self.evidence, self.columns)

    @cached_property
    def prompts(self) -> DataFrame:
        return evidence.section_prompts(self.fanout, self.packets, self.report_sections)


def section_fanout(spark: SparkSession, tables_dir: str, report_ids: list[str] | None = None) -> DataFrame:
    """Every dataset expanded into the sections of its configured report types."""
    s = SectionStages(spark, tables_dir)
    s.report_ids = report_ids
    return s.fanout


def section_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts each section may see, in key order."""
    return SectionStages(spark, tables_dir, materialize=True).evidence


def unknown_evidence_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured evidence keys that match no known fact."""
    return evidence.unknown_evidence_keys(SectionStages(spark, tables_dir).report_sections)


def evidence_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One compact JSON evidence packet per section."""
    return SectionStages(spark, tables_dir, materialize=True).packets


def section_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """System and user messages for every section."""
    return SectionStages(spark, tables_dir, materialize=True).prompts
