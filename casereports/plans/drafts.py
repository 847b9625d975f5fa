"""Jobs over the log of drafted sections: grounding, audit and report documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casereports.operators import evidence, grounding
from casereports.sources.tables import Tables
from casereports.storage import new_run_dir, write_table


def _drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).section_drafts


def _audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grounding.audit_log(_drafts(spark, tables_dir))


def extract_text_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number tokens of every draft's text."""
    return grounding.extract_text_numbers(_drafts(spark, tables_dir))


def extract_text_numbers_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number tokens of every draft's text, plain long numbers included."""
    return grounding.extract_text_numbers(_drafts(spark, tables_dir), strict=True)


def extract_evidence_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers every draft's evidence packet vouches for."""
    return grounding.extract_evidence_numbers(_drafts(spark, tables_dir))


def grounding_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grounding verdict of every draft."""
    return grounding.grounding_verdict(_drafts(spark, tables_dir))


def unsupported_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per draft and unsupported number."""
    return grounding.unsupported_numbers(_audit(spark, tables_dir))


def flagged_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafts that fail the grounding check."""
    return grounding.flagged_sections(_audit(spark, tables_dir))


def audit_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit table and return it."""
    out_dir = out_dir or new_run_dir(spark, "audit_log")
    return write_table(_audit(spark, tables_dir), out_dir + "/audit")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report run with its ordered sections and their grounding results."""
    t = Tables(spark, tables_dir)
    return grounding.run_summary(grounding.audit_log(t.section_drafts), t.report_sections)


def assemble_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short-layout Markdown document of every report run."""
    t = Tables(spark, tables_dir)
    return grounding.assemble_report(grounding.distinct_drafts(t.section_drafts), t.report_sections)


def export_report_markdown(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest document per dataset and report as UTF-8 Markdown; return the files read back.

    Exporting again to the same ``out_dir`` supersedes what its readers saw before.
    """
    from casereports.sources.sinks import read_markdown_reports, write_markdown_reports

    t = Tables(spark, tables_dir)
    drafts = grounding.distinct_drafts(t.section_drafts)
    docs = grounding.assemble_report(drafts, t.report_sections)
    latest = grounding.latest_runs(drafts)
    chosen = docs.join(latest, ["dataset_id", "report_id", "run_id"], "left_semi")
    path = write_markdown_reports(chosen, out_dir or new_run_dir(spark, "reports"))
    back = read_markdown_reports(spark, path)
    return back.join(latest, ["dataset_id", "report_id"]).select("dataset_id", "report_id", "run_id", "document")


def publish_current_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish each dataset's newest report beside its audit log; return what readers of ``out_dir`` see."""
    from casereports.sources.sinks import publish_reports, read_published_reports

    t = Tables(spark, tables_dir)
    reports = grounding.current_reports(grounding.distinct_drafts(t.section_drafts), t.report_sections)
    return read_published_reports(spark, publish_reports(reports, out_dir or new_run_dir(spark, "published")))


def export_audit_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit table as JSON Lines and return it read back with its schema."""
    from casereports.sources.sinks import read_audit_json, write_audit_json

    path = write_audit_json(_audit(spark, tables_dir), out_dir or new_run_dir(spark, "audit_json"))
    return read_audit_json(spark, path)


def generation_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed generation calls per report type and model."""
    return grounding.generation_failures(_drafts(spark, tables_dir))


def publish_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report run: may it be published."""
    return grounding.publish_gate(_audit(spark, tables_dir))


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 5% sample of report runs for human review."""
    return grounding.review_sample(grounding.distinct_drafts(_drafts(spark, tables_dir)))


def hallucination_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invented-number rates per dataset and report type."""
    return grounding.hallucination_scorecard(_audit(spark, tables_dir))


def pending_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured sections that still need a successful draft."""
    t = Tables(spark, tables_dir)
    fanout = evidence.section_fanout(t.safety_datasets, t.report_sections)
    return grounding.pending_sections(fanout, t.section_drafts)


def section_draft_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the grounding of each report section changed from draft to draft."""
    return grounding.section_draft_history(_drafts(spark, tables_dir))


def stale_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drafted sections whose evidence no longer matches the present facts."""
    from casereports.plans.sections import SectionStages

    s = SectionStages(spark, tables_dir, materialize=True)
    return grounding.stale_sections(s.tables.section_drafts, s.packets)


def sentence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number of each sentence of every draft, with the evidence keys vouching for it."""
    from casereports.operators.claims import sentence_trace as trace

    return trace(grounding.distinct_drafts(_drafts(spark, tables_dir)))


def term_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction terms each draft mentions that its evidence packet does not contain."""
    from casereports.operators.claims import reaction_vocabulary, term_grounding as terms
    from casereports.plans.facts import CaseReportStages

    vocabulary = reaction_vocabulary(CaseReportStages(spark, tables_dir).prepared)
    return terms(grounding.distinct_drafts(_drafts(spark, tables_dir)), vocabulary)


def model_judge_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per draft: whether its sentences' words, not only its numbers, come from its evidence."""
    from casereports.operators.claims import judge_sections

    return judge_sections(grounding.distinct_drafts(_drafts(spark, tables_dir)))
