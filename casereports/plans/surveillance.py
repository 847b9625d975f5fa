"""Jobs for safety surveillance: periodic tabulations, signals, alert deadlines, case identities, narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casereports.operators import duplicates, narratives, reaction_terms, shrinkage, surveillance, trends
from casereports.plans.facts import CaseReportStages
from casereports.sources import ingest
from casereports.storage import new_run_dir, write_table


def cumulative_reaction_tabulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's reactions in the reporting interval and cumulatively, split by seriousness."""
    s = CaseReportStages(spark, tables_dir)
    return surveillance.cumulative_reaction_tabulation(s.safety_datasets, s.prepared)


def disproportionality_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting and odds ratios of every product and reaction against all other products."""
    s = CaseReportStages(spark, tables_dir)
    path = new_run_dir(spark, "disproportionality_signals")
    return surveillance.disproportionality_signals(s.safety_datasets, s.delivered, path)


def expedited_case_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every serious case with its alert deadline, and whether it was loaded too late for it."""
    return surveillance.expedited_case_deadlines(CaseReportStages(spark, tables_dir).delivered)


def link_case_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of one case brought together by case id and company number."""
    s = CaseReportStages(spark, tables_dir)
    rows = ingest.ingest_case_reports(s.source_files, s.icsr_rows, ingest.sort_parts(s.icsr_rows))
    return surveillance.link_case_identities(rows, new_run_dir(spark, "link_case_identities"))


def case_narrative_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbers in each case's narratives, and those that no fact of its dataset states."""
    s = CaseReportStages(spark, tables_dir, materialize=True)
    return narratives.case_narrative_numbers(ingest.delivered_rows(s.source_files, s.icsr_rows), s.facts)


def probable_duplicate_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a product's cases whose rarer content agrees though their ids differ."""
    s = CaseReportStages(spark, tables_dir)
    return duplicates.probable_duplicate_cases(s.safety_datasets, s.delivered, new_run_dir(spark, "probable_duplicate_cases"))


def reporting_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reactions whose share of a product's cases clearly changed, with the week of the change."""
    s = CaseReportStages(spark, tables_dir)
    return trends.reporting_rate_changes(s.safety_datasets, s.delivered)


def reporting_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from receipt to loading per product over twelve months, from stored monthly summaries."""
    s = CaseReportStages(spark, tables_dir)
    summaries = write_table(trends.monthly_delays(s.safety_datasets, s.cases), new_run_dir(spark, "reporting_delays"))
    return trends.reporting_delay_percentiles(summaries)


def draft_data_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which case data each drafted section could know, and how many cases have come in since."""
    s = CaseReportStages(spark, tables_dir)
    files = ingest.file_header_checks(s.source_files).where("accepted").select("dataset_id", "loaded_at", "source_file")
    drafts = s.tables.section_drafts.dropDuplicates(["draft_id"])
    return trends.draft_data_cutoff(drafts, files, s.cases, new_run_dir(spark, "draft_data_cutoff"))


def shrunken_signal_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disproportionality scores drawn towards what is usual where cases are few."""
    return shrinkage.shrunken_signal_scores(disproportionality_signals(spark, tables_dir), new_run_dir(spark, "shrunken_signal_scores"))


def uncoded_narrative_reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reactions that a case's narratives mention but its coded reactions lack."""
    s = CaseReportStages(spark, tables_dir)
    return narratives.uncoded_narrative_reactions(ingest.delivered_rows(s.source_files, s.icsr_rows))


def reaction_term_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reaction terms that may be misspellings of a more frequent one."""
    prepared = CaseReportStages(spark, tables_dir).prepared
    return reaction_terms.reaction_term_suggestions(prepared, new_run_dir(spark, "reaction_terms"))


def frequent_reaction_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reactions that are often reported together in one case of a product."""
    s = CaseReportStages(spark, tables_dir)
    return reaction_terms.frequent_reaction_sets(s.safety_datasets, s.delivered, new_run_dir(spark, "frequent_reaction_sets"))
