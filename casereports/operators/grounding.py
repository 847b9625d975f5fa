"""Grounding check of drafted sections and the audit tables built on it.

A drafted section is grounded exactly when every number its text states
occurs among the numbers its evidence packet vouches for, compared as strings.
The check is a per-row projection of built-in expressions
(:mod:`casereports.functions.numbers`): it needs no shuffle, so it runs where
the drafts are read. Tables that summarise drafts group by run, report or
dataset with map-side partial aggregation.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casereports.functions.numbers import (
    distinct_sorted,
    evidence_numbers,
    text_numbers,
    unsupported,
)
from casereports.operators.documents import LAST, gather_sections, short_layout
from casereports.schema import GENERATION_ERROR_FORMAT, STRICT_NUMBER_PATTERN

DRAFT_COLUMNS = [
    "draft_id",
    "run_id",
    "dataset_id",
    "report_id",
    "section_id",
    "generated_at",
    "evidence_json",
    "generated_text",
    "error",
]
VERDICT_COLUMNS = ["is_grounded", "text_numbers_found", "evidence_numbers_found", "unsupported_numbers"]
SECTION_KEY = ["dataset_id", "report_id", "section_id"]


def distinct_drafts(section_drafts: DataFrame) -> DataFrame:
    """One row per draft_id; a record delivered twice is an identical copy."""
    return section_drafts.dropDuplicates(["draft_id"])


def with_verdict(df: DataFrame, text: str = "generated_text", packet: str = "evidence_json") -> DataFrame:
    """Add the four grounding columns for a text column and a JSON packet column."""
    empty = F.array().cast("array<string>")
    return (
        df.withColumn("text_numbers_found", distinct_sorted(text_numbers(F.col(text))))
        .withColumn("evidence_numbers_found", F.coalesce(evidence_numbers(F.col(packet)), empty))
        .withColumn("unsupported_numbers", unsupported(F.col("text_numbers_found"), F.col("evidence_numbers_found")))
        .withColumn("is_grounded", F.size("unsupported_numbers") == 0)
    )


def extract_text_numbers(drafts: DataFrame, strict: bool = False) -> DataFrame:
    """Number tokens of each draft's text, in order with repeats."""
    numbers = text_numbers(F.col("generated_text"), STRICT_NUMBER_PATTERN) if strict else text_numbers(F.col("generated_text"))
    return distinct_drafts(drafts).select("draft_id", numbers.alias("numbers"))


def extract_evidence_numbers(drafts: DataFrame) -> DataFrame:
    """Distinct sorted numbers each draft's packet vouches for; null for invalid JSON."""
    return distinct_drafts(drafts).select(
        "draft_id", evidence_numbers(F.col("evidence_json")).alias("evidence_numbers")
    )


def grounding_verdict(drafts: DataFrame) -> DataFrame:
    """Grounding verdict of every distinct draft."""
    return with_verdict(distinct_drafts(drafts)).select(
        "draft_id", "is_grounded", "text_numbers_found", "evidence_numbers_found", "unsupported_numbers"
    )


def audit_log(drafts: DataFrame) -> DataFrame:
    """One audit record per distinct draft: its packet, text and evaluation."""
    return with_verdict(distinct_drafts(drafts).select(*DRAFT_COLUMNS)).select(*DRAFT_COLUMNS, *VERDICT_COLUMNS)


def unsupported_numbers(audit: DataFrame) -> DataFrame:
    """One row per draft and number its text states without support."""
    return audit.select(
        "draft_id",
        F.explode("unsupported_numbers").alias("number"),
        "dataset_id",
        "report_id",
        "section_id",
    )


def flagged_sections(audit: DataFrame) -> DataFrame:
    """Drafts that fail the check, with the offending numbers."""
    return audit.where(~F.col("is_grounded")).select(
        "draft_id",
        "run_id",
        "dataset_id",
        "report_id",
        "section_id",
        "unsupported_numbers",
        F.size("unsupported_numbers").cast("int").alias("n_unsupported"),
        F.col("error").isNotNull().alias("is_error"),
    )


def latest_per_section(audit: DataFrame) -> DataFrame:
    """For each (dataset, report, section), the draft with the latest generated_at (ties: greater draft_id)."""
    w = Window.partitionBy(*SECTION_KEY).orderBy(F.col("generated_at").desc(), F.col("draft_id").desc())
    return audit.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def _section_order(report_sections: DataFrame) -> DataFrame:
    return report_sections.dropDuplicates(["report_id", "section_id"]).select(
        "report_id", "section_id", "section_ord", "section_title"
    )


def _ordered_entry(*fields: str) -> F.Column:
    """A draft's ``fields`` as ``v``, behind ``k``, which sorts the drafts of a run in section order."""
    place = F.struct(F.coalesce("section_ord", F.lit(LAST)).alias("o"), "generated_at", "draft_id")
    return F.struct(place.alias("k"), F.struct(*fields).alias("v"))


def run_summary(audit: DataFrame, report_sections: DataFrame) -> DataFrame:
    """Each report run as its ordered list of sections with their grounding results.

    Grouped by run: one run holds one draft per section drafted in it, so each
    group is small whatever the size of the table.
    """
    entries = audit.join(_section_order(report_sections), ["report_id", "section_id"], "left")
    entry = _ordered_entry("section_id", "generated_text", "is_grounded", "unsupported_numbers")
    grouped = entries.groupBy("run_id").agg(
        F.first("dataset_id").alias("dataset_id"),
        F.first("report_id").alias("report_id"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    return grouped.select(
        "run_id",
        "dataset_id",
        "report_id",
        F.transform("_entries", lambda e: e["v"]).alias("sections"),
        F.size("_entries").cast("int").alias("n_sections"),
        F.size(F.filter("_entries", lambda e: e["v"]["is_grounded"])).cast("int").alias("n_grounded"),
    )


def assemble_report(audit: DataFrame, report_sections: DataFrame) -> DataFrame:
    """Short-layout Markdown document of every report run."""
    titles = report_sections.dropDuplicates(["report_id"]).select("report_id", "report_title")
    entries = audit.join(_section_order(report_sections), ["report_id", "section_id"], "left")
    order = [F.coalesce("section_ord", F.lit(LAST)).alias("o"), F.col("generated_at"), F.col("draft_id")]
    bodies = gather_sections(entries, ["run_id", "dataset_id", "report_id"], order).join(titles, "report_id", "left")
    document = short_layout(F.col("report_title"), F.col("body"), F.col("n_fragments"))
    return bodies.select("run_id", "dataset_id", "report_id", document.alias("document"))


def latest_runs(audit: DataFrame) -> DataFrame:
    """For each (dataset, report), its latest run: greatest last generated_at, ties by run_id."""
    per_run = audit.groupBy("dataset_id", "report_id", "run_id").agg(F.max("generated_at").alias("last_at"))
    w = Window.partitionBy("dataset_id", "report_id").orderBy(F.col("last_at").desc(), F.col("run_id").desc())
    return per_run.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def current_reports(drafts: DataFrame, report_sections: DataFrame) -> DataFrame:
    """The latest run of each (dataset, report) with its document and its audit log in section order."""
    keys = ["dataset_id", "report_id", "run_id"]
    latest = latest_runs(drafts)
    chosen = drafts.join(latest, keys, "left_semi")
    entries = with_verdict(chosen).join(_section_order(report_sections), ["report_id", "section_id"], "left")
    entry = _ordered_entry("section_id", "evidence_json", "generated_text", "is_grounded", "unsupported_numbers")
    logs = entries.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_entries"))
    logs = logs.select(*keys, F.transform("_entries", lambda e: e["v"]).alias("audit"))
    return assemble_report(chosen, report_sections).join(logs, keys).join(latest, keys)


def generation_failures(drafts: DataFrame) -> DataFrame:
    """Failed generation calls per report type and model."""
    d = distinct_drafts(drafts)
    prefix, suffix = GENERATION_ERROR_FORMAT.split("%s")
    failed = F.col("error").isNotNull()
    expected = F.concat(F.lit(prefix), F.col("error"), F.lit(suffix))
    agg = d.groupBy("report_id", "model_name").agg(
        F.count("*").alias("n_drafts"),
        F.count_if(failed).alias("n_failed"),
        F.count_if(F.coalesce(F.col("generated_text").startswith(prefix), F.lit(False))).alias("n_placeholder"),
        F.count_if(failed & ~F.col("generated_text").eqNullSafe(expected)).alias("n_mismatched"),
    )
    return agg.select(
        "report_id",
        "model_name",
        F.col("n_drafts").cast("bigint"),
        F.col("n_failed").cast("bigint"),
        F.col("n_placeholder").cast("bigint"),
        F.col("n_mismatched").cast("bigint"),
        (F.col("n_failed") / F.col("n_drafts")).cast("double").alias("failure_rate"),
    )


def publish_gate(audit: DataFrame) -> DataFrame:
    """Per run: publishable only when no section is ungrounded and no call failed."""
    agg = audit.groupBy("run_id").agg(
        F.first("dataset_id").alias("dataset_id"),
        F.first("report_id").alias("report_id"),
        F.count("*").cast("int").alias("n_sections"),
        F.count_if(~F.col("is_grounded")).cast("int").alias("n_ungrounded"),
        F.count_if(F.col("error").isNotNull()).cast("int").alias("n_errors"),
    )
    return agg.withColumn("publishable", (F.col("n_ungrounded") == 0) & (F.col("n_errors") == 0))


def review_bucket(run_id) -> F.Column:
    """0-99 bucket from the first eight hex digits of the MD5 of the run id."""
    return F.pmod(F.conv(F.substring(F.md5(run_id), 1, 8), 16, 10).cast("bigint"), F.lit(100)).cast("int")


def review_sample(drafts: DataFrame, percent: int = 5) -> DataFrame:
    """A repeatable sample of report runs: those whose bucket is below ``percent``."""
    runs = drafts.groupBy("run_id").agg(
        F.first("dataset_id").alias("dataset_id"), F.first("report_id").alias("report_id")
    )
    return runs.withColumn("bucket", review_bucket(F.col("run_id"))).where(F.col("bucket") < percent)


def hallucination_scorecard(audit: DataFrame) -> DataFrame:
    """Invented-number rates per dataset and report type."""
    agg = audit.groupBy("dataset_id", "report_id").agg(
        F.count("*").alias("n_drafts"),
        F.count_if(~F.col("is_grounded")).alias("n_ungrounded"),
        F.count_if(F.col("error").isNotNull()).alias("n_errors"),
        F.sum(F.size("unsupported_numbers")).alias("n_unsupported"),
        F.count_if(F.col("is_grounded") & F.col("error").isNull()).alias("n_clean"),
    )
    return agg.select(
        "dataset_id",
        "report_id",
        F.col("n_drafts").cast("bigint"),
        F.col("n_ungrounded").cast("bigint"),
        F.col("n_errors").cast("bigint"),
        F.col("n_unsupported").cast("bigint"),
        (F.col("n_ungrounded") / F.col("n_drafts")).cast("double").alias("hallucination_rate"),
        (F.col("n_clean") / F.col("n_drafts")).cast("double").alias("clean_rate"),
    )


def pending_sections(fanout: DataFrame, drafts: DataFrame) -> DataFrame:
    """Configured sections whose latest draft is missing or failed."""
    latest = latest_per_section(
        distinct_drafts(drafts).select("draft_id", *SECTION_KEY, "generated_at", "generated_text", "error")
    )
    joined = fanout.select(*SECTION_KEY, "section_ord").join(latest, SECTION_KEY, "left")
    reason = (
        F.when(F.col("draft_id").isNull(), F.lit("never_drafted"))
        .when(F.col("error").isNotNull() | F.col("generated_text").isNull(), F.lit("failed"))
    )
    return joined.select(
        *SECTION_KEY, "section_ord", F.col("draft_id").alias("last_draft_id"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def section_draft_history(drafts: DataFrame) -> DataFrame:
    """Every distinct draft of a section, numbered in time, with its verdict and whether that changed.

    The verdict is computed before the sections are brought together, so the
    evidence packets are not shuffled for it.
    """
    columns = ["draft_id", *SECTION_KEY, "run_id", "generated_at", "model_name", "generated_text", "error"]
    graded = with_verdict(distinct_drafts(drafts)).select(*columns, "is_grounded", "unsupported_numbers")
    w = Window.partitionBy(*SECTION_KEY).orderBy("generated_at", "draft_id")
    return graded.select(
        "draft_id",
        *SECTION_KEY,
        F.row_number().over(w).alias("draft_ord"),
        *columns[4:],
        "is_grounded",
        "unsupported_numbers",
        (F.col("is_grounded") != F.lag("is_grounded").over(w)).alias("verdict_changed"),
    )


def _json_members(text: str | None) -> dict:
    """Top-level members of a JSON object; empty if ``text`` is none.

    Numbers are wrapped decimals, so 3 equals 3.0 but neither true nor "3".
    """
    def number(token: str) -> tuple[Decimal]:
        return (Decimal(token),)

    def refuse(token: str):
        raise ValueError(token)

    try:
        found = json.loads(text or "", parse_int=number, parse_float=number, parse_constant=refuse)
    except (ValueError, ArithmeticError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def changed_members(old: str | None, new: str | None) -> list[str]:
    """Names of the top-level members that differ between two JSON objects, in code-point order."""
    a, b = _json_members(old), _json_members(new)
    changed = sorted(k for k in a.keys() | b.keys() if k not in a or k not in b or a[k] != b[k])
    return [k.encode("utf-8", "replace").decode() for k in changed]  # an escape may name half a character


def stale_sections(drafts: DataFrame, packets: DataFrame) -> DataFrame:
    """Successfully drafted sections whose packet has changed since, with the changed evidence keys.

    ``packets`` holds the present packet of every configured section. Only the
    latest draft of each section reaches the comparison of the two packets.
    """
    latest = latest_per_section(
        distinct_drafts(drafts).select("draft_id", *SECTION_KEY, "generated_at", "evidence_json",
                                       F.col("generated_text").isNotNull().alias("has_text"), "error")
    ).where("error IS NULL AND has_text")
    pairs = latest.select("draft_id", *SECTION_KEY, F.col("evidence_json").alias("old")).join(
        packets.select(*SECTION_KEY, F.col("evidence_json").alias("new")), SECTION_KEY)
    changed = F.udf(changed_members, "array<string>", useArrow=True)
    return pairs.select(*SECTION_KEY, "draft_id", changed("old", "new").alias("changed_keys")).where(
        F.size("changed_keys") > 0)
