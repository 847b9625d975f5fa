"""Outages of text generation, and serious cases that no report covered in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casereports.operators.prepare import CASE_KEY
from casereports.operators.trends import utc_date

SERIOUS_KEY = "serious_cases_count"  # the evidence key of sections that report on serious cases


def generation_outages(drafts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per model the spans of failed drafts that follow each other by less than ``gap_minutes``.

    ``drafts`` has ``draft_id``, ``model_name``, ``run_id``, ``generated_at`` and
    ``failed``; records delivered twice count once. Failures are summed up per minute
    before they are put in order, so a model's history is short however many drafts
    it made. Drafts that succeed during an outage are counted and don't end it.
    """
    drafts = drafts.dropDuplicates(["draft_id"]).withColumn("minute", F.floor(F.unix_seconds("generated_at") / 60))
    failed = drafts.where("failed")
    history = Window.partitionBy("model_name").orderBy("minute")
    pause = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(history)
    minutes = failed.groupBy("model_name", "minute").agg(
        F.min("generated_at").alias("first"), F.max("generated_at").alias("last"), F.count("*").alias("n")).withColumn(
        "is_new", F.coalesce(pause >= gap_minutes * 60_000_000, F.lit(True)).cast("int")).withColumn("outage", F.sum("is_new").over(history))
    outages = minutes.groupBy("model_name", "outage").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_failed"),
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"))
    runs = failed.join(minutes.select("model_name", "minute", "outage"), ["model_name", "minute"]).groupBy("model_name", "outage").agg(
        F.count_distinct("run_id").alias("n_runs"))
    during = outages.select("model_name", "outage", "started_at", "ended_at", F.explode(F.sequence("first_minute", "last_minute")).alias("minute"))
    succeeded = drafts.where("NOT failed").join(during, ["model_name", "minute"]).where("generated_at BETWEEN started_at AND ended_at").groupBy(
        "model_name", "outage").agg(F.count("*").alias("n_succeeded"))
    return outages.join(runs, ["model_name", "outage"]).join(succeeded, ["model_name", "outage"], "left").select(
        "model_name", "started_at", "ended_at", "n_failed", F.coalesce("n_succeeded", F.lit(0)).cast("long").alias("n_succeeded"), "n_runs")


def covering_drafts(drafts: DataFrame, sections: DataFrame) -> DataFrame:
    """``drafts`` with ``covers``: it succeeded, for a section that reports on serious cases."""
    about = sections.where(F.array_contains("evidence_keys", SERIOUS_KEY)).select("report_id", "section_id", F.lit(True).alias("about")).distinct()
    return drafts.join(about, ["report_id", "section_id"], "left").withColumn(
        "covers", F.coalesce("about", F.lit(False)) & F.col("error").isNull() & F.col("generated_text").isNotNull()).drop("about")


def unreported_serious_cases(cases: DataFrame, drafts: DataFrame, today: DataFrame) -> DataFrame:
    """Serious cases whose deadline has passed before a section on serious cases was drafted.

    ``cases`` has ``due_date`` and ``first_loaded_at``, ``drafts`` the ``dataset_id``
    and ``generated_at`` of sections that cover serious cases, ``today`` one row with
    the present ``date``. A draft covers the cases loaded by then until their
    deadline. A case is compared with the last draft of its own day and the next day
    with a draft, never with all drafts of its dataset.
    """
    cases = cases.where("due_date IS NOT NULL").withColumn("day", utc_date("first_loaded_at"))
    drafted = drafts.groupBy("dataset_id", utc_date("generated_at").alias("day")).agg(F.max("generated_at").alias("last_draft"))
    days = cases.select("dataset_id", "day").distinct().join(drafted, ["dataset_id", "day"], "full")
    later = Window.partitionBy("dataset_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("next_day", F.min(F.when(F.col("last_draft").isNotNull(), F.col("day"))).over(later))
    same_day = (F.col("last_draft") >= F.col("first_loaded_at")) & (F.col("day") <= F.col("due_date"))
    covered = F.coalesce(same_day, F.lit(False)) | F.coalesce(F.col("next_day") <= F.col("due_date"), F.lit(False))
    return cases.join(days, ["dataset_id", "day"]).where(~covered).join(F.broadcast(today)).where("due_date < date").select(
        *CASE_KEY, "due_date", "first_loaded_at")
