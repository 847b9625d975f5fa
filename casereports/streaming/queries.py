"""Streaming jobs over a folder of tables, each run until the available input is consumed.

Every function starts its streams with checkpoints below ``out_dir`` (a new
folder in the shared root by default). Calling it again with the same
``out_dir`` resumes from the checkpoints: processed input is not read again
and nothing already written is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casereports.functions.cells import parse_report_date
from casereports.operators import alerts, grounding, metrics, prepare
from casereports.operators.surveillance import ALERT_DAYS
from casereports.operators.trends import utc_date
from casereports.schema import ICSR_ROWS_SCHEMA
from casereports.sources import ingest
from casereports.sources.tables import Tables, table_path
from casereports.storage import new_run_dir, new_version, newest_release, read_or_none, release, write_table
from casereports.streaming import jobs

# Table files are small, and a batch of one keeps few cores busy; this much of them fills a cluster.
INGEST_BATCH = 2**30  # bytes


def _ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    rows = jobs.read_stream(spark, table_path(tables_dir, "icsr_rows"), ICSR_ROWS_SCHEMA, bytes_per_batch=INGEST_BATCH)
    query = jobs.start_ingest_stream(rows, lambda: Tables(spark, tables_dir).source_files, out_dir, out_dir + "/_checkpoints/ingest")
    jobs.run_to_end(query)


def incremental_ingest_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest inbound rows as a stream; return the rows table once the input is consumed."""
    out_dir = out_dir or new_run_dir(spark, "incremental_ingest")
    _ingest(spark, tables_dir, out_dir)
    return jobs.read_rows_table(spark, out_dir)


def _merged(spark: SparkSession, out_dir: str, name: str, current: DataFrame, key: list[str]) -> DataFrame:
    """Run the stream ``current`` of each key's present row and merge it into the table ``<out_dir>/<name>``."""
    changes_path = _changes(spark, out_dir, f"{name}_changes", current)
    return jobs.merge_changes(spark, changes_path, current.schema, key, f"{out_dir}/{name}")


def _changes(spark: SparkSession, out_dir: str, name: str, changes: DataFrame, on_batch=None) -> str:
    path = f"{out_dir}/{name}"
    query = jobs.start_changes_stream(changes, path, f"{out_dir}/_checkpoints/{name}", on_batch)
    jobs.run_to_end(query)
    return path


def streaming_case_volume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-dataset case counts kept current from the ingested row stream.

    Per-case state holds the seriousness of the case's first row in file
    order; after every batch the volume of each dataset the batch touched is
    appended to ``volume``, and the result is the latest volume of every
    configured dataset.
    """
    out_dir = out_dir or new_run_dir(spark, "streaming_case_volume")
    _ingest(spark, tables_dir, out_dir)
    datasets = Tables(spark, tables_dir).safety_datasets
    changes_path = f"{out_dir}/case_firsts"

    def update_volume(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("dataset_id").distinct()
        volume = jobs.case_volume_from_changes(spark, touched, changes_path)
        volume.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{out_dir}/volume")

    _changes(spark, out_dir, "case_firsts", jobs.case_firsts(jobs.rows_table_stream(spark, out_dir)), update_volume)
    return jobs.case_volume_from_changes(spark, datasets, changes_path)


def streaming_top_reactions(spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Each dataset's k most frequent reaction terms from running counts over the row stream."""
    out_dir = out_dir or new_run_dir(spark, "streaming_top_reactions")
    _ingest(spark, tables_dir, out_dir)
    path = _changes(spark, out_dir, "reaction_counts", jobs.reaction_counts(jobs.rows_table_stream(spark, out_dir)))
    return jobs.top_reactions_from_changes(spark, path, k)


def streaming_evidence_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The facts table rewritten, after every batch, for the datasets that batch touched."""
    out_dir = out_dir or new_run_dir(spark, "streaming_evidence_facts")
    _ingest(spark, tables_dir, out_dir)
    t = Tables(spark, tables_dir)
    columns = ingest.dataset_columns(t.safety_datasets, t.source_files)
    facts_path = f"{out_dir}/facts"

    def rewrite_facts(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("dataset_id").distinct()
        rows = jobs.read_rows_table(spark, out_dir).join(touched, "dataset_id", "left_semi")
        prepared = prepare.prepare_case_rows(rows)
        cases = prepare.dedup_cases(prepared)
        # Every metric reads these counts, so they are written once instead of counting the rows for each.
        counts = f"{out_dir}/counts/{new_version()}"
        row_counts = write_table(metrics.row_label_counts(prepared), counts + "/rows")
        case_counts = write_table(metrics.case_label_counts(cases), counts + "/cases")
        facts = metrics.evidence_facts(
            columns.join(touched, "dataset_id", "left_semi"), prepared, cases, row_counts, case_counts
        )
        facts.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(facts_path)

    touched_rows = jobs.rows_table_stream(spark, out_dir).groupBy("dataset_id").agg(F.count("*").alias("n"))
    _changes(spark, out_dir, "touched", touched_rows, rewrite_facts)
    return current_facts(spark, columns, facts_path)


def current_facts(spark: SparkSession, columns: DataFrame, facts_path: str) -> DataFrame:
    """Latest facts of every dataset; datasets that never received a row get the facts of no rows."""
    schema = "dataset_id string, metric string, ord int, label string, n bigint, text string, batch_id bigint"
    written = read_or_none(spark, facts_path, schema)
    if written is None:
        written = spark.createDataFrame([], schema)
    last = written.groupBy("dataset_id").agg(F.max("batch_id").alias("batch_id"))
    current = written.join(last, ["dataset_id", "batch_id"], "left_semi").drop("batch_id")
    empty_rows = spark.createDataFrame([], ICSR_ROWS_SCHEMA).select(*ingest.ROW_COLUMNS)
    prepared = prepare.prepare_case_rows(empty_rows)
    untouched = columns.join(last, "dataset_id", "left_anti")
    return current.unionByName(metrics.evidence_facts(untouched, prepared, prepare.dedup_cases(prepared)))


def merge_case_followups(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cases table kept current by merging each batch, a later follow-up replacing its case.

    The rule for follow-ups ranks all rows of a case, so the table itself is all the
    state there is, and merging a batch twice changes nothing.
    """
    out_dir = out_dir or new_run_dir(spark, "merge_case_followups")
    _ingest(spark, tables_dir, out_dir)
    cases_path = f"{out_dir}/cases"

    def merge(rows: DataFrame, batch_id: int) -> None:
        prepared = prepare.prepare_case_rows(rows)
        merged = newest_release(spark, cases_path)
        if merged:
            prepared = prepared.unionByName(spark.read.schema(prepared.schema).parquet(merged))
        _release_table(spark, cases_path, prepare.dedup_latest_version(prepared))

    jobs.run_to_end(jobs.start_batches(jobs.rows_table_stream(spark, out_dir), merge, f"{out_dir}/_checkpoints/cases"))
    empty = spark.createDataFrame([], ICSR_ROWS_SCHEMA).select(*ingest.ROW_COLUMNS)
    cases = prepare.dedup_latest_version(prepare.prepare_case_rows(empty))
    merged = newest_release(spark, cases_path)
    return spark.read.schema(cases.schema).parquet(merged) if merged else cases


def upsert_audit_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current audit table: per section key, only the latest draft and its evaluation."""
    out_dir = out_dir or new_run_dir(spark, "upsert_audit_records")
    drafts = jobs.read_drafts_stream(spark, table_path(tables_dir, "section_drafts"))
    graded = grounding.with_verdict(jobs.latest_drafts(drafts))
    records = graded.select(*grounding.DRAFT_COLUMNS, *grounding.VERDICT_COLUMNS)
    return _merged(spark, out_dir, "audit", records, grounding.SECTION_KEY)


def streaming_grounding_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly grounding failures per report type, from the drafts stream."""
    out_dir = out_dir or new_run_dir(spark, "streaming_grounding_monitor")
    drafts = jobs.read_drafts_stream(spark, table_path(tables_dir, "section_drafts"))
    return _merged(spark, out_dir, "windows", jobs.grounding_monitor(drafts), ["report_id", "window_start"])


def _release_table(spark: SparkSession, path: str, table: DataFrame) -> DataFrame:
    """Write a new version of the table at ``path``, let readers see it and return it."""
    version = new_version()
    written = write_table(table, f"{path}/{version}")
    release(spark, path, version)
    return written


def _drafts_log(spark: SparkSession, tables_dir: str, out_dir: str, columns: list) -> DataFrame:
    """The log of drafts with the given columns, as far as it has streamed in."""
    drafts = jobs.read_drafts_stream(spark, table_path(tables_dir, "section_drafts")).select(*columns)
    path = _changes(spark, out_dir, "drafts", drafts)
    written = read_or_none(spark, path, drafts.schema)
    return spark.createDataFrame([], drafts.schema) if written is None else written


def generation_outages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The outages table, renewed from all drafts logged so far; late drafts can join two outages."""
    out_dir = out_dir or new_run_dir(spark, "generation_outages")
    log = _drafts_log(spark, tables_dir, out_dir, ["draft_id", "model_name", "run_id", "generated_at", F.col("error").isNotNull().alias("failed")])
    return _release_table(spark, f"{out_dir}/outages", alerts.generation_outages(log))


def _serious_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each case with a serious row among those ingested, with its deadline and first loading.

    Every batch appends the minima of its own cases. The least of them is the same
    however often a batch is run, so the stream itself keeps no state of cases.
    """
    path = f"{out_dir}/serious_cases"
    rows = prepare.prepare_case_rows(jobs.rows_table_stream(spark, out_dir)).where("is_serious").select(
        *prepare.CASE_KEY, F.date_add(parse_report_date(F.col("receiptdate")), ALERT_DAYS).alias("due_date"),
        F.col("loaded_at").alias("first_loaded_at"))

    def least(part: DataFrame) -> DataFrame:
        return part.groupBy(*prepare.CASE_KEY).agg(*[F.min(c).alias(c) for c in ("due_date", "first_loaded_at")])

    jobs.run_to_end(jobs.start_batches(rows, lambda batch, _: least(batch).write.mode("append").parquet(path),
                                       f"{out_dir}/_checkpoints/serious_cases"))
    written = read_or_none(spark, path, rows.schema)
    return spark.createDataFrame([], rows.schema) if written is None else least(written)


def unreported_serious_cases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alerts table: serious cases past their deadline without a section drafted in time.

    The clock is the latest time seen in either stream, so an alert is raised without
    another row of its case. Late rows and drafts count by their own times and can
    withdraw one.
    """
    out_dir = out_dir or new_run_dir(spark, "unreported_serious_cases")
    _ingest(spark, tables_dir, out_dir)
    cases = _serious_cases(spark, out_dir)
    log = _drafts_log(spark, tables_dir, out_dir, ["draft_id", "dataset_id", "report_id", "section_id", "generated_at", "error",
                                                  F.substring("generated_text", 1, 1).alias("generated_text")])
    times = log.select(F.col("generated_at").alias("time"))
    for part in ("rows", "quarantine"):
        rows = read_or_none(spark, f"{out_dir}/{part}", "loaded_at timestamp")
        times = times if rows is None else times.union(rows.select("loaded_at"))
    covering = alerts.covering_drafts(log, Tables(spark, tables_dir).report_sections).where("covers")
    today = times.agg(F.max("time").alias("time")).select(utc_date("time").alias("date"))
    return _release_table(spark, f"{out_dir}/alerts", alerts.unreported_serious_cases(cases, covering, today))
