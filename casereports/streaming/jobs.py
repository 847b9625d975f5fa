"""Streaming case-report jobs: incremental ingest and continuously maintained tables.

All jobs follow one pattern, so they survive stops, restarts and lost
executors:

* the source is a file stream with an explicit schema (inbound row files, or
  the log of drafted sections), processed in arrival order;
* per-key state (a case's first or latest row, a term's running count, a
  section's latest draft) lives in Spark's checkpointed state store, kept by a
  built-in streaming aggregation in update mode;
* every micro-batch appends the keys it changed, tagged with its batch id, to
  a changes table. A re-run batch appends the same values again, so the
  current table (the latest change per key) is the same whether a batch ran
  once or twice: writes are idempotent and nothing is ever deleted.

The ingest stream appends only rows not yet in the rows table, checked with an
anti-join restricted to the inbound files that were delivered before, so a re-run
batch, a re-delivered file and a late file are all handled without unbounded state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from casereports.functions.cells import parse_report_date, report_version
from casereports.operators import grounding, metrics, prepare
from casereports.operators.prepare import CASE_KEY
from casereports.schema import ICSR_ROWS_SCHEMA, SECTION_DRAFTS_SCHEMA
from casereports.sources import ingest
from casereports.storage import new_version, newest_release, read_or_none, release, write_table

ROW_KEY = ["source_file", "row_pos"]
ROWS_PER_PART = 200_000  # a task sorts and writes this many rows of a dataset at a time


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None,
                bytes_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` with an explicit schema, oldest files first.

    ``path`` is a table stored as one file or as a folder of part files, or a
    pattern of such.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # A file source takes a plain path for a folder; a pattern may also match a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the stream has processed everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def latest_changes(changes: DataFrame, key: list[str]) -> DataFrame:
    """The latest change per key of a changes table (greatest batch id)."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def merge_changes(spark: SparkSession, changes_path: str, schema: T.StructType, key: list[str],
                  table_path: str) -> DataFrame:
    """Merge the changes since the last merge into the current table at ``table_path`` and return it.

    The table has one row per key. Changes lie in a folder per batch, so those that
    were merged before are not read again. Each merge writes a new version of the
    table; with nothing new, the last one stands.
    """
    columns, schema = schema.names, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    changes = read_or_none(spark, changes_path, schema)
    if changes is None:
        changes = spark.createDataFrame([], schema)
    merged = newest_release(spark, table_path)
    if merged:
        table = spark.read.schema(schema).parquet(merged)
        last_merged = table.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        changes = changes.where(F.col("batch_id") > last_merged)
        if changes.isEmpty():
            return table.select(*columns)
        changes = table.unionByName(changes)
    version = new_version()
    latest_changes(changes, key).write.mode("errorifexists").parquet(f"{table_path}/{version}")
    release(spark, table_path, version)
    return spark.read.schema(schema).parquet(f"{table_path}/{version}").select(*columns)


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Call ``process`` with every micro-batch and its id; after a stop, the unfinished batch comes again."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------------ ingest


def _path_of_url(url: Column) -> Column:
    """The path to read for a file that Spark names by its URL; a path is a pattern, so special characters are escaped."""
    name = F.url_decode(F.regexp_replace(url, r"\+", "%2B"))
    return F.regexp_replace(name, r"([\\\[\]{}*?])", r"\\$1")


def start_ingest_stream(rows_stream: DataFrame, source_files: Callable[[], DataFrame], out_dir: str,
                        checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append accepted, cleaned rows to ``<out_dir>/rows`` exactly once; quarantine the rest.

    ``rows_stream`` is a stream of Parquet files. It only counts the rows of each inbound
    file and names the Parquet files of a batch, which are then read with the columns each
    step needs; a batch taken from the stream itself would be decoded whole every time.

    ``source_files`` is called for each batch, so files registered after the stream
    started are seen. Both tables are partitioned by dataset. ``<out_dir>/deliveries``
    lists the inbound files of every batch and is written before their rows, so only
    files listed there can have rows in the tables, and only those are looked up.
    """
    spark = rows_stream.sparkSession
    rows_dir, quarantine_dir, deliveries_dir = out_dir + "/rows", out_dir + "/quarantine", out_dir + "/deliveries"
    file_key = ["dataset_id", "source_file"]

    def append_new(batch: DataFrame, files: DataFrame, target: str) -> None:
        existing = read_or_none(spark, target, ICSR_ROWS_SCHEMA)
        repeated = F.coalesce("delivered_before", F.lit(False))
        if existing is not None and not files.where("delivered_before").isEmpty():
            seen = existing.join(F.broadcast(files.where("delivered_before")), file_key, "left_semi").select(*ROW_KEY)
            batch = batch.where(~repeated).unionByName(batch.where(repeated).join(seen, ROW_KEY, "left_anti"))
        batch = ingest.single_copies_by_part(batch.drop("delivered_before"))
        batch.write.mode("append").partitionBy("dataset_id").parquet(target)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch_dir = f"{out_dir}/batches/{new_version()}"
        counts = write_table(batch.groupBy(*file_key, "url").agg(F.count("*").alias("n")), batch_dir + "/counts")
        paths = [row[0] for row in counts.select("url").distinct().select(_path_of_url(F.col("url"))).collect()]
        if not paths:
            return
        checks = ingest.file_header_checks(source_files()).select("source_file", "accepted", "duplicate_headers")
        files = counts.groupBy(*file_key).agg(F.sum("n").alias("n")).join(checks, "source_file", "left")
        alike = Window.partitionBy("dataset_id", F.coalesce("accepted", F.lit(False)))
        files = files.withColumn("n_parts", F.ceil(F.sum("n").over(alike) / ROWS_PER_PART)).drop("n")
        delivered = read_or_none(spark, deliveries_dir, "dataset_id string, source_file string")
        if delivered is None:
            files = files.withColumn("delivered_before", F.lit(False))
        else:
            before = delivered.distinct().withColumn("delivered_before", F.lit(True))
            files = files.join(before, file_key, "left").fillna(False, ["delivered_before"])
        files = write_table(files, batch_dir + "/files")
        files.select(*file_key).write.mode("append").parquet(deliveries_dir)
        append_batch(spark.read.schema(ICSR_ROWS_SCHEMA).parquet(*paths), files)

    def append_batch(batch: DataFrame, files: DataFrame) -> None:
        # A batch is limited in size, so the list of its files is small.
        tagged = batch.select(*ingest.ROW_COLUMNS).join(F.broadcast(files), file_key, "left")
        is_accepted = F.coalesce("accepted", F.lit(False))
        accepted = ingest.clean_cells(tagged.where(is_accepted), "delivered_before", "n_parts")
        rejected = tagged.where(~is_accepted).select(
            *ingest.ROW_COLUMNS,
            "delivered_before",
            "n_parts",
            F.when(F.col("accepted").isNull(), F.lit("unknown file"))
            .otherwise(F.concat(F.lit("colliding headers: "), F.array_join("duplicate_headers", ", ")))
            .alias("reason"),
        )
        append_new(accepted, files, rows_dir)
        append_new(rejected, files, quarantine_dir)

    return start_batches(rows_stream.select(*file_key, F.col("_metadata.file_path").alias("url")), process, checkpoint_dir, available_now)


def read_rows_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows table written by :func:`start_ingest_stream`."""
    return spark.read.schema(ICSR_ROWS_SCHEMA).parquet(out_dir + "/rows").select(*ingest.ROW_COLUMNS)


def rows_table_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested rows table as a stream of newly appended rows."""
    return spark.readStream.schema(ICSR_ROWS_SCHEMA).parquet(out_dir + "/rows").select(*ingest.ROW_COLUMNS)


# --------------------------------------------------------- changes tables

# State has a row per case or term, which a heap cannot hold for very many cases.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start_with_state(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start the query with its state on local disk, unless the session names another store.

    A query keeps the settings it was started with, so those of the session are put back.
    """
    own = [name for name in STATE_STORE if spark.conf.get(name, None) is None]
    if next(iter(STATE_STORE)) not in own:
        return writer.start()
    for name in own:
        spark.conf.set(name, STATE_STORE[name])
    try:
        return writer.start()
    finally:
        for name in own:
            spark.conf.unset(name)


def start_changes_stream(changes: DataFrame, out_path: str, checkpoint_dir: str,
                         on_batch: Callable[[DataFrame, int], None] | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append every micro-batch of an update-mode aggregation to ``out_path``, in a folder per batch id.

    ``on_batch`` gets the batch as written, so the stateful aggregation runs once.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(out_path)
        if on_batch is not None:
            written = read_or_none(batch.sparkSession, f"{out_path}/batch_id={batch_id}", batch.schema)
            if written is not None:
                on_batch(written, batch_id)

    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_with_state(writer, changes.sparkSession)


def _file_order_key() -> Column:
    return F.struct("loaded_at", "source_file", "row_pos")


def case_firsts(rows: DataFrame) -> DataFrame:
    """Per case, the seriousness of its first row in file order (state: one row per case)."""
    prepared = prepare.prepare_case_rows(rows)
    return prepared.groupBy(*CASE_KEY).agg(
        F.min_by(F.col("is_serious"), _file_order_key()).alias("is_serious"),
        F.min(_file_order_key()).alias("first_key"),
    )


def case_volume_from_changes(spark: SparkSession, safety_datasets: DataFrame, changes_path: str) -> DataFrame:
    """Current volume per dataset from the per-case changes table; zeros for datasets without rows."""
    schema = "dataset_id string, safetyreportid string, is_serious boolean, " \
             "first_key struct<loaded_at:timestamp,source_file:string,row_pos:bigint>, batch_id bigint"
    changes = read_or_none(spark, changes_path, schema)
    if changes is None:
        changes = spark.createDataFrame([], schema)
    current = latest_changes(changes.join(safety_datasets, "dataset_id", "left_semi"), CASE_KEY)
    totals = current.groupBy("dataset_id").agg(
        F.count("*").alias("total_cases"), F.count_if("is_serious").alias("serious_cases")
    )
    return metrics.case_volume(safety_datasets, current, totals)


def reaction_counts(rows: DataFrame) -> DataFrame:
    """Running row count per dataset and exact reaction term (state: one row per term)."""
    return (
        rows.where(F.col("patient_reaction_reactionmeddrapt").isNotNull())
        .groupBy("dataset_id", F.col("patient_reaction_reactionmeddrapt").alias("label"))
        .agg(F.count("*").alias("n"))
    )


def top_reactions_from_changes(spark: SparkSession, changes_path: str, k: int) -> DataFrame:
    schema = "dataset_id string, label string, n bigint, batch_id bigint"
    changes = read_or_none(spark, changes_path, schema)
    if changes is None:
        changes = spark.createDataFrame([], schema)
    current = latest_changes(changes, ["dataset_id", "label"]).withColumn("part", F.lit("reaction"))
    return metrics.top_reactions(None, k, current.withColumn("n_serious", F.lit(0)))


def latest_case_versions(rows: DataFrame) -> DataFrame:
    """Per case, its best row under the follow-up rule (state: one row per case).

    Ranking: highest version, then latest receipt date (nulls lowest), then
    earliest file order. The rule is a total order, so re-merging a file that
    was already merged cannot change the result.
    """
    prepared = prepare.prepare_case_rows(rows).withColumn("version", report_version(F.col("safetyreportversion")))
    receipt = parse_report_date(F.col("receiptdate"))
    rank_key = F.struct(
        F.coalesce(-F.col("version"), F.lit(2**62)).alias("v"),
        F.coalesce(-F.unix_date(receipt), F.lit(2**31 - 1)).alias("r"),
        "loaded_at",
        "source_file",
        "row_pos",
    )
    value = F.struct(*[F.col(c) for c in prepared.columns])
    return prepared.groupBy(*CASE_KEY).agg(F.min_by(value, rank_key).alias("row")).select("row.*")


def latest_drafts(drafts: DataFrame) -> DataFrame:
    """Per (dataset, report, section), its latest draft: greatest generated_at, then draft_id."""
    value = F.struct(*[F.col(c) for c in grounding.DRAFT_COLUMNS])
    return drafts.groupBy(*grounding.SECTION_KEY).agg(
        F.max_by(value, F.struct("generated_at", "draft_id")).alias("row")
    ).select("row.*")


def read_drafts_stream(spark: SparkSession, path: str) -> DataFrame:
    return read_stream(spark, path, SECTION_DRAFTS_SCHEMA)


def grounding_monitor(drafts: DataFrame) -> DataFrame:
    """Hourly grounding counts per report type over distinct drafts (state: one row per window)."""
    graded = grounding.with_verdict(drafts.dropDuplicates(["draft_id"]))
    return graded.groupBy("report_id", F.window("generated_at", "1 hour").alias("w")).agg(
        F.count("*").alias("n_drafts"),
        F.count_if(~F.col("is_grounded")).alias("n_ungrounded"),
        F.count_if(F.col("error").isNotNull()).alias("n_errors"),
    ).select(
        "report_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_drafts",
        "n_ungrounded",
        "n_errors",
    )
