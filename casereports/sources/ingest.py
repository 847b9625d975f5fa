"""Inbound case-report files: header checks, acceptance and the raw rows table.

An inbound spreadsheet arrives as one ``source_files`` row (its path, dataset,
load time and raw header cells) plus its sheet rows in ``icsr_rows``. A file
is accepted unless two of its headers collide once trimmed and lower-cased,
because then no column can be told apart. Rows of rejected files go to a
quarantine table with the reason; accepted rows become the ``rows`` table
with missing-value markers turned into nulls and re-delivered rows kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casereports.functions.cells import normalize_header, null_if_missing_marker
from casereports.schema import ANALYSED_COLUMNS, RAW_TEXT_COLUMNS

ROW_KEY = ["source_file", "row_pos"]
ROWS_PER_SORT = 500_000
ROW_COLUMNS = ["dataset_id", "source_file", "row_pos", "loaded_at"] + RAW_TEXT_COLUMNS


def file_header_checks(source_files: DataFrame) -> DataFrame:
    """Per inbound file: normalised headers, colliding names and acceptance.

    Columns: source_file, dataset_id, loaded_at, normalized_headers,
    duplicate_headers, accepted, missing_columns. The check is a projection of
    array expressions over each file's header list; nothing is shuffled.
    """
    normalized = F.col("normalized_headers")

    def repeated(headers: Column) -> Column:
        return F.array_sort(F.array_distinct(F.filter(headers, lambda h: F.size(F.filter(headers, lambda o: o == h)) > 1)))

    # Taken from an array, the headers are normalised once per file and not for every comparison.
    dupes = F.transform(F.array(normalized), repeated)[0]
    analysed = F.array(*[F.lit(c) for c in ANALYSED_COLUMNS])
    return (
        source_files.select(
            "source_file",
            "dataset_id",
            "loaded_at",
            F.transform("headers", normalize_header).alias("normalized_headers"),
        )
        .withColumn("duplicate_headers", dupes)
        .withColumn("accepted", F.size("duplicate_headers") == 0)
        .withColumn(
            "missing_columns",
            F.array_sort(F.array_except(analysed, F.col("normalized_headers"))),
        )
    )


def normalize_headers(source_files: DataFrame, icsr_rows: DataFrame) -> DataFrame:
    """Header report of every inbound file, with its count of distinct sheet rows."""
    counts = icsr_rows.groupBy("source_file").agg(F.count_distinct("row_pos").alias("n_rows"))
    return (
        file_header_checks(source_files)
        .join(counts, "source_file", "left")
        .select(
            "source_file",
            "dataset_id",
            "normalized_headers",
            "duplicate_headers",
            "accepted",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            "missing_columns",
        )
    )


def clean_cells(rows: DataFrame, *more: str) -> DataFrame:
    """Turn missing-value markers into nulls in every raw text column; ``more`` columns are kept as they are."""
    return rows.select(
        "dataset_id",
        "source_file",
        "row_pos",
        "loaded_at",
        *[null_if_missing_marker(F.col(c)).alias(c) for c in RAW_TEXT_COLUMNS],
        *more,
    )


def accepted_files(source_files: DataFrame) -> DataFrame:
    """source_file of every accepted inbound file."""
    return file_header_checks(source_files).where("accepted").select("source_file")


def delivered_rows(source_files: DataFrame, icsr_rows: DataFrame) -> DataFrame:
    """Raw rows of accepted files, markers as nulls, re-delivered copies included.

    Enough for results that identical copies don't change, such as the first row
    of each case; those need no shuffle to remove copies. A left-semi join keeps
    the rows of accepted files: Spark broadcasts the file list when its measured
    size is small and shuffles both sides otherwise.
    """
    return clean_cells(icsr_rows.join(accepted_files(source_files), "source_file", "left_semi"))


def sort_parts(rows: DataFrame) -> int:
    """How many tasks should sort ``rows`` so that none gets more than about ``ROWS_PER_SORT``, however many there are."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_SORT))


def ingest_case_reports(source_files: DataFrame, icsr_rows: DataFrame, parts: int | None = None) -> DataFrame:
    """The delivered rows, one copy per (source_file, row_pos).

    The copy removal hashes on the row key, so no key can grow hot. Rows are sorted
    by a number first, which compares faster than paths that begin alike. They are
    dealt to ``parts`` tasks, by default to as many as Spark finds fit.
    """
    dealt = delivered_rows(source_files, icsr_rows).repartition(*([parts] if parts else []), *ROW_KEY)
    dealt = dealt.withColumn("_hash", F.xxhash64(*ROW_KEY))
    return _one_of_each(dealt, ["_hash", *ROW_KEY]).drop("_hash")


def _one_of_each(rows: DataFrame, key: list[str]) -> DataFrame:
    """One row of those equal in ``key``.

    Rows are ranked within sorted groups, which leaves their many text columns
    alone; an aggregation would copy every one of them for every row.
    """
    copies = Window.partitionBy(*key).orderBy(key[-1])
    return rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def single_copies_by_dataset(rows: DataFrame) -> DataFrame:
    """One copy of each row, with the rows of a dataset side by side in file order.

    The ranges of one shuffle serve both the removal of copies and a write into
    one folder per dataset. They are drawn from a sample of the keys, so a dataset
    with a large share of the rows is dealt over several tasks.
    """
    key = ["dataset_id", *ROW_KEY]
    return _one_of_each(rows.repartitionByRange(*key), key)


def single_copies_by_part(rows: DataFrame) -> DataFrame:
    """One copy of each row, with the rows of a dataset side by side in ``n_parts`` tasks at most.

    For rows whose datasets were counted before. Unlike ranges, parts need no
    sample of the rows, which would read all of them once more.
    """
    part = F.pmod(F.xxhash64(*ROW_KEY), F.coalesce("n_parts", F.lit(1)))
    dealt = rows.withColumn("_part", part).drop("n_parts").repartition("dataset_id", "_part")
    return _one_of_each(dealt, ["dataset_id", "_part", *ROW_KEY]).drop("_part")


def rows_by_dataset(source_files: DataFrame, icsr_rows: DataFrame) -> DataFrame:
    """The rows of :func:`ingest_case_reports`, arranged for a table with a folder per dataset."""
    accepted = icsr_rows.join(accepted_files(source_files), "source_file", "left_semi").select(*ROW_COLUMNS)
    return clean_cells(single_copies_by_dataset(accepted))


def quarantined_rows(source_files: DataFrame, icsr_rows: DataFrame) -> DataFrame:
    """Rows of rejected files with their file and the reason for rejection."""
    rejected = (
        file_header_checks(source_files)
        .where(~F.col("accepted"))
        .select(
            "source_file",
            F.concat(
                F.lit("colliding headers: "), F.array_join("duplicate_headers", ", ")
            ).alias("reason"),
        )
    )
    return (
        icsr_rows.select(*ROW_COLUMNS)
        .join(rejected, "source_file", "inner")
        .dropDuplicates(ROW_KEY)
        .select(*ROW_COLUMNS, "reason")
    )


def dataset_columns(safety_datasets: DataFrame, source_files: DataFrame) -> DataFrame:
    """Every configured dataset with the sorted distinct headers of its accepted files.

    Needs only the file list, never the rows, so presence checks cost one
    scan of a small table.
    """
    checks = file_header_checks(source_files)
    # Distinct header names first, so a dataset with very many files still
    # gathers only its (small) set of column names into one list.
    present = (
        checks.where("accepted")
        .select("dataset_id", F.explode("normalized_headers").alias("column_name"))
        .distinct()
        .groupBy("dataset_id")
        .agg(F.array_sort(F.collect_list("column_name")).alias("present_columns"))
    )
    return safety_datasets.select("dataset_id").join(present, "dataset_id", "left").select(
        "dataset_id",
        F.coalesce("present_columns", F.array().cast("array<string>")).alias("present_columns"),
    )


def dataset_registry(
    safety_datasets: DataFrame, source_files: DataFrame, rows: DataFrame
) -> DataFrame:
    """Every configured dataset with the columns its accepted files supply.

    ``rows`` is the output of :func:`ingest_case_reports`. Datasets without
    files or rows keep a row with empty columns and zero counts, so absent
    columns and empty datasets stay visible to every later fact.
    """
    file_counts = file_header_checks(source_files).groupBy("dataset_id").agg(
        F.count_if(F.col("accepted")).alias("n_files"),
        F.count_if(~F.col("accepted")).alias("n_rejected_files"),
    )
    row_counts = rows.groupBy("dataset_id").agg(F.count("*").alias("n_rows"))
    return (
        dataset_columns(safety_datasets, source_files)
        .join(file_counts, "dataset_id", "left")
        .join(row_counts, "dataset_id", "left")
        .select(
            "dataset_id",
            "present_columns",
            F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
            F.coalesce("n_rejected_files", F.lit(0)).cast("bigint").alias("n_rejected_files"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )
