"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``.
A local session without that setting (a laptop or a test) gets a fresh local
folder, set once per session; on a cluster the setting is required.

Output at a lasting path is kept in versions: each write makes a new folder
below the path and, once complete, is entered in the path's list of releases.
Readers open the newest release, so they see one whole version at a time, and a
job never removes what an earlier run wrote.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROOT_KEY = "casereports.shared.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    root = spark.conf.get(_ROOT_KEY, None)
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="casereports-")
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    root = root.rstrip("/")
    spark.conf.set(_ROOT_KEY, root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, below the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def new_version() -> str:
    """A version name that sorts after all earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def release(spark: SparkSession, path: str, version: str) -> None:
    """Make the completely written ``<path>/<version>`` the one that readers of ``path`` see."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(path + "/releases")


def read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_release(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest version released at ``path``, or None before the first."""
    releases = read_or_none(spark, path + "/releases", "version string")
    return None if releases is None else f"{path}/{releases.agg(F.max('version')).first()[0]}"


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                cluster_by: list[str] | None = None, arranged: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back.

    With ``partition_by`` the rows are first rebalanced on the partition
    column: adaptive execution splits a partition that holds a large share of
    rows (a hot dataset) into several tasks and merges small ones, so folders
    get few files and no task carries a skewed load. ``cluster_by`` columns
    are sorted within each task so files are clustered for later reads.
    ``arranged`` rows already have those of a partition side by side in few tasks
    and are written without another shuffle.
    """
    writer_df = df
    if partition_by is not None and not arranged:
        writer_df = df.hint("rebalance", partition_by)
        if cluster_by:
            writer_df = writer_df.sortWithinPartitions(partition_by, *cluster_by)
    writer = writer_df.write.mode("errorifexists")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
