"""Reading the input tables and locating where jobs write their outputs."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "spark.ledgerspark.outputDir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a portfolio folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def output_root(spark: SparkSession) -> str:
    """Shared folder under which jobs land their tables.

    Taken from ``spark.ledgerspark.outputDir``; else a folder inside the
    cluster's ``spark.checkpoint.dir``. Only a session in one local process may
    have neither and uses its SQL warehouse folder.
    """
    conf = spark.conf
    root = conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/ledgerspark"
    master = conf.get("spark.master", "")
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder that all executors share")
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerspark"


def new_run_id() -> str:
    """A fresh, sortable identifier for one run of a job."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def versioned_path(spark: SparkSession, table: str, version: str | None = None) -> str:
    """A new version folder of a landed table; never the one being read."""
    return f"{output_root(spark)}/{table}/version={version or new_run_id()}"


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet into a fresh version folder and return the path.

    The writer's commit protocol makes the folder appear complete or not at
    all; readers of older versions are never disturbed.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def record_version(spark: SparkSession, table: str, path: str, **extra: str) -> None:
    """Append a commit record for a finished version to the table's log."""
    row = {"table_name": table, "path": path, **extra}
    log = spark.createDataFrame([row]).withColumn("committed_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{output_root(spark)}/{table}/_versions")


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest committed version of a landed table, if any."""
    log_path = f"{output_root(spark)}/{table}/_versions"
    log = read_log(spark, log_path)
    if log is None:
        return None
    last = log.orderBy(F.col("committed_at").desc(), F.col("path").desc()).select("path").first()
    return None if last is None else last["path"]


def job_state_path(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Shared folder holding the durable progress of ``job`` over one input folder.

    Keyed by the input folder, so runs over different portfolios never mix.
    """
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{job}/input={key}"


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """A progress log written as Parquet appends, or None before the first commit.

    Any other failure to read it is an error: what was committed must not be
    taken for missing.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of ``df`` so every later use reads the same stored rows.

    The rows are written once as a Parquet table in the shared output folder
    (inside the cluster's ``spark.checkpoint.dir`` when it names one) and read
    back. Unlike an eager ``checkpoint()``, which computes its input a second
    time to write it, this computes ``df`` once.
    """
    spark = df.sparkSession
    path = versioned_path(spark, f"_materialised/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Land intermediate tables as ``materialise`` does, and remove them at the end of the block.

    For jobs that write their result inside the block: nothing returned from it
    may still read what was landed. Only this run's own folder, ``land.root``, is removed.
    """
    root = f"{output_root(spark)}/_scratch/{job}-{new_run_id()}"

    def land(df: DataFrame, name: str) -> DataFrame:
        path = f"{root}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    land.root = root
    try:
        yield land
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
