"""Cost store jobs: overwrite, upsert, audit and quarantine of visit cost batches.

Every job that changes the store writes a new version folder and records it
in the table's version log only once the write is complete; the version being
read is never touched, so a lost executor or a failed run leaves the previous
store intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import store as ST
from ledgerspark.sources.tables import read_table, record_version, versioned_path, write_version

BATCH_COLUMNS = ("batch_id", "extracted_at", *ST.COST_COLUMNS)


def cost_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit cost batch row."""
    return read_table(spark, tables_dir, "cost_batches").select(*BATCH_COLUMNS)


def _publish(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    path = write_version(df, versioned_path(spark, table))
    record_version(spark, table, path)
    return spark.read.parquet(path)


def cost_batch_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of rejected batches with the first null required field, quarantined."""
    return _publish(spark, ST.quarantine(cost_batches(spark, tables_dir)), "cost_quarantine")


def cost_table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after each accepted batch replaced it whole, in batch order."""
    batches = cost_batches(spark, tables_dir)
    _publish(spark, ST.quarantine(batches), "cost_quarantine")
    return _publish(spark, ST.overwrite_store(batches), "visit_costs").select(*ST.COST_COLUMNS)


def cost_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after each accepted batch replaced the groups it holds, in batch order."""
    batches = cost_batches(spark, tables_dir)
    _publish(spark, ST.quarantine(batches), "cost_quarantine")
    stored = _publish(spark, ST.upsert_store(batches), "visit_costs")
    return stored.select(*ST.COST_COLUMNS)


def cost_store_as_of_batch(
    spark: SparkSession, tables_dir: str, as_of_batch_id: int | None = None
) -> DataFrame:
    """The upserted store as it stood after batch ``as_of_batch_id``.

    Without a parameter the store after the median batch id is rebuilt, a
    point inside the history that exercises both replaced and surviving rows.
    """
    batches = cost_batches(spark, tables_dir)
    if as_of_batch_id is None:
        ids = batches.select("batch_id").distinct()
        mid = ids.agg(F.percentile_approx("batch_id", 0.5).alias("m")).first()["m"]
        as_of_batch_id = -1 if mid is None else int(mid)
    return ST.upsert_store(batches.where(F.col("batch_id") <= F.lit(as_of_batch_id)))


def visit_cost_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit cost totals that changed between consecutive accepted batches of a key."""
    return ST.cost_drift(cost_batches(spark, tables_dir))
