"""Upload jobs: the raw-file archive and duplicate content detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.sources.tables import read_table, record_version, versioned_path, write_version

UPLOAD_COLUMNS = (
    "upload_id",
    "workbook_id",
    "base_name",
    "uploaded_at",
    "size_bytes",
    "content_sha256",
    "uploaded_from",
)


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload notices with exact repeats removed."""
    return read_table(spark, tables_dir, "workbook_uploads").select(*UPLOAD_COLUMNS).distinct()


def latest_per_base_name(notices: DataFrame) -> DataFrame:
    """Per base name, the newest upload (latest time, then greatest id)."""
    return notices.groupBy("base_name").agg(
        F.max_by(
            F.struct("upload_id", "workbook_id", "uploaded_at", "size_bytes", "content_sha256"),
            F.struct("uploaded_at", "upload_id"),
        ).alias("w"),
        F.count_distinct("upload_id").alias("uploads"),
    ).select(
        "base_name",
        "w.upload_id",
        "w.workbook_id",
        "w.uploaded_at",
        "w.size_bytes",
        "w.content_sha256",
        F.col("uploads").cast("bigint"),
    )


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of latest uploads per base name, written as a new version."""
    path = write_version(latest_per_base_name(uploads(spark, tables_dir)), versioned_path(spark, "raw_archive"))
    record_version(spark, "raw_archive", path)
    return spark.read.parquet(path)


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content hashes carried by two or more uploads, with the first of them."""
    per_hash = uploads(spark, tables_dir).groupBy("content_sha256").agg(
        F.count_distinct("upload_id").alias("uploads"),
        F.count_distinct("workbook_id").alias("workbooks"),
        F.min_by(
            F.struct("upload_id", "uploaded_at"), F.struct("uploaded_at", "upload_id")
        ).alias("first"),
    )
    return per_hash.where(F.col("uploads") >= 2).select(
        "content_sha256",
        F.col("uploads").cast("bigint"),
        F.col("workbooks").cast("bigint"),
        F.col("first.upload_id").alias("first_upload_id"),
        F.col("first.uploaded_at").alias("first_uploaded_at"),
    )
