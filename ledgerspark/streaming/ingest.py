"""Structured Streaming jobs that keep stored tables current as inputs arrive.

Both jobs read their input folder as a file stream and handle each
micro-batch in ``foreachBatch``. A micro-batch writes its output to a folder of its
own and then appends a commit record, so that a restart from the stream
checkpoint never applies one twice, and the checkpoint guarantees that none is
skipped. Readers use only committed folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import store as ST
from ledgerspark.operators.schedule import SCHEDULE_SCHEMA
from ledgerspark.plans.incremental import commit_run, committed_runs, processed_workbooks, schedule_waiting
from ledgerspark.plans.store import BATCH_COLUMNS
from ledgerspark.plans.workbooks import grid
from ledgerspark.sources.tables import job_state_path, new_run_id, read_log


def source_path(tables_dir: str, name: str) -> str:
    """Stream source for one input table.

    The file source lists a folder or a glob; a table stored as one file is
    matched by a glob that names exactly that file.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return f"{path[:-1]}[{path[-1]}]"


def last_epoch(spark: SparkSession, log_path: str) -> int:
    """The newest committed epoch, -1 before the first. Epochs are committed in order."""
    log = read_log(spark, log_path)
    newest = None if log is None else log.agg(F.max("epoch")).first()[0]
    return -1 if newest is None else newest


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    state: str,
    handle: Callable[[DataFrame, int], None],
) -> None:
    """Run a file stream to the end of its current input, once per call."""
    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


STORE_BUCKETS = 64
MANIFEST_SCHEMA = "epoch bigint, buckets int, bucket int, path string"


def store_bucket(buckets: int) -> F.Column:
    """The store bucket of a row: a hash of its (study, visit, arm) key."""
    return F.pmod(F.xxhash64(*ST.STORE_KEY), F.lit(buckets)).cast("int")


def newest_manifest(spark: SparkSession, log_path: str) -> tuple[int, int | None, dict[int, str]]:
    """The last committed epoch, its number of buckets and the folder of each filled one."""
    epoch = last_epoch(spark, log_path)
    if epoch < 0:
        return epoch, None, {}
    log = spark.read.schema(MANIFEST_SCHEMA).parquet(log_path)
    rows = log.where(F.col("epoch") == epoch).collect()  # one row per bucket, and one without
    return epoch, rows[0]["buckets"], {r["bucket"]: r["path"] for r in rows if r["path"] is not None}


def cost_batch_stream_upsert(
    spark: SparkSession, tables_dir: str, buckets: int = STORE_BUCKETS
) -> DataFrame:
    """Merge cost batches into the stored cost table as they arrive on a stream.

    All batches that wait are merged together. The store is split into
    ``buckets`` by a hash of its (study, visit, arm) key. A micro-batch rewrites
    only the buckets its keys fall in; its commit is a manifest naming, per
    bucket, the folder holding it, so untouched buckets are carried forward by
    reference. The manifest holds the number of buckets too: the first
    micro-batch under another number deals the whole store out anew. Rejected
    batches go to a quarantine folder per micro-batch. Returns the store after
    the stream's current input.
    """
    state = job_state_path(spark, "cost_batch_stream_upsert", tables_dir)
    log_path = f"{state}/_manifests"
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/cost_batches.parquet").schema
    source = (
        spark.readStream.schema(schema)
        .parquet(source_path(tables_dir, "cost_batches"))
        .select(*BATCH_COLUMNS)
    )
    stored_schema = f"{ST.COST_SCHEMA}, source_batch_id bigint"

    def handle(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        done, had_buckets, manifest = newest_manifest(session, log_path)
        if epoch <= done:
            return
        batch = batch.persist()
        ST.quarantine(batch).write.mode("overwrite").parquet(f"{state}/quarantine/epoch={epoch}")
        incoming = (
            ST.accepted_rows(batch)
            .withColumn("source_batch_id", F.col("batch_id"))
            .withColumn("bucket", store_bucket(buckets))
        )
        touched = {r["bucket"] for r in incoming.select("bucket").distinct().collect()}
        if had_buckets not in (None, buckets):
            touched, old, kept = set(range(buckets)), list(manifest.values()), {}
        else:
            old = [path for bucket, path in manifest.items() if bucket in touched]
            kept = {bucket: path for bucket, path in manifest.items() if bucket not in touched}
        stored = (
            session.read.schema(stored_schema).parquet(*old)
            if old
            else session.createDataFrame([], stored_schema)
        )
        path = f"{state}/store/epoch={epoch}"
        ST.merge_into_store(stored, incoming).withColumn("bucket", store_bucket(buckets)).write.mode(
            "overwrite"
        ).partitionBy("bucket").parquet(path)
        written = session.read.schema(f"{stored_schema}, bucket int").parquet(path)
        filled = {r["bucket"] for r in written.select("bucket").distinct().collect()}
        new = kept | {bucket: f"{path}/bucket={bucket}" for bucket in filled}
        entries = [(epoch, buckets, None, None), *((epoch, buckets, b, p) for b, p in sorted(new.items()))]
        session.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
        batch.unpersist()

    run_stream(spark, source, state, handle)
    _, _, manifest = newest_manifest(spark, log_path)
    if not manifest:
        return spark.createDataFrame([], ST.COST_SCHEMA)
    return spark.read.schema(stored_schema).parquet(*manifest.values()).select(*ST.COST_COLUMNS)


def workbook_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the schedule table current as upload notices arrive on a stream.

    All notices that wait are taken together. Each workbook is processed once, as
    soon as it has both a notice and cells; repeated and late notices of it add
    nothing. One whose cells arrive after its notice is taken by the next micro-batch
    or, without one, by the next call. Returns the schedule rows of every workbook
    processed so far.
    """
    state = job_state_path(spark, "workbook_stream_ingest", tables_dir)
    log_path, notices = f"{state}/_commits", f"{state}/notices"
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/workbook_uploads.parquet").schema
    source = (
        spark.readStream.schema(schema)
        .parquet(source_path(tables_dir, "workbook_uploads"))
        .select("workbook_id")
    )

    def process_waiting(session: SparkSession) -> None:
        runs = committed_runs(session, log_path)
        known = session.read.schema("workbook_id string, epoch bigint").parquet(notices).select("workbook_id").distinct()
        path = f"{state}/runs/{new_run_id()}"
        known.join(processed_workbooks(session, runs), F.col("workbook_id") == F.col("done_id"), "left_anti").join(
            grid(session, tables_dir).select("workbook_id").distinct(), "workbook_id", "left_semi"
        ).write.parquet(f"{path}/taken")
        waiting = session.read.parquet(f"{path}/taken")
        if not waiting.isEmpty():
            schedule_waiting(session, tables_dir, waiting, path)
            commit_run(session, log_path, path)

    def handle(batch: DataFrame, epoch: int) -> None:
        # The same notices again after a restart replace themselves and change nothing.
        batch.distinct().write.mode("overwrite").parquet(f"{notices}/epoch={epoch}")
        process_waiting(batch.sparkSession)

    run_stream(spark, source, state, handle)
    if read_log(spark, notices) is not None:
        process_waiting(spark)
    runs = committed_runs(spark, log_path)
    if not runs:
        return spark.createDataFrame([], SCHEDULE_SCHEMA)
    return spark.read.schema(SCHEDULE_SCHEMA).parquet(*(f"{p}/schedule" for p in runs))
