"""Incremental jobs that take only what earlier runs have not, and resume after a stop.

What is new is decided by the rows themselves, not by their time: a row that
arrives late, has an old timestamp or none at all, or repeats an earlier row is
still taken, exactly once. One call is one run: it writes its output and an account of the
rows it took to a new folder, and commits the folder with one record in a log. A
stopped run leaves no record, so its rows are taken again; readers use only
folders named in the log.

``max_periods`` limits a run to the earliest periods (quarters by default) that
have new rows. Only those periods' starts reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import posting as P
from ledgerspark.operators import sheets as W
from ledgerspark.operators.schedule import SCHEDULE_SCHEMA
from ledgerspark.plans.posting import activity_table, posting_context, rule_catalog
from ledgerspark.plans.workbooks import build_schedule, grid
from ledgerspark.sources.tables import job_state_path, new_run_id, read_log, read_table, scratch

DEFAULT_PERIOD = "quarter"
PROGRESS_SCHEMA = "workbook_id string, first_upload_id bigint, status string, schedule_rows bigint"


def earliest_periods(rows: DataFrame, ts: str, period: str, most: int | None) -> DataFrame:
    """The rows of the ``most`` earliest periods that have any; a null timestamp comes first."""
    if most is None:
        return rows
    start = F.date_trunc(period, F.col(ts))
    taken = [r["start"] for r in rows.select(start.alias("start")).distinct().orderBy("start").limit(most).collect()]
    fits = F.lit(False)
    for at in taken:
        fits = fits | start.eqNullSafe(F.lit(at))
    return rows.where(fits)


def committed_runs(spark: SparkSession, log_path: str) -> list[str]:
    """Folders of all finished runs."""
    log = read_log(spark, log_path)
    return [] if log is None else sorted(r["path"] for r in log.select("path").distinct().collect())


def commit_run(spark: SparkSession, log_path: str, path: str) -> None:
    """Append the record that makes a finished run count."""
    record = spark.createDataFrame([(path,)], "path string").withColumn("committed_at", F.current_timestamp())
    record.coalesce(1).write.mode("append").parquet(log_path)


def changed_rows(rows: DataFrame, account: DataFrame | None) -> DataFrame:
    """What to post and what to take back so that the account holds ``rows`` as often as they occur.

    One row for each distinct row to post, with ``copies``. A row that occurs less often than
    it was posted, as after a correction, is first taken back whole: ``withdrawn`` rows have
    negative copies and only the columns that name them. The account names rows by their
    row_id and a hash of their columns. Days whose rows are the same in number and
    in the sum of their hashes are left out before any row is compared.
    """
    named = rows.withColumns({"row_hash": F.xxhash64(*rows.columns), "day": F.to_date("exported_at")})
    if account is None:
        return named.groupBy(*named.columns).agg(F.count("*").alias("copies")).withColumn("withdrawn", F.lit(False))
    wide = F.col("row_hash").cast("decimal(38,0)")
    days = named.groupBy("day").agg(F.count("*").alias("n"), F.sum(wide).alias("hashes"))
    known = account.groupBy(F.col("day").alias("known_day")).agg(
        F.sum("copies").alias("known_n"), F.sum((wide * F.col("copies")).cast("decimal(38,0)")).alias("known_hashes")
    )
    same_day = F.col("day").eqNullSafe(F.col("known_day"))
    same = F.col("n").eqNullSafe(F.col("known_n")) & F.col("hashes").eqNullSafe(F.col("known_hashes"))
    changed = days.join(known, same_day, "full").where(~same)
    changed = changed.select(F.when(F.col("n").isNull(), F.col("known_day")).otherwise(F.col("day")).alias("changed_day")).distinct()

    def on_changed_days(part: DataFrame) -> DataFrame:
        return part.join(changed, part["day"].eqNullSafe(F.col("changed_day")), "left_semi")

    counted = on_changed_days(named).groupBy(*named.columns).agg(F.count("*").alias("present"))
    taken = on_changed_days(account).groupBy(
        F.col("row_id").alias("taken_id"), F.col("row_hash").alias("taken_hash"), F.col("day").alias("taken_day")
    ).agg(F.sum("copies").alias("taken")).where("taken <> 0")
    found = counted.join(taken, F.col("row_id").eqNullSafe(F.col("taken_id")) & (F.col("row_hash") == F.col("taken_hash")), "full")
    present, before = F.coalesce("present", F.lit(0)), F.coalesce("taken", F.lit(0))
    added = found.withColumn("copies", F.when(present < before, present).otherwise(present - before)).where("copies > 0")
    gone = found.where(present < before).select(
        F.col("taken_id").alias("row_id"), F.col("taken_hash").alias("row_hash"), F.col("taken_day").alias("day"),
        F.col("taken_day").cast("timestamp").alias("exported_at"), (-before).alias("copies"), F.lit(True).alias("withdrawn"),
    )
    added = added.select(*named.columns, "copies", F.lit(False).alias("withdrawn"))
    return added.unionByName(gone, allowMissingColumns=True)


def standing_lines(spark: SparkSession, runs: list[str]) -> DataFrame:
    """The plan lines of all runs, without those that a later run took back."""
    lines = spark.read.parquet(*(f"{path}/lines" for path in runs))
    gone = spark.read.parquet(*(f"{path}/account" for path in runs)).where("withdrawn")
    gone = gone.select(F.col("row_id").alias("gone_id"), F.col("row_hash").alias("gone_hash"), F.col("run").alias("gone_in"))
    taken_back = F.col("row_id").eqNullSafe(F.col("gone_id")) & (F.col("row_hash") == F.col("gone_hash")) & (F.col("run") < F.col("gone_in"))
    return lines.join(gone, taken_back, "left_anti").select(*P.PLAN_COLUMNS)


def posting_plan_incremental(
    spark: SparkSession,
    tables_dir: str,
    period: str = DEFAULT_PERIOD,
    max_periods: int | None = None,
) -> DataFrame:
    """Post activities that no earlier run has posted, appending to the plan table.

    Repeated activity rows are posted as often as they occur. The lines of a row that
    was corrected or removed since are taken back. Multipliers and routes are
    validated for the new rows before anything is written. Returns the plan table
    as committed so far.
    """
    state = job_state_path(spark, "posting_plan_incremental", tables_dir)
    log_path = f"{state}/_commits"
    runs = committed_runs(spark, log_path)
    account = spark.read.parquet(*(f"{path}/account" for path in runs)) if runs else None
    pending = changed_rows(activity_table(spark, tables_dir, "exported_at"), account)
    path = f"{state}/runs/{new_run_id()}"
    taking = earliest_periods(pending, "exported_at", period, max_periods)
    taking.withColumn("run", F.lit(len(runs))).write.parquet(f"{path}/account")
    taken = spark.read.parquet(f"{path}/account")
    if not taken.isEmpty():
        catalog = rule_catalog(spark, tables_dir)
        rows = taken.where("not withdrawn").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        ctx = posting_context(rows.drop("copy", "copies", "withdrawn", "day", "exported_at"))
        P.validate_catalog_for(ctx, catalog)
        P.lines_from_context(ctx, catalog).select(*P.PLAN_COLUMNS, "row_hash", "run").write.parquet(f"{path}/lines")
        commit_run(spark, log_path, path)
        runs.append(path)
    if not runs:
        return spark.createDataFrame([], P.PLAN_SCHEMA)
    return standing_lines(spark, runs)


def schedule_waiting(
    spark: SparkSession, tables_dir: str, waiting: DataFrame, path: str
) -> None:
    """Write the schedule of the workbooks in ``waiting`` that have cells, and the list of these.

    The grid is read once for all of them.
    """
    with scratch(spark, "schedule_waiting") as land:
        cells = land(grid(spark, tables_dir).join(waiting.select("workbook_id"), "workbook_id", "left_semi"), "cells")
        build_schedule(cells, W.layout(cells)).write.parquet(f"{path}/schedule")
        cells.select("workbook_id").distinct().write.parquet(f"{path}/processed")


def processed_workbooks(spark: SparkSession, runs: list[str]) -> DataFrame:
    """(done_id) of every workbook that a finished run has scheduled."""
    if not runs:
        return spark.createDataFrame([], "done_id string")
    return spark.read.schema("workbook_id string").parquet(*(f"{p}/processed" for p in runs)).withColumnRenamed("workbook_id", "done_id")


def workbook_ingest_resume(
    spark: SparkSession,
    tables_dir: str,
    period: str = DEFAULT_PERIOD,
    max_periods: int | None = None,
) -> DataFrame:
    """Process workbook uploads in upload order; resume after a stop.

    A workbook is processed once, in the first run that finds its cells; its
    schedule rows are appended to the job's schedule table. One without cells is
    missing until they arrive. Returns one row for each workbook taken so far, with its
    first upload by all notices that are known now.
    """
    state = job_state_path(spark, "workbook_ingest_resume", tables_dir)
    log_path = f"{state}/_commits"
    runs = committed_runs(spark, log_path)
    firsts = read_table(spark, tables_dir, "workbook_uploads").groupBy("workbook_id").agg(
        F.min(F.struct("uploaded_at", "upload_id")).alias("first")
    ).select("workbook_id", F.col("first.upload_id").alias("first_upload_id"), "first.uploaded_at")
    waiting = firsts.join(processed_workbooks(spark, runs), F.col("workbook_id").eqNullSafe(F.col("done_id")), "left_anti")
    if runs:  # those found missing before are only taken again once they have cells
        missed = spark.read.schema("workbook_id string").parquet(*(f"{p}/taken" for p in runs))
        missed = missed.join(grid(spark, tables_dir).select("workbook_id").distinct(), "workbook_id", "left_anti")
        missed = missed.select(F.col("workbook_id").alias("missed_id"))
        waiting = waiting.join(missed, F.col("workbook_id").eqNullSafe(F.col("missed_id")), "left_anti")
    path = f"{state}/runs/{new_run_id()}"
    earliest_periods(waiting, "uploaded_at", period, max_periods).select("workbook_id").write.parquet(f"{path}/taken")
    new = spark.read.parquet(f"{path}/taken")
    if not new.isEmpty():
        schedule_waiting(spark, tables_dir, new, path)
        commit_run(spark, log_path, path)
        runs.append(path)
    if not runs:
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    taken = spark.read.schema("workbook_id string").parquet(*(f"{p}/taken" for p in runs)).distinct()
    rows = spark.read.schema(SCHEDULE_SCHEMA).parquet(*(f"{p}/schedule" for p in runs)).groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("schedule_rows")
    )
    found = firsts.join(taken, "workbook_id", "left_semi").join(rows, "workbook_id", "left")
    found = found.join(processed_workbooks(spark, runs), F.col("workbook_id") == F.col("done_id"), "left")
    return found.select(
        "workbook_id",
        "first_upload_id",
        F.when(F.col("done_id").isNotNull(), "processed").otherwise("missing").alias("status"),
        F.coalesce("schedule_rows", F.lit(0)).cast("bigint").alias("schedule_rows"),
    )
