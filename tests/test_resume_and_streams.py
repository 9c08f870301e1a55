"""Resumable and streaming jobs end where one full batch run ends."""

from __future__ import annotations

from collections import Counter
from ledgerspark.plans import incremental, posting, workbooks
from ledgerspark.streaming import ingest


def bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_incremental_posting_resumes_to_full_plan(spark, sf001):
    first = incremental.posting_plan_incremental(spark, sf001, max_periods=2)
    full = posting.posting_plan(spark, sf001)
    assert 0 < first.count() < full.count()
    resumed = incremental.posting_plan_incremental(spark, sf001)
    assert bag(resumed) == bag(full)
    assert bag(incremental.posting_plan_incremental(spark, sf001)) == bag(full)


def test_ingest_resume_processes_each_workbook_once(spark, sf001):
    incremental.workbook_ingest_resume(spark, sf001, max_periods=1)
    done = incremental.workbook_ingest_resume(spark, sf001).collect()
    ids = [r["workbook_id"] for r in done]
    assert len(ids) == len(set(ids))
    uploads = spark.read.parquet(f"{sf001}/workbook_uploads.parquet").select("workbook_id").distinct()
    assert set(ids) == {r[0] for r in uploads.collect()}
    sched = workbooks.reshape_schedule(spark, sf001)
    per_wb = {r[0]: r[1] for r in sched.groupBy("workbook_id").count().collect()}
    cells = spark.read.parquet(f"{sf001}/sheet_cells.parquet").select("workbook_id").distinct()
    present = {r[0] for r in cells.collect()}
    for r in done:
        assert r["schedule_rows"] == per_wb.get(r["workbook_id"], 0)
        assert r["status"] == ("processed" if r["workbook_id"] in present else "missing")


def test_upload_stream_equals_schedule(spark, sf001):
    streamed = ingest.workbook_stream_ingest(spark, sf001)
    uploaded = spark.read.parquet(f"{sf001}/workbook_uploads.parquet").select("workbook_id")
    expected = workbooks.reshape_schedule(spark, sf001).join(uploaded.distinct(), "workbook_id", "left_semi")
    assert bag(streamed) == bag(expected, streamed.columns)
    assert bag(ingest.workbook_stream_ingest(spark, sf001)) == bag(streamed)


def test_csv_round_trip(spark, sf001):
    back = posting.posting_csv_sink(spark, sf001).toPandas()
    plan = posting.posting_plan(spark, sf001).toPandas()
    assert len(back) == len(plan)
    assert sorted(back["posting_amount"].dropna().astype(float).round(9)) == sorted(
        plan["posting_amount"].dropna().round(9)
    )
    assert set(back["is_medic"].dropna()) <= {"TRUE", "FALSE"}
    assert sorted(back["calc_tag"].dropna()) == sorted(plan["calc_tag"].dropna())


def test_upload_stream_over_several_files_and_a_restart(spark, sf01, tmp_path):
    """Notices arrive as three files in time order, the last two after a restart."""
    import shutil
    import time

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    tables = tmp_path / "tables"
    folder = tables / "workbook_uploads.parquet"
    folder.mkdir(parents=True)
    shutil.copy(f"{sf01}/sheet_cells.parquet", tables / "sheet_cells.parquet")
    notices = pq.read_table(f"{sf01}/workbook_uploads.parquet").sort_by("uploaded_at")
    n = notices.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]

    def deliver(k):
        pq.write_table(notices.slice(cuts[k], cuts[k + 1] - cuts[k]), folder / f"part-{k}.parquet")
        time.sleep(1.1)

    def expected(upto):
        seen = pc.unique(notices.slice(0, cuts[upto]).column("workbook_id")).to_pylist()
        sched = workbooks.reshape_schedule(spark, str(tables))
        return bag(sched.where(sched.workbook_id.isin(seen)), sched.columns)

    deliver(0)
    first = ingest.workbook_stream_ingest(spark, str(tables))
    assert bag(first) == expected(1)
    deliver(1)
    deliver(2)
    resumed = ingest.workbook_stream_ingest(spark, str(tables))
    assert bag(resumed) == expected(3)


def test_another_number_of_buckets_still_replaces_old_rows(spark, tables_dir):
    """Made-up batches: the second repeats a key of the first, under another bucket count."""
    from datetime import datetime

    import pytest

    from ledgerspark.plans.store import BATCH_COLUMNS

    def deliver(batch, keys):
        rows = [(batch, datetime(2025, 1, batch), c, "T", "VISIT - 001", "Arm", "V", float(batch)) for c in keys]
        df = spark.createDataFrame(rows, "batch_id bigint, extracted_at timestamp, cpms_id string, study string, "
                                   "visit_number string, study_arm string, visit_name string, ict_cost double")
        df.select(*BATCH_COLUMNS).write.mode("append").parquet(f"{tables_dir}/cost_batches.parquet")

    def stored(buckets):
        found = ingest.cost_batch_stream_upsert(spark, tables_dir, buckets=buckets)
        return sorted((r["cpms_id"], r["ict_cost"]) for r in found.collect())

    deliver(1, "abcdefgh")
    assert stored(4) == [(c, 1.0) for c in "abcdefgh"]
    deliver(2, "ah")
    assert stored(7) == [(c, 2.0 if c in "ah" else 1.0) for c in "abcdefgh"]

    # A log that cannot be read stops the stream; it isn't taken for an empty store.
    deliver(3, "b")
    with pytest.MonkeyPatch.context() as broken:
        def fails(*_):
            raise OSError("listing failed")
        broken.setattr(ingest, "read_log", fails)
        with pytest.raises(Exception, match="listing failed"):
            stored(7)
    costs = {"a": 2.0, "b": 3.0, "h": 2.0}
    assert stored(7) == [(c, costs.get(c, 1.0)) for c in "abcdefgh"]
