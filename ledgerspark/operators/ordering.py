"""Dense, partition-independent row numbering without a single-task window.

A global ``row_number() over (order by ...)`` moves every row into one task.
Instead the rows are range-partitioned on the ordering keys and sorted within
each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` and each partition's offset from a prefix sum
over the per-partition counts. Those counts have one row per partition, a
number fixed by configuration, so they are safe to broadcast.

The range-partitioned rows are materialised before the counts are taken: two
separate range exchanges may sample different bounds, and a recomputed
partition after a lost executor must keep its numbers. Both sides therefore
read the same stored partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.sources.tables import materialise


def dense_index(
    df: DataFrame,
    order_cols: list[str],
    out_col: str = "row_id",
    num_partitions: int | None = None,
    land: Callable[[DataFrame, str], DataFrame] = materialise,
) -> DataFrame:
    """Add ``out_col``, the 1-based position of each row in ``order_cols`` order.

    The ordering keys should identify rows; rows equal in every key get
    consecutive numbers in an unspecified order. The result reads what ``land`` stores.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = land(
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33),
        ),
        "dense_index",
    )
    offsets = _offsets(ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def _offsets(counts: DataFrame) -> DataFrame:
    """How many rows come before each partition, from its (``_pid``, ``_n``) counts."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def dense_index_by_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    out_col: str = "row_id",
    land: Callable[[DataFrame, str], DataFrame] = materialise,
) -> DataFrame:
    """``dense_index`` over ``group_cols`` then ``order_cols``, without a range shuffle of the rows.

    For rows that are already partitioned by ``group_cols``, in groups of bounded
    size such as sheets: each group numbers its own rows where they are, and
    only one count per group is put in order. Group columns must not be null.
    """
    in_group = Window.partitionBy(*group_cols).orderBy(*order_cols)
    rows = land(df.withColumn("_local", F.row_number().over(in_group)), "numbered_in_groups")
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    ranged = land(
        counts.repartitionByRange(n, *group_cols).withColumn("_pid", F.spark_partition_id()),
        "group_counts",
    )
    offsets = _offsets(ranged.groupBy("_pid").agg(F.sum("_n").alias("_n")))
    before = Window.partitionBy("_pid").orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(
        F.broadcast(offsets), "_pid"
    )
    # Numbered rows compress so well that the planner would take them for the small side and broadcast them all.
    per_group = starts.select(*group_cols, "_before", "_offset").hint("shuffle_hash")
    return (
        rows.join(per_group, group_cols)
        .withColumn(out_col, (F.col("_offset") + F.col("_before") + F.col("_local")).cast("bigint"))
        .drop("_local", "_before", "_offset")
    )
