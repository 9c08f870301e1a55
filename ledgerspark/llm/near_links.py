"""Finding all pairs of similar sets without ever emitting the pairs of a group.

1. ``repeated_keys`` keeps the keys (shingles or signature bands) that several
   sets share. Sets that could link always share one of the keys they give.
2. ``candidate_groups`` gathers sets that share keys, so that every two of them are in a
   group together: as the connected components over (set, key) edges or, where common
   passages chain unrelated sets into large components, as the sets of each key.
3. ``links_in_groups`` compares the sets of a group exactly. A group beyond a
   block is cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.graph import connected_components
from ledgerspark.llm.staging import Workspace
from ledgerspark.llm.text_arrays import mix, pack_rows, text_chunks

BLOCK_SETS = 1500
BLOCK_ITEMS = 1_000_000
COLUMNS_AT_ONCE = 2048
FREQUENT_IN_CHUNK = 4
MANY = 2**62
Sets = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

PACKED_KEYS = "bucket int, keys binary, ids binary, sizes binary"


def packed_by_bucket(keys: np.ndarray, per_set: np.ndarray, ids: np.ndarray, sizes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The keys of a chunk of sets as one row for each bucket of keys, with the id and size of their sets.

    ``keys`` holds ``per_set`` keys for each set. Packed columns keep the shuffle at 20
    bytes a key before compression and spare the JVM a row for each of them. A key
    that is frequent in the chunk goes to buckets by its sets' ids instead, all but
    one entry, which marks the key in its own bucket. Its sizes are negative.
    """
    new = np.zeros(len(ids), bool)
    new[np.unique(ids, return_index=True)[1]] = True  # copies of a set say nothing more
    keys = keys[np.repeat(new, per_set)]
    ids, sizes = (np.repeat(x[new], per_set[new]) for x in (ids, sizes.astype(np.int32)))
    place = mix(keys)
    order = np.argsort(place)
    new_key = np.r_[True, np.diff(place[order]) != 0][: len(place)]
    starts = np.flatnonzero(new_key)
    count = np.diff(np.r_[starts, len(place)])
    if (count > FREQUENT_IN_CHUNK).any():
        frequent = np.repeat(count > FREQUENT_IN_CHUNK, count)
        sizes[order[frequent]] *= -1
        moved = order[frequent & ~new_key]
        place[moved] = mix(place[moved] ^ mix(ids[moved].view(np.uint64)))
    bucket = (place >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")  # ids stay in runs, which compress well
    bucket, keys, ids, sizes = bucket[order], keys[order], ids[order], sizes[order]
    borders = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    columns = [pack_rows(x, borders) for x in (keys, ids, sizes)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), *columns], names=["bucket", "keys", "ids", "sizes"])


def repeated_keys(packed: DataFrame) -> DataFrame:
    """(id, key, size, sharers) for every key that at least two different ids gave.

    ``sharers`` is their number, or ``MANY`` for all rows of a key that was frequent in
    any chunk. Such a key is spread over all tasks: its own one gets a few entries
    of each chunk. A row of it can occur twice.
    """

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        keys, ids, sizes = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("keys", np.int64), ("ids", np.int64), ("sizes", np.int32)))
        order = np.lexsort((ids, keys))
        keys, ids, sizes = keys[order], ids[order], sizes[order]
        new_key = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
        new = new_key | np.r_[True, ids[1:] != ids[:-1]][: len(keys)]
        group = np.cumsum(new_key) - 1
        sharers = np.bincount(group[new])
        sharers[group[sizes < 0]] = MANY
        sharers = sharers[group]
        found = new & (sharers > 1)
        return pd.DataFrame({"id": ids[found], "key": keys[found], "size": np.abs(sizes[found]), "sharers": sharers[found]})

    return packed.groupBy("bucket").applyInPandas(shared, "id long, key long, size int, sharers long")


def candidate_groups(edges: DataFrame, work: Workspace) -> DataFrame:
    """(id, group) such that any two sets that share a key in ``edges`` (id, key) share a group.

    A component that fits a block is a group. A larger one is a group too if its sets
    are close to each other, as copies are. Else the sets of each key are a group,
    keys with the same sets counting once, and a set can be in several. Whichever
    compares fewer pairs is taken. So unrelated sets that a chain of
    common passages connects are only compared with those that they share a key with.
    """
    vertex = F.xxhash64("key")
    components = connected_components(edges.select(F.col("id").alias("a"), vertex.alias("b")), work)
    members = work.land(edges.select("id").distinct().join(components, "id"), "members")
    large = members.groupBy("component").agg(F.count("*").cast("double").alias("sets")).where(F.col("sets") > BLOCK_SETS)
    listed = work.land(edges.distinct().join(members.join(large, "component"), "id"), "listed")
    lists = listed.groupBy("component", "key").agg(F.count("*").cast("double").alias("n"), F.sum(F.col("id").cast("decimal(38,0)")).alias("print")).where("n > 1")
    lists = lists.groupBy("component", "n", "print").agg(F.min("key").alias("key"))
    chained = lists.groupBy("component").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).join(large, "component")
    chained = chained.where(F.col("pairs") < F.col("sets") * F.col("sets")).select("component")
    lists = work.land(lists.join(chained, "component").select("component", "key"), "lists")
    by_key = listed.join(lists, ["component", "key"]).select("id", F.xxhash64("component", "key").alias("group"))
    whole = members.join(lists.select("component").distinct(), "component", "left_anti")
    return whole.select("id", F.col("component").alias("group")).unionByName(by_key)


def links_in_groups(members: DataFrame, texts: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """(a, b) edges that connect all sets of a group linked by Jaccard similarity.

    ``members`` (id, text_id, group, size) are the candidates, with a row for each group
    that a set is in, ``texts`` (text_id, text) holds their texts, perhaps repeated and among others, and ``sets`` makes
    packed sets of them. Two sets link when 100 * intersection >= percent * union. Of
    the links between compared sets a spanning forest is returned, so a group
    of thousands of copies gives thousands of rows, not millions. The larger a
    group, the more often its sets are shipped: once for each block.
    """
    totals = members.groupBy("group").agg(F.count("*").alias("sets"), F.sum("size").alias("items"))
    cut = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("items") / BLOCK_ITEMS)).cast("int")
    totals = totals.where("sets > 1").select("group", cut.alias("blocks"))
    place = F.struct("group", "blocks", F.expr("cast(pmod(xxhash64(id), blocks) as int)").alias("block"))
    placed = members.join(totals, "group").groupBy("id", "text_id").agg(F.collect_list(place).alias("places"))  # no more than the set has keys
    # Groups of one block share tasks; as many tasks as the whole volume needs.
    packs = F.greatest(F.lit(1), F.ceil(F.sum("size") / BLOCK_ITEMS)).alias("packs")
    placed = placed.crossJoin(F.broadcast(members.agg(packs)))  # one row

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pack_rows(*sets(data, offsets))], names=[*kept, "items"])

    kept = ["id", "places", "packs"]
    # The same plan at every size; texts are shuffled once, as both steps need them by text_id.
    ready = texts.join(placed.hint("merge"), "text_id").dropDuplicates(["text_id"]).select(*kept, "text")
    ready = ready.mapInArrow(with_sets, "id long, places array<struct<group: long, blocks: int, block: int>>, packs long, items binary")
    ready = ready.select("id", "packs", "items", F.inline("places"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    task = F.when(F.col("blocks") == 1, F.expr("pmod(group, packs)")).otherwise(
        F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    )
    tasks = ready.withColumn("other", other).select(task.alias("task"), "group", "id", "items")

    def forest(rows: pd.DataFrame) -> pd.DataFrame:
        found = [linked_sets(part["id"].to_numpy(), part["items"].tolist(), percent) for _, part in rows.groupby("group") if len(part) > 1]
        a, b = (np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    return tasks.groupBy("task").applyInPandas(forest, "a long, b long")


def linked_sets(ids: np.ndarray, packed: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each set's id and the id that stands for its component, where they differ.

    The inverted lists of the shared items are scanned many at a time: as the
    columns of a 0/1 matrix, whose product with itself counts all intersections.
    """
    sizes = np.array([len(x) // 8 for x in packed])
    rows = np.repeat(np.arange(len(ids)), sizes)
    _, columns, sharers = np.unique(np.frombuffer(b"".join(packed), np.int64), return_inverse=True, return_counts=True)
    shared = sharers[columns] > 1
    rows, columns = rows[shared], (np.cumsum(sharers > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    width = int(columns[-1]) + 1 if len(columns) else 0
    for first in range(0, width, COLUMNS_AT_ONCE):
        low, high = np.searchsorted(columns, [first, first + COLUMNS_AT_ONCE])
        lists = np.zeros((len(ids), min(COLUMNS_AT_ONCE, width - first)), np.float32)
        lists[rows[low:high], columns[low:high] - first] = 1
        common += lists @ lists.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= percent * union) & (common > 0)
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        least = np.array([label[row].min() for row in linked])
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(len(ids))
    return ids[moved], ids[label[moved]]
