"""Mixing sources to target shares by repeating or leaving out whole documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.staging import Workspace

MOST_COPIES = 3
BUCKET_ROWS = 128


def words_in(text: str) -> Column:
    """Number of words, which ASCII white space separates; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw_of(doc_id: str, text: str) -> Column:
    """A hash that tells documents apart, also those with one id, and decides their draws."""
    return F.xxhash64(F.col(doc_id).cast("long"), text)


def weighted_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target): each source's share of the total size.

    The sources, by code point and null last, take the weights in turn. A target
    stops at three times its source's size, and the excess goes to the others by
    weight until none is above. That fill level is the least one at which capped
    sources and the others' shares make up the total, found with running sums
    over the sources in the order in which they reach their cap.
    """
    turn = "row_number() over (order by source is null, source) - 1"
    choice = "element_at(array({}), cast(pmod({}, {}) as int) + 1)".format(", ".join(map(str, weights)), turn, len(weights))
    caps = sizes.withColumn("weight", F.expr(choice)).withColumn("cap", F.col("source_size") * MOST_COPIES)
    ordered = "over (order by cap / weight, source is null, source rows between unbounded preceding and 1 preceding)"
    running = caps.withColumns(
        {
            "total": F.expr("sum(source_size) over ()"),
            "capped": F.expr(f"coalesce(sum(cap) {ordered}, 0)"),
            "rest": F.expr("sum(weight) over ()") - F.expr(f"coalesce(sum(weight) {ordered}, 0)"),
        }
    )
    # The level if exactly the sources before this one are capped; it holds from the first source that stays below its cap.
    levels = running.withColumn("level", (F.col("total") - F.col("capped")) / F.col("rest"))
    level = F.expr("min(case when level * weight <= cap then struct(cap / weight as at, level) end) over ()").getField("level")
    target = F.least(F.col("cap").cast("double"), F.coalesce(level * F.col("weight"), F.col("cap").cast("double")))
    return levels.withColumn("target", target).select("source", "source_size", "target")


PAIR = """
aggregate(
  sort_array(collect_list(struct(size, draw, doc_id, mass)), false),
  cast(struct(null as held, array() as done) as struct<
    held: struct<size: bigint, draw: bigint, doc_id: bigint, mass: double>,
    done: array<struct<doc_id: bigint, draw: bigint, size: bigint, extra: int>>>),
  (s, x) -> case
    when s.held is null then struct(x as held, s.done as done)
    else {step}
  end)
"""


def _pairing(level: int) -> str:
    """Folds a bucket's documents into one that is still open.

    Each document has the part ``mass`` of its words, between 0 and ``size``, that a
    fractional copy stands for. Of two open documents, mass goes from one to the
    other until one is at 0 or at its size. Which way it goes is drawn so that
    the expected mass of both stays as it was. Larger documents come first, so the
    one left open tends to be small.
    """
    up = "least(s.held.size - s.held.mass, x.mass)"  # what the held one can take from x
    down = "least(s.held.mass, x.size - x.mass)"
    chance = f"pmod(xxhash64(s.held.draw, x.draw, {level}), 1000003) / 1000003D"
    moved = f"case when {chance} * ({up} + {down}) < {down} then {up} else -({down}) end"
    held = "named_struct('size', s.held.size, 'draw', s.held.draw, 'doc_id', s.held.doc_id, 'mass', s.held.mass + m)"
    other = "named_struct('size', x.size, 'draw', x.draw, 'doc_id', x.doc_id, 'mass', x.mass - m)"
    settled = "named_struct('doc_id', {0}.doc_id, 'draw', {0}.draw, 'size', {0}.size, 'extra', if({0}.mass > {0}.size / 2, 1, 0))"
    open_a = "(p.a.mass > 1e-6 * p.a.size and p.a.mass < (1 - 1e-6) * p.a.size)"
    pair = f"transform(array({moved}), m -> named_struct('a', {held}, 'b', {other}))"
    chosen = f"""transform({pair}, p -> if({open_a},
        named_struct('held', p.a, 'done', array_append(s.done, {settled.format('p.b')})),
        named_struct('held', p.b, 'done', array_append(s.done, {settled.format('p.a')}))))[0]"""
    return PAIR.format(step=chosen)


def copies_for_targets(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How many words of each document a mix by weighted source takes.

    A document's size is its number of words. Every document of a source has the
    same expected number of copies, target / source size. Its whole part is taken
    at once. The fractions are rounded dependently (pivotal sampling): in buckets of
    at most a few hundred documents pairs exchange mass until one is decided, the
    one left of each bucket goes up a level, and so on as a tree until one is
    left for each source. Exchanged mass is counted in words, so a source takes its
    target up to the size of its last open document.

    Returns (doc_id, source, size, source_size, target, copies, taken) for each
    row, and draw, a hash of doc_id and text, for ``repeat_documents``. Draws depend
    on it only, so reruns agree. Texts without words take nothing. Rows equal in
    doc_id, source and text are decided one by one. Other columns are ignored.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "source-mixing")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", draw_of("doc_id", "text").alias("draw"), words_in("text").alias("size"))
    sized = work.land(rows, "sizes")
    stats = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = work.land(weighted_targets(stats.select("source", "source_size"), weights), "targets").alias("t")
    most = stats.agg(F.max("rows")).first()[0] or 0

    rated = sized.alias("s").join(targets, F.col("s.source").eqNullSafe(F.col("t.source")), "left")
    rated = rated.select("s.*", "source_size", "target", F.expr("if(source_size > 0, target / source_size, 0D)").alias("rate"))
    whole = F.floor(F.col("rate") + 1e-9).cast("int")
    rated = rated.withColumn("whole", whole).withColumn("mass", F.greatest(F.lit(0.0), F.col("rate") - F.col("whole")) * F.col("size"))
    is_open = F.expr("mass > 1e-6 * size")
    decided = [rated.where(~is_open).select("doc_id", "source", "draw", "size", F.lit(0).alias("extra"))]
    level, left = 0, most
    rest = rated.where(is_open).select("source", "draw", "doc_id", "size", "mass")
    while True:
        buckets = math.ceil(left / BUCKET_ROWS)
        bucket = F.pmod(F.xxhash64("draw", F.lit(level)), F.lit(max(1, buckets))).alias("bucket")
        folded = work.land(rest.groupBy("source", bucket).agg(F.expr(_pairing(level)).alias("f")).select("source", "f.*"), "level")
        decided.append(folded.select("source", F.explode("done").alias("d")).select("d.doc_id", "source", "d.draw", "d.size", "d.extra"))
        rest = folded.select("source", "held.*")
        if buckets <= 1:
            break
        level, left = level + 1, buckets
    last = F.when(F.pmod(F.xxhash64("draw", F.lit(-1)), F.lit(1000003)) < F.col("mass") / F.col("size") * 1000003, 1).otherwise(0)
    decided.append(rest.select("doc_id", "source", "draw", "size", last.alias("extra")))
    every = decided[0]
    for part in decided[1:]:
        every = every.unionByName(part)
    every = every.alias("e").join(targets, F.col("e.source").eqNullSafe(F.col("t.source")), "left")
    copies = F.expr("if(source_size > 0, cast(floor(target / source_size + 1e-9) as int), 0) + extra")
    every = every.select("doc_id", "e.source", "size", "source_size", "target", copies.alias("copies"), "draw")
    return every.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "draw")


def repeat_documents(documents: DataFrame, copies: DataFrame) -> DataFrame:
    """``documents``, each as often as ``copies_for_targets`` takes it.

    Rows equal in doc_id, source and text share what they take together.
    """

    def key(draw: Column) -> Column:
        return F.to_json(F.struct(F.col("doc_id").cast("long").alias("doc_id"), "source", draw.alias("draw"))).alias("key")

    taken = copies.groupBy(key(F.col("draw"))).agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    rows = documents.select(F.struct("*").alias("row"), key(draw_of("doc_id", "text"))).dropDuplicates(["key"])
    return rows.join(taken, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes of each document."""
    return copies_for_targets(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("draw")
