"""Repairing conversations whose messages are blank, repeated, cut off or out of turn.

A repaired conversation is an optional system message, then pairs of a user and an
assistant message. The cheapest edits that lead there are found by parsing: each
span of messages has a table of cells, one for each nonterminal, with the least cost
of turning the span into it. A nonterminal is a pair of states (what came last
before the span, what comes last in it), so every rule joins two neighbours:
``(a, c) -> (a, b) (b, c)``. All ways to cut a span give the same cells then, and one
cut is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import Workspace

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # what edits cost, and what a cut-off message costs if it stays
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what came last
FOLLOWS = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
COMPLETE = (NOTHING, ASSISTANT)
SOUND, CUT_OFF, BLANK, REPEATED = range(4)  # a message's first fault
BLOCK_BITS = 12  # messages of a conversation are gathered in blocks of up to 4,096
SPAN = 8  # shorter spans recur, so their cells are remembered

Cells = dict[tuple[int, int], tuple[int, str]]


def join(*spans: Cells) -> Cells:
    """The cells of neighbouring spans taken together; ties go to the audit that is least by code point.

    Two audits of a cell that cost the same are never each other's beginning, so the least
    audits of the parts make the least audit of the whole.
    """
    whole = spans[0]
    for right in spans[1:]:
        found: Cells = {}
        for (start, middle), (cost, audit) in whole.items():
            for (other, end), (more, rest) in right.items():
                best = found.get((start, end))
                if middle == other and (best is None or cost + more < best[0] or (cost + more == best[0] and audit + rest < best[1])):
                    found[start, end] = cost + more, audit + rest
        whole = found
    return whole


def _insertions() -> Cells:
    """The cells of an empty span: up to two inserted messages lead from any state to any that can follow."""
    one = {(state, state): (0, "") for state in range(4)} | {(before, role): (INSERT, "I") for role in (USER, ASSISTANT) for before in FOLLOWS[role]}
    return join(one, one)


INSERTIONS = _insertions()


def message_cells(symbol: str) -> Cells:
    """The cells of one message, with messages inserted around it."""
    role, fault = divmod(ord(symbol) - ord("A"), 4)
    cells: Cells = {(state, state): (DELETE, "D") for state in range(4)}
    if fault in (SOUND, CUT_OFF):
        extra = TRUNCATED if fault == CUT_OFF else 0
        for end in (SYSTEM, USER, ASSISTANT):
            if end == role or end != SYSTEM:
                cells |= {(before, end): (extra, "K") if end == role else (extra + REROLE, "R") for before in FOLLOWS[end]}
    return join(INSERTIONS, cells, INSERTIONS)


@lru_cache(maxsize=1 << 14)
def short_span(symbols: str) -> Cells:
    """The cells of a few messages."""
    return join(*(message_cells(x) for x in symbols))


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of a conversation's messages, given one symbol each.

    The audit has one letter for each edit in order: K keeps a message, R gives it another
    role, D deletes it, I inserts one. Spans are combined bottom-up, by their length.
    """
    spans = [short_span(symbols[i : i + SPAN]) for i in range(0, len(symbols), SPAN)] or [INSERTIONS]
    while len(spans) > 1:
        spans = [join(*spans[i : i + 2]) for i in range(0, len(spans), 2)]
    return min(spans[0][NOTHING, end] for end in COMPLETE if (NOTHING, end) in spans[0])


def message_symbol(role: Column, fault: Column) -> Column:
    """One letter for what the parser needs to know of a message."""
    initial = F.substring(role, 1, 1)
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    return F.char(F.lit(ord("A")) + 4 * state + fault)


def in_order(messages: DataFrame, work: Workspace) -> DataFrame:
    """Messages with a number ``row`` that grows by conversation, turn, role and text, landed in that order.

    Conversations of any length are dealt out over several tasks. Numbers of a
    conversation follow each other, but for jumps between tasks.
    """
    chosen = messages.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    spread = chosen.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    return work.land(spread.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()), "ordered")


def first_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, row, symbol) of every message, which tells its role and its first fault.

    A message is repeated if its conversation has had its role and text before. Only
    texts that recur meet the messages again.
    """
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    key = [F.xxhash64("conv_id", "role", "text").alias("key"), F.xxhash64("text", "role", "conv_id", F.lit(1)).alias("more")]
    rows = ordered.select("conv_id", "row", "role", last.alias("last"), *key)
    recurring = rows.groupBy("key", "more").agg(F.min("row").alias("first"), F.count("*").alias("times")).where("times > 1")
    fault = F.when(F.col("last") == "", BLANK).when(F.col("row") > F.col("first"), REPEATED).when(~F.col("last").isin(*SENTENCE_ENDS), CUT_OFF).otherwise(SOUND)
    return rows.join(recurring, ["key", "more"], "left").select("conv_id", "row", message_symbol(F.col("role"), fault).alias("symbol"))


def repair_plans(symbols: DataFrame) -> DataFrame:
    """(conv_id, blocks, cost, audit, blank, duplicate, truncated, illegal) of every conversation.

    Only one letter for each message is gathered, as the audit has one too. ``blocks`` says
    which rows the letters stand for.
    """
    block = F.shiftright("row", BLOCK_BITS)  # lies within one task of the numbering
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "symbol"))), lambda x: x["symbol"]), "")
    blocks = symbols.groupBy("conv_id", block.alias("block")).agg(F.min("row").alias("first"), letters.alias("symbols"))
    gathered = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "symbols"))).alias("blocks"))
    legal = np.zeros((4, 4), bool)
    legal[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True

    @F.pandas_udf("cost long, audit string, blank long, duplicate long, truncated long, illegal long")
    def planned(conversations: pd.Series) -> pd.DataFrame:
        found = []
        for text in conversations:
            roles, faults = np.divmod(np.frombuffer(text.encode(), np.uint8) - ord("A"), 4)
            counts = np.bincount(faults, minlength=4)
            found.append((*cheapest_edits(text), counts[BLANK], counts[REPEATED], counts[CUT_OFF], (~legal[roles[:-1], roles[1:]]).sum()))
        return pd.DataFrame(found, columns=["cost", "audit", "blank", "duplicate", "truncated", "illegal"])

    whole = F.array_join(F.transform("blocks", lambda x: x["symbols"]), "")
    return gathered.select("conv_id", "blocks", planned(whole).alias("plan")).select("conv_id", "blocks", "plan.*")


def repaired_order(plans: DataFrame) -> DataFrame:
    """(conv_id, place, row, new_role) of every message after the repair.

    ``row`` is null for an inserted message, ``new_role`` for one that keeps its role.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (blocks, audit) in enumerate(zip(batch.column("blocks"), batch.column("audit"), strict=True)):
                edits = np.frombuffer(audit.as_py().encode(), np.uint8)
                rows = np.concatenate([np.arange(b["first"], b["first"] + len(b["symbols"])) for b in blocks.as_py()])
                inserted, stays = edits == ord("I"), edits != ord("D")
                source = rows[np.maximum(np.cumsum(~inserted) - 1, 0)][stays]
                edits, inserted = edits[stays], inserted[stays]
                if not len(edits):
                    continue
                # Only a system message makes the number of messages odd, and it comes first.
                roles = np.array(["user", "assistant"], object)[(np.arange(len(edits)) - len(edits)) % 2]
                same = edits == ord("K")
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(batch.column("conv_id")[i], len(edits)), pa.array(np.arange(len(edits))),
                    pa.array(source, mask=inserted), pa.array(roles, pa.string(), mask=same),
                ], names=["conv_id", "place", "row", "new_role"])

    kind = plans.schema["conv_id"].dataType.simpleString()
    return plans.select("conv_id", "blocks", "audit").mapInArrow(placed, f"conv_id {kind}, place long, row long, new_role string")


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on all conversations of ``messages`` (conv_id, turn, role, text), and their repaired messages.

    Messages count in order of turn, nulls first, then role and text. A report has
    ``gaps`` (missing turns between the first and the last), the numbers of ``blank``,
    ``duplicate`` and ``truncated`` messages, each by its first fault, of ``illegal``
    neighbours by their roles, and the ``cost`` and ``audit`` of the cheapest repair.
    Blank messages and duplicates always go. Repaired messages are (conv_id, place, role,
    text), inserted ones having empty texts. Null roles and texts count as one space; a null
    conv_id is a conversation of its own. Other columns are left out.
    """
    work = Workspace(messages.sparkSession, "conversation-repair")
    ordered = in_order(messages, work)
    plans = work.land(repair_plans(first_faults(ordered)), "plans")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    turns = ordered.groupBy(F.col("conv_id").alias("of")).agg(gaps.alias("gaps"))
    reports = plans.join(turns, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of", "blocks")
    texts = ordered.select("row", "role", "text")
    repaired = repaired_order(plans).join(texts, "row", "left")
    return reports, repaired.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the lines ``role:text`` of each conversation in order.

    A hash needs all lines one after the other, so a conversation's lines pass
    through one task, but never lie in its memory together.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ended = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line"), strict=True):
                if digest is not None and conversation == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        ended.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                digest.update(line.as_buffer())
            yield rows_of(ended)
        yield rows_of([(current, digest.hexdigest())] if digest is not None else [])

    def rows_of(ended: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x for x, _ in ended], kind), pa.array([x for _, x in ended], pa.string())], names=["conv_id", "sha256"])

    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    spark_kind = lines.schema["conv_id"].dataType.simpleString()
    kind = pa.string() if spark_kind == "string" else pa.int64()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(hashed, f"conv_id {spark_kind}, sha256 string")
