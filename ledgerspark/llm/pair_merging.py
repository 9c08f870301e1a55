"""Merging neighbouring symbols by rank, over all words of a batch at once."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

NO_MERGE = np.int64(1 << 40)
LONG_WORD = 256  # symbols; longer words are merged rank by rank instead of round by round


def overlapping(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of the pairs at ``at`` start within the one taken before them, where pairs follow each other like in a run of one letter."""
    chained = np.r_[False, after[at[:-1]] == at[1:]]
    place = np.arange(len(at)) - np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
    return place % 2 == 1


def merge_by_rank(
    begins: np.ndarray,
    after: np.ndarray,
    ends: np.ndarray,
    rank_of: Callable[[np.ndarray], np.ndarray],
    taken: Callable[[np.ndarray, int], None],
) -> None:
    """Merge pairs of neighbours, always those of the lowest rank first, until none has a rank.

    ``begins`` marks where symbols begin, ``after`` has the next symbol's place for each,
    and ``ends`` marks the last symbol of each word, which has no neighbour; all three are kept up
    to date. ``rank_of`` gives the ranks of the pairs that begin at some places, NO_MERGE if
    they don't merge, and ``taken`` is told of merges before the next ranks are asked for.
    Only the neighbours of a merge are looked at again, so work grows with the length of the words.
    """
    before = np.full(len(after) + 1, -1)
    first = np.flatnonzero(begins)
    before[after[first]] = first
    waiting: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def put(at: np.ndarray) -> None:
        at = at[~ends[at]]
        ranks = rank_of(at)
        at, ranks = at[ranks < NO_MERGE], ranks[ranks < NO_MERGE]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]][: len(ranks)])
        for rank, places in zip(ranks[starts].tolist(), np.split(at, starts[1:]), strict=False):
            if rank not in waiting:
                waiting[rank] = []
                heapq.heappush(queue, rank)
            waiting[rank].append(places)

    put(first)
    while queue:
        rank = heapq.heappop(queue)
        at = np.unique(np.concatenate(waiting.pop(rank)))
        at = at[begins[at] & ~ends[at]]
        at = at[rank_of(at) == rank]
        if not len(at):
            continue
        at = at[~overlapping(at, after)]
        gone = after[at]
        begins[gone], ends[at] = False, ends[gone]
        after[at] = after[gone]
        before[after[at]] = at
        taken(at, rank)
        previous = before[at]
        put(np.union1d(at, previous[previous >= 0]))
