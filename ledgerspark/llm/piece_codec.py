"""Encoding texts into the pieces of a trained SentencePiece BPE model, and back."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm.pair_merging import LONG_WORD, NO_MERGE, merge_by_rank
from ledgerspark.llm.text_arrays import LARGE_CHUNK_BYTES, mix, ragged_range, running_sum, span_hashes, text_chunks

MARK = 0x2581  # stands for a space
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class Pieces:
    """A model's pieces as arrays; ``rank`` is the order in which merges are made."""

    points: np.ndarray  # code points of all pieces that text can match
    offsets: np.ndarray
    ids: np.ndarray
    rank: np.ndarray
    byte_ids: np.ndarray
    spelled: np.ndarray  # UTF-8 bytes of every id in decoded text
    spelled_offsets: np.ndarray

    @property
    def longest(self) -> int:
        return int(np.diff(self.offsets).max())


def load_pieces(model_file: str) -> Pieces:
    """Read a BPE model with byte fallback, whose pieces have spaces only in front."""
    model = SentencePieceProcessor(model_file=model_file)
    names, size = [], model.vocab_size()
    spelled, byte_ids = [b""] * size, np.full(256, -1)
    for i in range(size):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(name[3:5], 16)], spelled[i] = i, bytes([int(name[3:5], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            names.append((name, i, model.get_score(i)))
            spelled[i] = name.replace(chr(MARK), " ").encode()
    if (byte_ids < 0).any() or any(chr(MARK) in name.lstrip(chr(MARK)) for name, _, _ in names):
        raise ValueError(f"{model_file} needs byte fallback and pieces with spaces in front only")
    rank = np.empty(len(names), np.int64)
    rank[np.argsort([-score for _, _, score in names], kind="stable")] = np.arange(len(names))
    offsets = running_sum(np.array([len(name) for name, _, _ in names]))
    points = np.frombuffer("".join(name for name, _, _ in names).encode("utf-32-le"), np.uint32)
    flat, borders = np.frombuffer(b"".join(spelled), np.uint8), running_sum(np.array([len(x) for x in spelled]))
    return Pieces(points, offsets, np.array([i for _, i, _ in names]), rank, byte_ids, flat, borders)


def suffix_order(letters: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``letters`` (small numbers, ending in 0) ordered by the next ``depth`` of them.

    As many letters as fit make the first sort key; doubling ranks does the rest.
    """
    bits = int(letters.max()).bit_length() or 1
    known = min(63 // bits, depth)
    key = np.zeros(len(letters), np.int64)
    for i in range(known):
        key <<= bits
        key[: len(letters) - i] |= letters[i:]
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        rank = np.empty(len(key), np.int64)
        rank[order] = running_sum((np.diff(key[order]) != 0).astype(np.int64))
        key = rank * (len(key) + 1)
        key[: len(key) - known] += rank[known:] + 1
        known *= 2


def piece_edges(text: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(start, piece) for every place where a piece occurs in ``text``, a 0 ending each word.

    All pieces are searched in the suffix array at once. Within the suffixes that
    begin like a piece so far, the next letters are in order, so two binary searches
    for each letter narrow the range.
    """
    alphabet = np.unique(text)
    letters = np.searchsorted(alphabet, text)
    order = suffix_order(letters, pieces.longest)
    wanted = np.minimum(np.searchsorted(alphabet, pieces.points), len(alphabet) - 1)
    wanted = np.where(alphabet[wanted] == pieces.points, wanted, -1)
    padded = np.r_[letters, np.zeros(pieces.longest, letters.dtype)]
    sizes = np.diff(pieces.offsets)
    low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(text))
    for depth in range(pieces.longest):
        going = np.flatnonzero((sizes > depth) & (low < high))
        letter = wanted[pieces.offsets[going] + depth]
        ends = []
        for target in (letter, letter + 1):
            a, b = low[going].copy(), high[going].copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                less = open_ & (padded[order[np.minimum(middle, len(order) - 1)] + depth] < target)
                a, b = np.where(less, middle + 1, a), np.where(open_ & ~less, middle, b)
            ends.append(a)
        low[going], high[going] = ends[0], np.where(letter < 0, ends[0], ends[1])
    counts = high - low
    return order[ragged_range(low, counts)], np.repeat(np.arange(len(sizes)), counts)


def by_word_and_rank(start: np.ndarray, piece: np.ndarray, word: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Edges ordered by their word, then by the rank of the piece, then by position.

    One number holds all three, as sorting numbers is several times faster than
    sorting by columns. A batch has a few million letters, so it fits.
    """
    begins = np.searchsorted(word, np.arange(word[-1] + 1))
    place = int(np.diff(np.r_[begins, len(word)]).max()).bit_length()
    ranks = len(pieces.rank).bit_length()
    if int(word[-1]).bit_length() + ranks + place > 63:  # one text of many gigabytes
        order = np.lexsort((start, pieces.rank[piece], word[start]))
        return start[order], piece[order]
    of = word[start]
    key = np.sort((of << (ranks + place)) | (pieces.rank[piece] << place) | (start - begins[of]))
    by_rank = np.argsort(pieces.rank)
    start = begins[key >> (ranks + place)] + (key & ((1 << place) - 1))
    return start.astype(np.int32), by_rank[(key >> place) & ((1 << ranks) - 1)].astype(np.int32)


def relax_by_rank(text: np.ndarray, start: np.ndarray, piece: np.ndarray, pieces: Pieces, symbol: np.ndarray, after: np.ndarray, begins: np.ndarray) -> None:
    """Relax the given edges of long words in the arrays of ``merge_words``."""
    if not len(start):
        return
    wide = pieces.longest + 1
    edge = start * wide + np.diff(pieces.offsets)[piece]
    order = np.argsort(edge)
    edge, rank = edge[order], pieces.rank[piece[order]]
    by_rank = pieces.ids[np.argsort(pieces.rank)]
    ends = np.ones(len(begins), bool)
    ends[:-2] = text[1:] == 0

    def rank_of(at: np.ndarray) -> np.ndarray:
        covers = after[after[at]] - at
        wanted = at * wide + covers
        place = np.minimum(np.searchsorted(edge, wanted), len(edge) - 1)
        return np.where((covers < wide) & (edge[place] == wanted), rank[place], NO_MERGE)

    def taken(at: np.ndarray, rank: int) -> None:
        symbol[at] = by_rank[rank]

    merge_by_rank(begins, after, ends, rank_of, taken)


def relax_in_rounds(
    text: np.ndarray, start: np.ndarray, piece: np.ndarray, word: np.ndarray, pieces: Pieces, symbol: np.ndarray, after: np.ndarray, begins: np.ndarray
) -> None:
    """Relax the given edges of short words in the arrays of ``merge_words``."""
    if not len(start):
        return
    start, piece = by_word_and_rank(start, piece, word, pieces)
    word = word.astype(np.int32)
    end = start + np.diff(pieces.offsets).astype(np.int32)[piece]
    while len(start):
        ready = np.flatnonzero(after[after[start]] == end)
        if not len(ready):
            break
        of = word[start[ready]]
        first = np.r_[True, of[1:] != of[:-1]]
        best = piece[ready][first][np.cumsum(first) - 1]
        ready = ready[piece[ready] == best]
        a, b = start[ready], end[ready]
        fresh = np.r_[True, a[1:] >= b[:-1]]  # else it overlaps the one before: take every other one of such a chain
        place = np.arange(len(a)) - np.maximum.accumulate(np.where(fresh, np.arange(len(a)), 0))
        a, b, ids = (x[place % 2 == 0] for x in (a, b, pieces.ids[piece[ready]]))
        begins[after[a]] = False
        after[a], symbol[a] = b, ids
        # An edge lives on while symbols begin at both its ends and it isn't a symbol yet.
        alive = begins[start] & (begins[end] | (text[np.minimum(end, len(text) - 1)] == 0)) & (after[start] != end)
        start, piece, end = start[alive], piece[alive], end[alive]


def merge_words(text: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ids) of the symbols of all words, a 0 ending each word in ``text``.

    Starting from single letters, an edge may be taken when it covers two
    neighbouring symbols. Every round relaxes the best edge of each word, at all
    its places that don't overlap, until none is left. Long words, as in texts
    without spaces, take their edges from a queue instead, with the same result. ``ids``
    are -1 for letters without a piece.
    """
    start, piece = piece_edges(text, pieces)
    size = np.diff(pieces.offsets)[piece]
    symbol, after = np.full(len(text) + 1, -1), np.arange(1, len(text) + 2, dtype=np.int32)
    after[-1] = len(text)
    symbol[start[size == 1]] = pieces.ids[piece[size == 1]]
    begins = np.ones(len(text) + 1, bool)
    begins[:-1] = text != 0
    word = running_sum((text == 0).astype(np.int64))[:-1]
    several = size > 1
    in_long_word = np.bincount(word)[word[start]] > LONG_WORD
    chosen = several & ~in_long_word
    relax_in_rounds(text, start[chosen], piece[chosen], word, pieces, symbol, after, begins)
    chosen = several & in_long_word
    relax_by_rank(text, start[chosen], piece[chosen], pieces, symbol, after, begins)
    found = np.flatnonzero(begins[:-1])
    return found, symbol[found]


def encode_texts(texts: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in order, and the texts' offsets among them.

    No piece crosses from a word into the space after it, so equal words have equal
    ids: only the different words of the batch are joined, indexed and merged.
    """
    marked = [chr(MARK) + text.replace(" ", chr(MARK)) if text else "" for text in texts]
    points = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
    offsets = running_sum(np.array([len(x) for x in marked], np.int64))
    if not len(points):
        return np.zeros(0, np.int32), offsets
    spaces = points == MARK
    first = spaces & ~np.r_[False, spaces[:-1]]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    ends = np.r_[starts[1:], len(points)]
    hashes = span_hashes(mix(points.astype(np.uint64) + np.uint64(1)), starts, ends)
    _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = (ends - starts)[sample]
    borders = running_sum(sizes + 1)
    joined = np.zeros(borders[-1], np.uint32)
    joined[ragged_range(borders[:-1], sizes)] = np.where((found := points[ragged_range(starts[sample], sizes)]) == 0, 0x110000, found)
    places, ids = merge_words(joined, pieces)
    ids, places = _spell_unknown(joined, places, ids, pieces)
    word_offsets = np.searchsorted(places, borders)
    counts = np.diff(word_offsets)[word]
    in_texts = running_sum(counts)[np.searchsorted(starts, offsets)]
    return ids[ragged_range(word_offsets[:-1][word], counts)].astype(np.int32), in_texts


def _spell_unknown(text: np.ndarray, places: np.ndarray, ids: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Letters without a piece become the pieces of their UTF-8 bytes."""
    unknown = np.flatnonzero(ids < 0)
    letters = text[places[unknown]]
    letters, which = np.unique(np.where(letters == 0x110000, 0, letters), return_inverse=True)
    spelled = [chr(x).encode("utf-8") for x in letters]
    sizes = np.ones(len(ids), np.int64)
    lengths = np.array([len(x) for x in spelled], np.int64)
    sizes[unknown] = lengths[which]
    at = running_sum(sizes)
    out = np.repeat(ids, sizes)
    source = pieces.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    out[ragged_range(at[:-1][unknown], sizes[unknown])] = source[ragged_range(running_sum(lengths)[:-1][which], sizes[unknown])]
    return out, np.repeat(places, sizes)


def decode_ids(ids: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> list[str]:
    """The texts of rows of ids; bytes that are no UTF-8 become replacement characters."""
    sizes = np.diff(pieces.spelled_offsets)[ids]
    data = pieces.spelled[ragged_range(pieces.spelled_offsets[:-1][ids], sizes)].tobytes()
    borders = running_sum(sizes)[offsets]
    return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(borders[:-1], borders[1:], strict=True)]


def encode_documents(documents: DataFrame, model_file: str, and_back: bool = False) -> DataFrame:
    """``documents`` with their texts' piece ids in ``pieces``, equal to the model's own encoding.

    With ``and_back``, ``decoded`` has the text that the ids give again; it differs
    only where a text has the model's own mark for a space. The model is read
    once, where the job is planned. Null texts have null pieces, empty ones none.
    Columns of these two names are replaced.
    """
    pieces = load_pieces(model_file)
    documents = documents.drop("pieces", "decoded")
    schema = documents.withColumn("pieces", F.array(F.lit(0)))
    schema = schema.withColumn("decoded", F.lit("")) if and_back else schema

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            for first, end, _, _ in text_chunks(column, LARGE_CHUNK_BYTES):
                part = column.slice(first, end - first)
                ids, offsets = encode_texts(["" if x is None else x for x in part.to_pylist()], pieces)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids), mask=part.is_null())
                rows = batch.slice(first, end - first)
                texts = [pa.array(decode_ids(ids, offsets, pieces), pa.string(), mask=part.is_null().to_numpy(zero_copy_only=False))] if and_back else []
                yield pa.RecordBatch.from_arrays([*rows.columns, lists, *texts], names=names)

    place, names = documents.columns.index("text"), schema.columns
    return documents.mapInArrow(encoded, _nullable(schema))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the text of its ``pieces`` in ``decoded``; null stays null."""
    pieces = load_pieces(model_file)
    schema = encoded.drop("decoded").withColumn("decoded", F.lit(""))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                lists = rows.column("pieces")
                counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                texts = decode_ids(lists.flatten().to_numpy(), running_sum(counts), pieces)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))], names=[*rows.schema.names, "decoded"])

    return encoded.drop("decoded").mapInArrow(decoded, _nullable(schema))


def _nullable(frame: DataFrame) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in frame.schema.fields)


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The pieces of every document, and whether decoding them gives its text again.

    The model is ``model_file``, else the BPE model in the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    back = encode_documents(documents, model_file, and_back=True)
    return back.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))
