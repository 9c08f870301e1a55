"""Counting the tokens that a byte-pair tokenizer with word ends gives each text, without making the tokens."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from ledgerspark.llm.pair_merging import LONG_WORD, NO_MERGE, merge_by_rank, overlapping
from ledgerspark.llm.text_arrays import mix, ragged_range, running_sum, span_hashes

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
LETTERS_AT_ONCE = 1 << 20
# How this kind of tokenizer splits lower-cased text into words, and the endings it cuts off after an apostrophe.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
SPACE, LETTER, NUMBER, OTHER = range(4)


@dataclass
class Merges:
    """A tokenizer's merges; the symbols are numbered anew, so that merge ``r`` makes symbol ``512 + r``.

    Symbols below 256 are bytes within a word, those below 512 the last bytes of words.
    """

    pairs: np.ndarray  # left symbol << 20 | right symbol, sorted
    ranks: np.ndarray
    special: re.Pattern | None  # texts that are one token each
    kinds: np.ndarray  # of every code point
    lower: np.ndarray  # every code point in lower case
    longer: dict[str, str]  # characters whose lower case has several

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or NO_MERGE."""
        pair = (left << 20) | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], NO_MERGE)


def load_merges(tokenizer_file: str) -> Merges:
    """Read a tokenizer file; one of another kind raises a ValueError."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], json.dumps(spec["pre_tokenizer"])
    steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
    plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in spec["added_tokens"])
    if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>" or json.dumps(SPLIT) not in split or steps != ["NFC", "Replace", "Lowercase"] or not plain:
        raise ValueError(f"{tokenizer_file} is not a lower-case byte-pair tokenizer with word ends")
    # Bytes are spelled as printable characters; the library spells the 256 of them for us.
    spelled = {x: i for i, x in enumerate(_byte_letters())}
    symbols = spelled | {f"{x}</w>": i + 256 for x, i in spelled.items()}
    pairs = []
    for rank, pair in enumerate(model["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        pairs.append(symbols[left] << 20 | symbols[right])  # parts come before what they make
        symbols[left + right] = 512 + rank
    order = np.argsort(pairs)
    special = "|".join(re.escape(t["content"]) for t in sorted(spec["added_tokens"], key=lambda t: -len(t["content"])))
    return Merges(np.array(pairs, np.int64)[order], order.astype(np.int64), re.compile(special) if special else None, *letter_tables())


def _byte_letters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one of the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def letter_tables() -> tuple[np.ndarray, np.ndarray, dict[str, str]]:
    """(kind, lower case, longer lower cases) of every code point, as the library has them.

    Asking the library spares a second Unicode table, which could be of another version.
    """
    points = np.r_[np.arange(0xD800), np.arange(0xE000, 0x110000)]
    kinds, lower = np.full(0x110000, OTHER, np.uint8), np.arange(0x110000, dtype=np.uint32)
    everything = points.astype(np.uint32).tobytes().decode("utf-32-le")
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        marked = normalizers.Replace(Regex(pattern), "\x00").normalize_str(everything)
        kinds[points[np.frombuffer(marked.encode("utf-32-le"), np.uint32) != points]] = kind
    apart = normalizers.Lowercase().normalize_str("\x00".join(everything[1:])).split("\x00")
    longer = {chr(x): small for x, small in zip(points[1:].tolist(), apart, strict=True) if len(small) > 1}
    lower[points[1:]] = [ord(small[0]) for small in apart]
    for x in longer:
        lower[ord(x)] = ord(x)
    return kinds, lower, longer


def words_of(letters: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words that SPLIT finds in lower-cased code points."""
    change = np.r_[True, kinds[1:] != kinds[:-1]] | (kinds == NUMBER)
    change[1:] |= kinds[:-1] == NUMBER
    first = np.flatnonzero(change)
    # An apostrophe that is no part of a longer run takes an ending along, and what follows is a word of its own.
    lone = first[(letters[first] == ord("'")) & (np.r_[first[1:], len(letters)] - first == 1)]
    joined = np.zeros(len(letters) + 1, bool)
    joined[first] = True
    padded = np.r_[letters, 0, 0]
    for ending in ENDINGS:
        hit = lone[np.logical_and.reduce([padded[lone + 1 + i] == ord(x) for i, x in enumerate(ending)])]
        joined[hit + 1] = False
        joined[hit + 1 + len(ending)] = True
    starts = np.flatnonzero(joined[:-1])
    ends = np.r_[starts[1:], len(letters)]
    words = kinds[starts] != SPACE
    return starts[words], ends[words]


def merge_rounds(symbols: np.ndarray, offsets: np.ndarray, merges: Merges) -> np.ndarray:
    """How many symbols are left of each word when no pair of neighbours merges any more.

    The words lie one after the other in ``symbols``. In each round every word
    merges its pair of lowest rank, wherever it has it; words without one are done
    and leave the arrays.
    """
    left = np.diff(offsets)
    word = np.flatnonzero(left > 1)
    counts = left[word]
    symbols = symbols[ragged_range(offsets[:-1][word], counts)]
    ranks = np.full(len(symbols), NO_MERGE)
    fresh = np.arange(len(symbols))
    while len(word):
        borders = running_sum(counts)
        following = symbols[np.minimum(fresh + 1, len(symbols) - 1)]
        ranks[fresh] = merges.rank(symbols[fresh], following)
        ranks[borders[1:] - 1] = NO_MERGE
        lowest = np.minimum.reduceat(ranks, borders[:-1])
        at = np.flatnonzero((ranks == np.repeat(lowest, counts)) & (ranks < NO_MERGE))
        at = at[~overlapping(at, np.arange(1, len(symbols) + 1))]
        symbols[at] = 512 + ranks[at]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        counts = np.add.reduceat(stays, borders[:-1], dtype=np.int64)
        left[word] = counts
        going = (lowest < NO_MERGE) & (counts > 1)
        merged = running_sum((stays & np.repeat(going, np.diff(borders))).astype(np.int64))
        at = merged[at[merged[at] < merged[at + 1]]]
        stays = merged[1:] > merged[:-1]
        symbols, ranks, word, counts = symbols[stays], ranks[stays], word[going], counts[going]
        fresh = np.r_[at, at[at > 0] - 1]  # only the neighbours of a merge have a new pair
    return left


def merge_long_words(symbols: np.ndarray, offsets: np.ndarray, merges: Merges) -> np.ndarray:
    """What ``merge_rounds`` gives, in a time that grows with the length of the words only."""
    size = len(symbols)
    begins, after, ends = np.ones(size, bool), np.arange(1, size + 1), np.zeros(size, bool)
    ends[offsets[1:] - 1] = True

    def taken(at: np.ndarray, rank: int) -> None:
        symbols[at] = 512 + rank

    merge_by_rank(begins, after, ends, lambda at: merges.rank(symbols[at], symbols[after[at]]), taken)
    return np.add.reduceat(begins, offsets[:-1], dtype=np.int64) if len(offsets) > 1 else np.zeros(0, np.int64)


def count_pieces(pieces: list[str], merges: Merges) -> np.ndarray:
    """The number of tokens in each piece of normalised text.

    Equal words have equal tokens, so only the different words of the pieces are merged.
    """
    letters = merges.lower[np.frombuffer("\n".join([*pieces, ""]).encode("utf-32-le"), np.uint32)]
    if not len(letters):
        return np.zeros(len(pieces), np.int64)
    starts, ends = words_of(letters, merges.kinds[letters])
    if not len(starts):
        return np.zeros(len(pieces), np.int64)
    hashes = span_hashes(mix(letters.astype(np.uint64) + np.uint64(1)), starts, ends)
    _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = (ends - starts)[sample]
    found = letters[ragged_range(starts[sample], sizes)]
    data = np.frombuffer(found.astype("<u4").tobytes().decode("utf-32-le").encode("utf-8"), np.uint8)
    width = 1 + (found > 0x7F).astype(np.int64) + (found > 0x7FF) + (found > 0xFFFF)
    offsets = running_sum(width)[running_sum(sizes)]
    symbols = data.astype(np.int64)
    symbols[offsets[1:] - 1] += 256
    long = np.diff(offsets) > LONG_WORD
    counts = np.zeros(len(sizes), np.int64)
    for chosen, merge in ((~long, merge_rounds), (long, merge_long_words)):
        lengths = np.diff(offsets)[chosen]
        counts[chosen] = merge(symbols[ragged_range(offsets[:-1][chosen], lengths)], running_sum(lengths), merges)
    borders = running_sum(np.array([len(x) + 1 for x in pieces]))
    return np.diff(running_sum(counts[word])[np.searchsorted(starts, borders)])


def normal_pieces(text: str, merges: Merges) -> Iterator[tuple[str, int]]:
    """(normalised text, special tokens before it) for parts of a text of bounded length.

    No word crosses from one part into the next: they are cut before a space, and at special tokens.
    """
    for i, part in enumerate(merges.special.split(text) if merges.special else [text]):
        first = 0
        while first < len(part) or first == 0:
            cuts = [x for x in (part.find(c, first + LETTERS_AT_ONCE) for c in " \n") if x > 0]
            end = min(cuts, default=len(part)) if len(part) - first > LETTERS_AT_ONCE else len(part)
            piece = part[first:end]
            if not unicodedata.is_normalized("NFC", piece):
                piece = normalizers.NFC().normalize_str(piece)
            for capital, small in merges.longer.items():
                piece = piece.replace(capital, small)
            yield piece, int(i > 0 and first == 0)
            first = end or 1


def token_counts(texts: pa.Array, merges: Merges) -> np.ndarray:
    """The number of tokens of each text; null counts as empty, and bytes that are no UTF-8 as U+FFFD."""
    counts, pieces, rows, letters = np.zeros(len(texts), np.int64), [], [], 0
    for row, text in enumerate(texts.cast(pa.large_binary())):
        for piece, special in normal_pieces((text.as_py() or b"").decode("utf-8", "replace"), merges):
            counts[row] += special
            pieces.append(piece)
            rows.append(row)
            letters += len(piece)
            if letters >= LETTERS_AT_ONCE:
                np.add.at(counts, rows, count_pieces(pieces, merges))
                pieces, rows, letters = [], [], 0
    np.add.at(counts, np.array(rows, np.int64), count_pieces(pieces, merges))
    return counts


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``documents`` without ``text``, but with its ``n_bytes`` in UTF-8 and ``n_tokens``.

    The tokens are those of the tokenizer's own library, without begin or end tokens.
    Special tokens that a text spells out count as one. Null texts have none of
    either. The tokenizer is read once, where the job is planned. Other
    columns of the two names are replaced.
    """
    merges = load_merges(tokenizer_file)
    kept = [c for c in documents.columns if c not in ("text", "n_bytes", "n_tokens")]
    measured = documents.select(*kept, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(token_counts(batch.column(batch.num_columns - 1), merges))], names=names)

    names = [*kept, "n_bytes", "n_tokens"]
    return measured.mapInArrow(counted, measured.drop("text").withColumn("n_tokens", F.lit(None).cast("long")).schema)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a model's window.

    The tokenizer is ``tokenizer_file``, else the one with word ends in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(documents, tokenizer_file).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
