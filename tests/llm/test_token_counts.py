"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import token_counts

# Made-up texts: every kind of letter, apostrophes, white space, special tokens and long runs.
LETTERS = "aabcdeinrst '''\n\t.,!?0123ÀÉéßİıΣσςЖж日本語かがが한글🎉́å\x1c\x85\xa0½²‍_-<|>\x00ǅﬁẞ"
FIXED = [
    None, "", " ", "they're we'll !'s ''s ' s x'dd 'l 'v'r '", "<|endoftext|>a<|startoftext|><|endoftext|>b <|endoftext|",
    "e<|endoftext|>́", "'<|endoftext|>s", "aaaa" * 999, "=-" * 3000, "word " * 5000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    mixed = ["".join(draw.choices(LETTERS, k=draw.randrange(60))) for _ in range(3000)]
    return FIXED + mixed + ["".join(draw.choices("etaoinshrdlu", k=n)) for n in (255, 256, 257, 20_000)]


def by_library(texts, tokenizer_file):
    found = Tokenizer.from_file(tokenizer_file).encode_batch([x or "" for x in texts], add_special_tokens=False)
    return [len(x.ids) for x in found]


def test_counts_equal_the_library(spark, texts, tokenizer_file):
    rows = [(i % 2900, text, "x") for i, text in enumerate(texts)]  # some ids recur
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = [tuple(r) for r in token_counts.count_tokens(documents, tokenizer_file).collect()]
    expected = [(i, len((t or "").encode()), n) for (i, t, _), n in zip(rows, by_library(texts, tokenizer_file), strict=True)]
    assert sorted(got) == sorted(expected)
    assert token_counts.count_tokens(documents.limit(0), tokenizer_file).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch, texts, tokenizer_file):
    expected = by_library(texts, tokenizer_file)
    monkeypatch.setattr(token_counts, "LETTERS_AT_ONCE", 7)
    assert token_counts.token_counts(pa.array(texts[:400]), token_counts.load_merges(tokenizer_file)).tolist() == expected[:400]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="word ends"):
        token_counts.load_merges(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
