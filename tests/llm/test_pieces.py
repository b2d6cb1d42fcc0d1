"""The piece cache gives the ids that the tokenizer library gives for whole texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from flowlens.llm import bpe, records, tokens

#: Bits of text whose neighbours decide how a tokenizer cuts: white space of all kinds, marks, letters.
BITS = ["a", "b", "Z", "é", "字", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\u3000", "\u2003",
        "\x1c", "\x85", "'s", "'", "don't", ",", ".", "...", "12", "3", "¿", "“", "€", "\x00", "🙂", "«",
        "word", " the", " "]


def texts(seed, n=1500):
    rng = random.Random(seed)
    return ["".join(rng.choices(BITS, k=rng.choice([0, 1, 2, 5, 40]))) for _ in range(n)] + [None]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(records.default_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda batch: [e.ids for e in tokenizer.encode_batch(batch, add_special_tokens=False)]


def encoded(encoder, column):
    out = []
    for first, ids, counts in encoder.encode(column):
        assert first == len(out)
        out += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    return out


@pytest.mark.parametrize("limit", [tokens.CACHE_BYTES, 0])
def test_ids_equal_the_library(library, monkeypatch, limit):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 3000)
    encoder = tokens.PieceEncoder(library, limit)
    for seed in range(3):
        batch = texts(seed)
        assert encoded(encoder, pa.array(batch)) == library([t or "" for t in batch])


def test_merge_replay_over_pieces():
    with open(bpe.default_vocabulary(), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = tokens.PieceEncoder(bpe.MergeReplay(ranks).encode)
    batch = texts(9)
    assert encoded(encoder, pa.array(batch)) == [own.encode_ordinary(t or "") for t in batch]


def test_equal_hashes_of_different_pieces_do_no_harm(library, monkeypatch):
    monkeypatch.setattr(tokens, "byte_hashes", lambda data, start, end: np.full(
        len(start), 7, dtype=np.uint64))
    batch = ["one two", "three", "", "one two"]
    assert encoded(tokens.PieceEncoder(library), pa.array(batch)) == library(batch)


def test_table_finds_what_was_added():
    table, rng = tokens.PieceTable(), np.random.default_rng(1)
    every = np.unique(rng.integers(0, 1 << 63, 40_000).astype(np.uint64) & np.uint64(~0xFFF & (1 << 63) - 1))
    for part in np.array_split(every, 9):
        assert (table.find(part) == -1).all()
        table.add(part)
    assert (table.find(every) == np.arange(len(every))).all() and len(tokens.PieceTable().find(every[:0])) == 0
