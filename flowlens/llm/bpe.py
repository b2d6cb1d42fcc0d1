"""Byte-level BPE encoding by merge replay, and decoding.

New words of a batch of documents form a small corpus. An inverted index
leads from each mergeable token pair to its positions in these words; the
merges are replayed in rank order, each at all its positions, and only the
pairs next to a merge are looked up again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from flowlens.llm.tokens import PieceEncoder
from flowlens.llm.workers import map_batches

#: The split pattern that goes with the vocabulary files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Pairs whose merges a worker remembers between batches; the byte pairs always stay.
KNOWN_PAIRS = 150_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The token ranks of a vocabulary file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line)}


class MergeReplay:
    """Applies the merges of a vocabulary to many words at once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = [ranks[bytes([b])] for b in range(256)]
        self._split = regex.compile(pattern).findall
        self._pairs = self._byte_pairs()
        self._first = np.array([-1 if (rank := self._pairs[a, b]) is None else rank
                                for a in self._bytes for b in self._bytes])

    def _byte_pairs(self) -> dict[tuple[int, int], int | None]:
        return {(a, b): self.ranks.get(self.tokens[a] + self.tokens[b])
                for a in self._bytes for b in self._bytes}

    def _rank(self, left: int, right: int) -> int | None:
        """The token that two neighbours merge into, which is also the merge's rank."""
        pair = (left, right)
        if pair not in self._pairs:
            self._pairs[pair] = self.ranks.get(self.tokens[left] + self.tokens[right])
        return self._pairs[pair]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; every match of the split pattern is encoded on its own."""
        if len(self._pairs) > KNOWN_PAIRS:
            self._pairs = self._byte_pairs()
        cut = [self._split(text) for text in texts]
        words = {word: i for i, word in enumerate(dict.fromkeys(w for c in cut for w in c))}
        coded = self._replay([word.encode() for word in words])
        return [[i for word in c for i in coded[words[word]]] for c in cut]

    def _replay(self, words: list[bytes]) -> list[list[int]]:
        if not words:
            return []
        data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        ends = np.cumsum([len(word) for word in words])
        starts = np.concatenate([[0], ends[:-1]])
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        after[ends - 1], before[starts] = -1, -1
        ranks = np.full(len(data), -1)
        ranks[:-1] = self._first[data[:-1] * 256 + data[1:]]
        ranks[ends - 1] = -1
        order = np.argsort(ranks, kind="stable")
        found, heads = np.unique(ranks[order], return_index=True)
        places = np.split(order, heads[1:])
        index = {rank: at.tolist() for rank, at in zip(found.tolist(), places) if rank >= 0}
        token = np.array(self._bytes)[data].tolist()
        after, before = after.tolist(), before.tolist()
        waiting = sorted(index)  # a sorted list is a heap
        while waiting:
            rank = heappop(waiting)
            places = sorted(index.pop(rank, ()))
            for done, i in enumerate(places, 1):
                j = after[i]
                if token[i] < 0 or j < 0 or self._pairs.get((token[i], token[j])) != rank:
                    continue  # an earlier merge used one of the two
                token[i], token[j] = rank, -1
                after[i] = k = after[j]
                lowest = rank
                if k >= 0:
                    before[k] = i
                for a, b in ((before[i], i), (i, k)):
                    if a >= 0 and b >= 0 and (new := self._rank(token[a], token[b])) is not None:
                        if new not in index:
                            index[new] = []
                            heappush(waiting, new)
                        index[new].append(a)
                        lowest = min(lowest, new)
                if lowest < rank:  # that merge comes first, also at the places still to do
                    if done < len(places):
                        if rank not in index:
                            index[rank] = []
                            heappush(waiting, rank)
                        index[rank].extend(places[done:])
                    break
        out = []
        for i in starts.tolist():
            ids = []
            while i >= 0:
                ids.append(token[i])
                i = after[i]
            out.append(ids)
        return out


_encoders: dict[str, PieceEncoder] = {}


def _encoder(data: bytes) -> PieceEncoder:
    """The encoder for a vocabulary file; made once per Python worker and vocabulary."""
    key = hashlib.sha256(data).hexdigest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(MergeReplay(read_ranks(data)).encode)
    return _encoders[key]


def _tokens(data: bytes) -> np.ndarray:
    """The tokens of a vocabulary file by id."""
    ranks = read_ranks(data)
    tokens = np.empty(max(ranks.values()) + 1, dtype=object)
    tokens[:] = b""
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def pack_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value per text: its ids as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], np.cumsum(counts)]) * 4
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(counts),
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
    ).cast(pa.binary())


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _broadcast_file(df: DataFrame, path: str):
    """A vocabulary file's bytes for all workers; such files have a few megabytes at most."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, vocabulary: str | None = None,
                     id_column: str = "doc_id") -> DataFrame:
    """Encode every document's whole text.

    Returns the id, ``n_tokens`` and ``token_ids`` (little-endian unsigned
    32-bit integers). Null and empty texts have no tokens; repeated rows and
    null ids give a row each.
    """
    ranks = _broadcast_file(docs, vocabulary or default_vocabulary())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for first, ids, counts in encoder.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts),
                     pack_ids(ids, counts)], names=["id", "n_tokens", "token_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(
        docs.select(F.col(id_column).alias("id"), F.col("text").alias("text")), encode,
        f"id {kind}, n_tokens bigint, token_ids binary").withColumnRenamed("id", id_column)


def decode_documents(coded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that each row's ``token_ids`` stand for."""
    ranks = _broadcast_file(coded, vocabulary or default_vocabulary())
    names = coded.columns
    place = names.index("token_ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks.value)
        for batch in batches:
            texts = [b"".join(tokens[np.frombuffer(ids.as_py() or b"", dtype="<u4")])
                     for ids in batch.column(place)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*names, "decoded"])

    schema = StructType([*coded.schema.fields, StructField("decoded", BinaryType())])
    return map_batches(coded, decode, schema)
