"""Encode texts piece by piece, with a compact cache of pieces per Python worker.

Byte-level tokenizers never let a token reach across a single space or line break
between visible characters, or from a letter into a punctuation mark. Texts are cut
there, and each distinct piece is encoded once. Pieces are found again through a
hash table kept in flat arrays, for all pieces of a slice at once, and the token ids
of whole texts are put together with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from flowlens.llm.words import byte_hashes, byte_slices, expand

SLICE_BYTES = 1_000_000
#: A worker's cache is emptied when it takes more memory than this.
CACHE_BYTES = 48_000_000
#: New pieces are encoded so many at a time, which bounds the memory of that step.
ENCODED_AT_ONCE = 10_000

#: Encodes a list of strings to one list of ids each.
Encoder = Callable[[list[str]], Sequence[Sequence[int]]]


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


_BREAK = _bytes((0x0A, 0x0A), (0x20, 0x20))
_WHITE = _bytes((0x09, 0x0D), (0x1C, 0x20))
#: White space beyond ASCII begins with one of these bytes.
_WIDE = _bytes((0xC2, 0xC2), (0xE1, 0xE3))
_LETTER = _bytes((0x41, 0x5A), (0x61, 0x7A))
#: All but the apostrophe, which short forms such as "it's" join to letters.
_MARK = _bytes((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of a slice of texts begin; each ends where the next one begins."""
    cut = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        lead = _WIDE[data]
        wide = lead.copy()  # characters of up to three bytes
        wide[1:] |= lead[:-1]
        wide[2:] |= lead[:-2]
        hidden = _WHITE[data]
        cut[1:-1] = _BREAK[data[1:-1]] & ~(hidden | wide)[:-2] & ~(hidden | lead)[2:]
        cut[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class _Column:
    """An array that grows at its end."""

    def __init__(self, kind: type) -> None:
        self._data, self.size = np.zeros(1 << 12, dtype=kind), 0

    def append(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self._data):
            grown = np.zeros(max(size, len(self._data) * 3 // 2), dtype=self._data.dtype)
            grown[:self.size] = self.values
            self._data = grown
        self._data[self.size:size] = values
        self.size = size

    @property
    def values(self) -> np.ndarray:
        return self._data[:self.size]

    @property
    def nbytes(self) -> int:
        return self._data.nbytes


class PieceTable:
    """Numbers pieces by their hashes, with open addressing."""

    def __init__(self) -> None:
        self.hashes = _Column(np.uint64)
        self._slots = np.full(1 << 13, -1, dtype=np.int32)

    @property
    def nbytes(self) -> int:
        return self.hashes.nbytes + self._slots.nbytes

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each piece, -1 for unknown ones."""
        mask = len(self._slots) - 1
        at = (hashes & np.uint64(mask)).astype(np.int64)
        found = self._slots[at]
        left = np.arange(len(at))
        while len(left):
            left = left[found[left] >= 0]
            left = left[self.hashes.values[found[left]] != hashes[left]]
            at[left] = (at[left] + 1) & mask
            found[left] = self._slots[at[left]]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number new pieces; the hashes must be new and differ from each other."""
        first = self.hashes.size
        self.hashes.append(hashes)
        if 2 * self.hashes.size > len(self._slots):
            self._slots = np.full(1 << (4 * self.hashes.size - 1).bit_length(), -1, dtype=np.int32)
            first = 0
        mask = len(self._slots) - 1
        number = np.arange(first, self.hashes.size, dtype=np.int32)
        at = (self.hashes.values[first:] & np.uint64(mask)).astype(np.int64)
        while len(number):
            free = self._slots[at] < 0
            self._slots[at[free]] = number[free]  # of several in one place, one stays
            lost = self._slots[at] != number
            number, at = number[lost], (at[lost] + 1) & mask


class PieceEncoder:
    """Encodes texts with ``encode`` called on new pieces only.

    The cache is emptied when it takes more than ``limit`` bytes, which costs
    time but never changes a result. Found pieces are compared with the text
    byte by byte, so equal hashes of different pieces do no harm either.
    """

    def __init__(self, encode: Encoder, limit: int = CACHE_BYTES) -> None:
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._table = PieceTable()
        self._text, self._text_end = _Column(np.uint8), _Column(np.int32)
        self._ids, self._ids_end = _Column(np.uint32), _Column(np.int32)
        for ends in (self._text_end, self._ids_end):
            ends.append(np.zeros(1, dtype=np.int32))

    def _size(self) -> int:
        return sum(c.nbytes for c in (self._table, self._text, self._text_end, self._ids, self._ids_end))

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Encode new pieces and keep their bytes and ids."""
        whole = data.tobytes()
        for low in range(0, len(start), ENCODED_AT_ONCE):
            part = slice(low, low + ENCODED_AT_ONCE)
            pieces = [whole[a:b].decode() for a, b in zip(start[part].tolist(), end[part].tolist())]
            coded = self._encode(pieces)
            counts = np.fromiter(map(len, coded), dtype=np.int64, count=len(pieces))
            self._text_end.append(self._text.size + np.cumsum(end[part] - start[part]))
            self._text.append(data[expand(start[part], end[part] - start[part])])
            self._ids_end.append(self._ids.size + np.cumsum(counts))
            self._ids.append(np.fromiter(chain.from_iterable(coded), dtype=np.uint32,
                                         count=int(counts.sum())))
            self._table.add(hashes[part])

    def _lists(self, ends: _Column, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the pieces' entries in a column."""
        start = ends.values[number].astype(np.int64)
        return start, ends.values[number + 1] - start

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = piece_starts(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = byte_hashes(data, start, end)
        number = self._table.find(hashes)
        missing = np.flatnonzero(number < 0)
        if len(missing):
            _, first = np.unique(hashes[missing], return_index=True)
            new = missing[np.sort(first)]
            self._learn(data, start[new], end[new], hashes[new])
            number[missing] = self._table.find(hashes[missing])
        if not np.array_equal(self._text.values[expand(*self._lists(self._text_end, number))], data):
            whole = data.tobytes()
            coded = self._encode([whole[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
            return (np.array([i for ids in coded for i in ids], dtype=np.uint32),
                    np.array([len(ids) for ids in coded], dtype=np.int64))
        first, counts = self._lists(self._ids_end, number)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(start, offsets)]
        return self._ids.values[expand(first, counts)], np.diff(ends)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encode a string column, about a megabyte at a time; null texts count as empty.

        Gives the number of the first text, all ids in one array, and the
        number of ids of each text.
        """
        for rows, data, offsets in byte_slices(texts.cast(pa.large_string()), SLICE_BYTES):
            if self._size() > self._limit:
                self._forget()
            yield int(rows[0]), *self._encode_slice(data, offsets)
