"""Word tables of whole Arrow batches, built with numpy.

Texts are cut into words and hashed for a whole slice of documents at once,
straight from the UTF-8 buffer of an Arrow column, so no Python object is
made per word. Slices hold a few megabytes of text (or one long document),
which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
#: Bytes whose words are hashed at a time.
HASHED_BYTES = 1 << 17

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C17)


def _separators(ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words end at ASCII white space.
WHITE_SPACE = _separators([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of ASCII letters and digits and of non-ASCII characters.
PUNCTUATION = _separators([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that equal low bits do not show in the result."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=_U) * _BASE)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_BYTE_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def _powers(base: _U, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=_U)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def _inverse(base: _U) -> _U:
    """The inverse of an odd number modulo 2^64."""
    return _U(pow(int(base), -1, 1 << 64))


class _PowerTable:
    """Powers of a base and of its inverse, grown on demand."""

    def __init__(self, base: _U) -> None:
        self.base, self.up, self.down = base, _powers(base, 0), _powers(base, 0)

    def get(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            self.up, self.down = _powers(self.base, count), _powers(_inverse(self.base), count)
        return self.up[:count], self.down[:count]


_BYTE_POWERS = _PowerTable(_BASE)
_WORD_POWERS = _PowerTable(_U(0xD1342543DE82EF97))


@dataclass
class Words:
    """The words of a slice of documents.

    ``rows`` are the documents' row numbers in the batch; document ``i`` owns
    words ``first[i]`` to ``first[i + 1]`` and the bytes ``offsets[i]`` to
    ``offsets[i + 1]`` of ``data``. ``start`` and ``end`` are the words' byte
    positions; ``hash`` identifies a word's bytes.
    """

    rows: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of(self) -> np.ndarray:
        """For each word, the index of its document in the slice."""
        return np.repeat(np.arange(len(self.rows)), self.counts)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words inside one document.

        Returns the position of each run's first word and the run's hash.
        """
        n = len(self.hash)
        if n < k:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_U)
        doc = self.doc_of()
        at = np.flatnonzero(doc[:n - k + 1] == doc[k - 1:])
        return at, span_hashes(self.hash, at, at + k)


def span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the words ``start`` to ``end`` for each pair; equal for equal word runs."""
    up, down = _WORD_POWERS.get(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=_U)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(_U))


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    column = batch.column(batch.schema.get_field_index(name))
    return column.cast(pa.large_string()) if column.type != pa.large_string() else column


def slices(texts: pa.Array, separators: np.ndarray = WHITE_SPACE,
           fold_case: bool = False) -> Iterator[Words]:
    """The words of every text of an Arrow string column, slice by slice.

    Null texts count as empty. Every row appears in exactly one slice.
    """
    for rows, data, offsets in byte_slices(texts, SLICE_BYTES):
        yield _words(rows, data, offsets, separators, fold_case)


def byte_slices(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, UTF-8 bytes and text bounds of a large-string column, ``size`` bytes at a time."""
    n = len(texts)
    if not n:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield (np.arange(low, high), data[offsets[low]:offsets[high]],
               offsets[low:high + 1] - offsets[low])
        low = high


def _words(rows: np.ndarray, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
           fold_case: bool) -> Words:
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]  # a word never runs on into the next document
    begins[edges] = inside[edges]
    ends[edges] = np.where(edges > 0, inside[edges - 1], False)
    start, end = np.flatnonzero(begins[:-1]), np.flatnonzero(ends)
    return Words(rows, data, start, end, byte_hashes(data, start, end, fold_case),
                 np.searchsorted(start, offsets), offsets)


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """A hash of the bytes ``start`` to ``end`` for each pair; equal for equal bytes.

    The pairs are in ascending order and don't overlap. They are hashed a
    stretch of bytes at a time: sums and powers take many bytes of memory for
    each byte of text, and a hash doesn't depend on where its bytes stand.
    """
    out = np.empty(len(start), dtype=_U)
    low = 0
    while low < len(start):
        origin = start[low]
        high = max(low + 1, int(np.searchsorted(end, origin + HASHED_BYTES, "right")))
        first, last = start[low:high] - origin, end[low:high] - origin
        part = data[origin:end[high - 1]]
        up, down = _BYTE_POWERS.get(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=_U)
        np.cumsum(_BYTE_VALUES[fold_case][part] * up[:-1], out=total[1:])
        out[low:high] = mix((total[last] - total[first]) * down[first] + (last - first).astype(_U))
        low = high
    return out


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, in a logarithmic number of passes."""
    if len(x) < width:
        return x[:0]
    out, reach = x, 1
    while reach * 2 <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


@dataclass
class Runs:
    """Runs of neighbouring windows that share their smallest k-mer.

    ``doc`` is the document's index in the slice, ``start`` the first window
    (its first word, counted over the slice), ``windows`` their number,
    ``anchor`` the shared k-mer's hash and ``content`` a hash of all words
    that the run covers.
    """

    doc: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def window_anchors(words: Words, window: int, kmer: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the smallest k-mer of every window of ``window`` words.

    The choice depends on the window's own words only, so equal windows have
    equal anchors wherever they stand.
    """
    n = len(words.hash)
    if n < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_U)
    every = np.arange(n - kmer + 1)
    smallest = sliding_min(span_hashes(words.hash, every, every + kmer), window - kmer + 1)
    doc = words.doc_of()
    at = np.flatnonzero(doc[:n - window + 1] == doc[window - 1:])
    return at, smallest[at]


def anchor_runs(words: Words, window: int, kmer: int) -> Runs:
    """Cut each document's windows into runs at the places where the anchor changes."""
    at, anchor = window_anchors(words, window, kmer)
    doc = words.doc_of()[at]
    if not len(at):
        return Runs(doc, at, at, anchor, anchor)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(at)))
    start = at[head]
    return Runs(doc[head], start, count, anchor[head],
                span_hashes(words.hash, start, start + count - 1 + window))


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed bigint."""
    return x.view(np.int64) if x.dtype == _U else x.astype(np.int64)


def expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + count - 1`` of every pair, one after another."""
    if not len(start):
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(start - before, count)


def kept_text(words: Words, keep: np.ndarray, one_space: bool = False) -> pa.Array:
    """Each document's text with only the words marked in ``keep``.

    Kept words keep the white space before them, or are joined by single
    spaces; what stands before the first kept word goes if a word was removed
    there.
    """
    at = np.flatnonzero(keep)
    doc = words.doc_of()[at]
    leads = np.ones(len(at), dtype=bool)
    leads[1:] = doc[1:] != doc[:-1]
    data, begin = words.data, words.start[at]
    if one_space:
        data = data.copy()
        begin = begin - ~leads
        data[begin[~leads]] = 0x20
    else:
        gap = np.where(at == words.first[doc], words.offsets[doc], words.end[at - 1])
        begin = np.where(leads & (at != words.first[doc]), begin, gap)
    edge = np.zeros(len(data) + 1, dtype=np.int8)
    edge[begin] += 1
    edge[words.end[at]] -= 1
    mask = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([[0], np.cumsum(mask)])[words.offsets]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words.rows),
        [None, pa.py_buffer((sizes - sizes[0]).astype(np.int64)), pa.py_buffer(data[mask])])
