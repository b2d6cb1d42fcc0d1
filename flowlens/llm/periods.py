"""Find stretches of text that repeat themselves, and collapse them to one period.

A run is a stretch of words that repeats with a period, such as a line printed
again and again. Runs are enumerated over a grid for each period: the longer the
period, the fewer places need a look, so all periods together take little more
than linear time. From each place where the words a period apart agree, the run's
ends are found by two common-prefix queries, forwards and backwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm import words as W
from flowlens.llm.prefixes import CommonPrefixes
from flowlens.llm.workers import map_batches

#: A run holds at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words that must agree at a grid place before the run's ends are looked up.
_PROBE = 4
_PAIRS_AT_ONCE = 1_000_000


def _grid_places(grams: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the words one period on agree, with the period.

    A run of period ``q`` has at least ``step`` such places in a row, so a grid
    with that step meets every run.
    """
    places, periods = [], []
    for q in range(1, longest // LEAST_PERIODS + 1):
        step = max(LEAST_WORDS, LEAST_PERIODS * q) - q - _PROBE + 1
        ahead = grams[q::step]
        found = np.flatnonzero(grams[:len(grams) - q:step] == ahead)
        if len(found):
            places.append((found * step).astype(np.int32))
            periods.append(np.full(len(found), q, dtype=np.int32))
    if not places:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
    return np.concatenate(places), np.concatenate(periods)


def _both_ways(hashes: np.ndarray, doc: np.ndarray) -> tuple[CommonPrefixes, int]:
    """An index over the documents' words and, after them, the same words backwards.

    Each document ends with a mark of its own. Returns the length of one half.
    """
    _, symbols = np.unique(hashes, return_inverse=True)
    marks = np.flatnonzero(np.diff(doc, append=-1)) + 1
    one_way = np.insert(symbols, marks, len(hashes) + np.arange(len(marks)))
    back = one_way[::-1].copy()
    back[back >= len(hashes)] += len(marks)
    # Backwards, a document's words end where the mark of the one before it stands.
    return CommonPrefixes(np.concatenate([one_way, back, [len(hashes) + 2 * len(marks)]])), len(one_way)


def find_runs(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a slice of documents, ordered by document, start and period.

    Returns each run's document, first word (counted over the slice), length
    and smallest period.
    """
    n, counts = len(words.hash), words.counts
    none = (np.zeros(0, dtype=np.int64),) * 4
    if not len(counts) or counts.max() < LEAST_WORDS:
        return none
    every = np.arange(n - _PROBE + 1)
    at, period = _grid_places(W.span_hashes(words.hash, every, every + _PROBE), int(counts.max()))
    doc = words.doc_of()
    inside = doc[at] == doc[np.minimum(at + period + _PROBE - 1, n - 1)]
    at, period = at[inside], period[inside]
    if not len(at):
        return none
    # Only documents with such a place are indexed.
    used = np.zeros(len(counts), dtype=bool)
    used[doc[at]] = True
    chosen = np.flatnonzero(used[doc])
    index, half = _both_ways(words.hash[chosen], doc[chosen])
    place = np.cumsum(used[doc]) - 1 + (np.cumsum(used) - 1)[doc]  # in the index, with its marks
    start, length = np.zeros_like(at), np.zeros_like(at)
    for low in range(0, len(at), _PAIRS_AT_ONCE):
        part = slice(low, low + _PAIRS_AT_ONCE)
        here, on = place[at[part]], period[part]
        forwards = index.common(here, here + on)
        backwards = index.common(2 * half - here, 2 * half - here - on)
        start[part] = at[part] - backwards
        length[part] = backwards + on + forwards
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    # A stretch is met again at multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return doc[start[order]], start[order], length[order], period[order]


def _listed(doc: np.ndarray, columns: dict[str, np.ndarray], n: int) -> pa.Array:
    """One list of structs for each of ``n`` documents."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array(c.astype(np.int64)) for c in columns.values()], names=list(columns)))


def collapse_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Find each text's periodic runs, and the text with only the first period of each.

    A run is a longest stretch of at least 24 words that repeats three times or
    more with its smallest period; words end at ASCII white space. Returns the
    id, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words,
    ordered by start and period) and ``collapsed``, the kept words joined by
    single spaces as UTF-8 bytes. Null and empty texts have no words and no
    runs; repeated rows and null ids give a row each. A document is searched
    in one task, which takes up to 700 bytes for each of its words.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.slices(W.text_column(batch)):
                doc, start, length, period = find_runs(words)
                edge = np.zeros(len(words.hash) + 1, dtype=np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                kept = W.kept_text(words, np.cumsum(edge[:-1]) == 0, one_space=True)
                runs = _listed(doc, {"start": start - words.first[doc], "length": length,
                                     "period": period}, len(words.rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(int(words.rows[0]), len(words.rows)),
                     pa.array(words.counts.astype(np.int64)), runs, kept.cast(pa.binary())],
                    names=["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(
        docs.select(F.col(id_column).alias("id"), F.col("text").alias("text")), collapse,
        f"id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
        "collapsed binary").withColumnRenamed("id", id_column)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods; of equal ones, the first, then the one with the shortest period."""
    return F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("before"),
        (-r["period"]).alias("shorter"), r["length"].alias("length"))))
