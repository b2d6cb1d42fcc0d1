"""Word windows that documents share: the parts that passage removal is built from.

A window is ``WINDOW`` consecutive words of one document. Neighbouring windows
with the same smallest k-mer (their anchor) form a run; there is about one run
per seventeen words. Equal windows have equal anchors, so only runs whose
anchor occurs in several documents can hold a repeated window, and all others
are left aside after one aggregation.

Documents are told apart by id and text, so repeated ids do no harm. A
document without an id comes after all others: it can repeat them, but is
never what they repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm import words as W
from flowlens.llm.workers import map_batches

WINDOW = 50
KMER = 17


def keyed(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Id, text and a hash of the text; what all steps here work on."""
    return docs.select(F.col(id_column).cast("bigint").alias("id"),
                       F.xxhash64("text").alias("text_key"), F.col("text").alias("text"))


def window_runs(docs: DataFrame) -> DataFrame:
    """All runs of all keyed documents: anchor, content hash, first window, number of windows."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.slices(W.text_column(batch)):
                found = W.anchor_runs(words, WINDOW, KMER)
                rows = pa.array(words.rows[found.doc])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(W.signed(found.anchor)), pa.array(W.signed(found.content)),
                     pa.array((found.start - words.first[found.doc]).astype(np.int32)),
                     pa.array(found.windows.astype(np.int32))],
                    names=["id", "text_key", "anchor", "content", "start", "windows"])

    return map_batches(docs, runs, "id bigint, text_key bigint, anchor bigint, content bigint, "
                                 "start int, windows int")


def shared_runs(docs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs in several documents.

    ``branching`` tells whether the documents go on differently around the
    anchor; if not, the runs are equal as a whole.
    """
    runs = window_runs(docs)
    anchors = runs.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"),
        F.max(F.col("id").isNull()).alias("unnamed"),
        F.min("content").alias("a"), F.max("content").alias("b")).where(
        "low < high OR (unnamed AND low IS NOT NULL)").select(
        F.col("anchor").alias("shared"), (F.col("a") != F.col("b")).alias("branching"))
    return runs.join(anchors, F.col("anchor") == F.col("shared")).drop("shared")


def later(first: str = "first_id") -> Column:
    """Whether a row's document comes after the document ``first``."""
    return F.col(first).isNotNull() & (F.col("id").isNull() | (F.col("id") > F.col(first)))


def with_document(docs: DataFrame, rows: DataFrame, item: Column, how: str) -> DataFrame:
    """Join each keyed document with the list of its ``rows``, as the column ``items``."""
    lists = rows.groupBy(F.col("id").alias("r_id"), F.col("text_key").alias("r_key")).agg(
        F.collect_set(item).alias("items"))
    return docs.join(lists, F.col("id").eqNullSafe(F.col("r_id"))
                     & F.col("text_key").eqNullSafe(F.col("r_key")), how).drop("r_id", "r_key")


def _pairs(column: pa.Array, words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The (start, n) items of a slice's documents: document index, first word, count."""
    part = column.slice(int(words.rows[0]), len(words.rows)) if len(words.rows) else column[:0]
    sizes = part.value_lengths().fill_null(0).to_numpy()
    flat = part.flatten()
    doc = np.repeat(np.arange(len(sizes)), sizes)
    start = flat.field(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return doc, words.first[doc] + start, flat.field(1).to_numpy(zero_copy_only=False).astype(
        np.int64)


def single_windows(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Every window of the given runs with its anchor and hash, taken from the texts."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.slices(W.text_column(batch)):
                doc, first, count = _pairs(batch.column(3), words)
                at, doc = W.expand(first, count), np.repeat(doc, count)
                every = np.arange(max(len(words.hash) - KMER + 1, 0))
                anchor = W.sliding_min(W.span_hashes(words.hash, every, every + KMER),
                                       WINDOW - KMER + 1)[at]
                rows = pa.array(words.rows[doc])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array(W.signed(anchor)),
                     pa.array(W.signed(W.span_hashes(words.hash, at, at + WINDOW))),
                     pa.array((at - words.first[doc]).astype(np.int32))],
                    names=["id", "text_key", "anchor", "content", "start"])

    listed = with_document(docs, runs, F.struct("start", F.col("windows").alias("n")), "inner")
    return map_batches(
        listed.select("id", "text_key", "text", "items"), windows, "id bigint, text_key bigint, anchor bigint, content bigint, start int")


def without_spans(docs: DataFrame, spans: DataFrame, one_space: bool = False) -> DataFrame:
    """Remove word spans (``start``, ``n``) from the keyed documents that have any.

    Returns id, text_key, ``n_words``, ``n_removed``, the ``kept`` text as
    bytes and its ``kept_sha256`` for every document.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in W.slices(W.text_column(batch)):
                _, first, count = _pairs(batch.column(3), words)
                edge = np.zeros(len(words.hash) + 1, dtype=np.int64)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + count, -1)
                keep = np.cumsum(edge[:-1]) == 0
                kept = W.kept_text(words, keep, one_space)
                gone = np.concatenate([[0], np.cumsum(~keep)])[words.first]
                low, n = int(words.rows[0]), len(words.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, n), batch.column(1).slice(low, n),
                     pa.array(words.counts), pa.array(np.diff(gone)), kept.cast(pa.binary()),
                     pa.array([hashlib.sha256(text.as_buffer() or b"").hexdigest()
                               for text in kept])],
                    names=["id", "text_key", "n_words", "n_removed", "kept", "kept_sha256"])

    listed = with_document(docs, spans, F.struct("start", "n"), "left")
    return map_batches(
        listed.select("id", "text_key", "text", "items"), cut, "id bigint, text_key bigint, n_words bigint, n_removed bigint, kept binary, "
             "kept_sha256 string")
