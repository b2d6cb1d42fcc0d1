"""Find repeated passages by sorting hashed runs of word windows.

Neighbouring windows around one anchor form a run, known by hashes of its
anchor and its words. Runs are sorted over the whole cluster and compared with
their neighbours for equal hashes. Where runs around an anchor differ, their
windows are listed one by one and found by the same sort and comparison. The
rows sorted are small and of one size, however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.passages import (WINDOW, keyed, later, shared_runs, single_windows,
                                   without_spans)
from flowlens.llm.workers import map_batches
from flowlens.session import materialize

_ORDER = ["anchor", "content", "id"]


def _blocks(batch: pa.RecordBatch, before: tuple | None) -> tuple[pa.Array, tuple]:
    """The first id among the neighbours equal to each row of a sorted batch.

    ``before`` is the (anchor, content, first id) that the rows before the
    batch ended with; the same is returned for this batch.
    """
    anchor, content = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in _ORDER[:2])
    ids = batch.column(batch.schema.get_field_index("id"))
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    goes_on = before is not None and (int(anchor[0]), int(content[0])) == before[:2]
    heads = np.flatnonzero(new)
    firsts = ids.take(pa.array(heads)).to_pylist()
    if goes_on:
        firsts[0] = before[2]
    block = np.cumsum(new) - 1
    return (pa.array(firsts, pa.int64()).take(pa.array(block)),
            (int(anchor[-1]), int(content[-1]), firsts[-1]))


def compare_neighbours(rows: DataFrame) -> DataFrame:
    """Sort rows by anchor, content and id, and add ``first_id``: the first row equal in both.

    The sort also spreads rows that are all equal over many tasks. What a
    partition's first rows continue is known from the ends of the partitions
    before it, one small row for each.
    """
    ordered = materialize(rows.repartitionByRange(*[F.col(c).asc_nulls_last() for c in _ORDER])
                          .sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in _ORDER]))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, last = None, None
        for batch in batches:
            if batch.num_rows:
                if start is None:
                    start = [batch.column(batch.schema.get_field_index(c))[0].as_py()
                             for c in _ORDER[:2]]
                _, last = _blocks(batch, last)
        if last is not None:
            yield pa.RecordBatch.from_pylist([dict(
                part=TaskContext.get().partitionId(), start_anchor=start[0],
                start_content=start[1], anchor=last[0], content=last[1], first_id=last[2])],
                schema=pa.schema([("part", pa.int64()), ("start_anchor", pa.int64()),
                                  ("start_content", pa.int64()), ("anchor", pa.int64()),
                                  ("content", pa.int64()), ("first_id", pa.int64())]))

    found = sorted(map_batches(
        ordered.select(*_ORDER), ends, "part bigint, start_anchor bigint, start_content bigint, anchor bigint, "
              "content bigint, first_id bigint").collect(), key=lambda r: r["part"])
    before: dict[int, tuple] = {}
    last = None
    for row in found:
        if last is not None:
            before[row["part"]] = last
        key = (row["anchor"], row["content"])
        one_block = key == (row["start_anchor"], row["start_content"])
        goes_on = one_block and last is not None and last[:2] == key
        last = last if goes_on else (*key, row["first_id"])

    names = ordered.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = before.get(TaskContext.get().partitionId())
        for batch in batches:
            if batch.num_rows:
                first, last = _blocks(batch, last)
                yield pa.RecordBatch.from_arrays([*batch.columns, first],
                                                 names=[*names, "first_id"])

    return map_batches(ordered, compare, ordered.select("*", F.lit(None).cast("bigint").alias(
        "first_id")).schema)


def _matches(docs: DataFrame) -> DataFrame:
    suffixes = materialize(compare_neighbours(shared_runs(docs)))
    whole = suffixes.where(later()).select(
        "id", "text_key", "start", (F.col("windows") + (WINDOW - 1)).alias("n"), "first_id")
    extended = compare_neighbours(
        single_windows(docs, suffixes.where(~later() & F.col("branching"))))
    return whole.unionByName(extended.where(later()).select(
        "id", "text_key", "start", F.lit(WINDOW).alias("n"), "first_id"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Passages of 50 words and more that a document with a smaller id holds as well.

    One row per longest stretch of such words: the id, ``first_word``,
    ``n_words`` and ``source_id``, the smallest id of a document with words of
    the stretch. Documents that repeat nothing have no row. Null and short
    texts have no windows; rows with equal ids don't repeat each other.
    """
    by_document = Window.partitionBy("id", "text_key").orderBy("start")
    reach = F.max(F.col("start") + F.col("n")).over(
        by_document.rowsBetween(Window.unboundedPreceding, -1))
    spans = _matches(keyed(docs, id_column)).distinct()
    marked = spans.withColumn("new", F.when(F.col("start") <= reach, 0).otherwise(1))
    return marked.withColumn("stretch", F.sum("new").over(by_document)).groupBy(
        "id", "text_key", "stretch").agg(
        F.min("start").cast("bigint").alias("first_word"),
        (F.max(F.col("start") + F.col("n")) - F.min("start")).cast("bigint").alias("n_words"),
        F.min("first_id").alias("source_id")).select(
        F.col("id").alias(id_column), "first_word", "n_words", "source_id")


def without_passages(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents with their own columns, their texts without repeated passages.

    Other words keep their spacing. Documents of which nothing is left are
    left out; those that had no words before stay as they are.
    """
    rows = keyed(docs, id_column)
    spans = _matches(rows)
    cut = without_spans(rows.join(spans.select(
        F.col("id").alias("s_id"), F.col("text_key").alias("s_key")).distinct(),
        F.col("id").eqNullSafe(F.col("s_id")) & (F.col("text_key") == F.col("s_key")),
        "left_semi"), spans).select(
        F.col("id").alias("c_id"), F.col("text_key").alias("c_key"),
        F.decode("kept", "UTF-8").alias("kept"),
        (F.col("n_removed") == F.col("n_words")).alias("emptied")).dropDuplicates(["c_id", "c_key"])
    joined = docs.select(F.struct("*").alias("document")).join(
        cut, F.col(f"document.{id_column}").eqNullSafe(F.col("c_id"))
        & (F.xxhash64("document.text") == F.col("c_key")), "left")
    return joined.where("NOT coalesce(emptied, false)").select(
        F.col("document").withField("text", F.coalesce("kept", "document.text")).alias("document")
    ).select("document.*")
