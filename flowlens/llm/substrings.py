"""Remove passages that repeat earlier documents, by grouping runs of word windows.

The 50-word windows of each document are cut into runs around one anchor, the
smallest k-mer they share. Each run is known by hashes of its anchor and its
words. A run that an earlier document holds as a whole repeats as a whole. Only
where runs around an anchor differ are they opened into single windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.passages import (WINDOW, keyed, later, shared_runs, single_windows,
                                   without_spans)
from flowlens.session import materialize


def _with_first(rows: DataFrame) -> DataFrame:
    """Add the smallest id of a document that holds the same words (``first_id``)."""
    first = rows.groupBy(F.col("anchor").alias("f_anchor"), F.col("content").alias("f_content")).agg(
        F.min("id").alias("first_id"))
    return rows.join(first, (F.col("anchor") == F.col("f_anchor"))
                     & (F.col("content") == F.col("f_content"))).drop("f_anchor", "f_content")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """The word spans of keyed documents that earlier documents hold.

    Columns id, text_key, ``start`` (word), ``n`` (words) and ``first_id``.
    Spans may overlap; together they cover exactly the words of all windows
    that start in a document with a smaller id as well.
    """
    runs = materialize(_with_first(materialize(shared_runs(docs))))
    whole = runs.where(later()).select(
        "id", "text_key", "start", (F.col("windows") + (WINDOW - 1)).alias("n"), "first_id")
    windows = materialize(single_windows(docs, runs.where(~later() & F.col("branching"))))
    single = _with_first(windows).where(later()).select(
        "id", "text_key", "start", F.lit(WINDOW).alias("n"), "first_id")
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Remove every word that lies in a 50-word window of an earlier document.

    Windows are judged on the input, not on what is left of it. Returns the
    id, ``n_words``, ``n_removed``, the ``kept`` words joined by single spaces
    (as UTF-8 bytes) and ``kept_sha256``. Null and empty texts have no words;
    texts under 50 words keep all. Documents with the same id don't repeat
    each other.
    """
    rows = keyed(docs, id_column)
    return without_spans(rows, repeated_spans(rows), one_space=True).select(
        F.col("id").alias(id_column), "n_words", "n_removed", "kept", "kept_sha256")
