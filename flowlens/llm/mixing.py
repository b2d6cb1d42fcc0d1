"""Mix sources to target weights, word by word.

Each source gets a share of all words by weight. Inside a source the
documents take a hash-random order; a distributed prefix sum of their sizes
then finds where the source's budget is cut. A budget above the source's own
size takes whole epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.text_sql import WORD, word_count

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
KEY_RANGES = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The target of each source, from ``sizes`` (source, source_size).

    Weights repeat over the sources in code-point order, null last. A target
    stops at ``max_epochs`` times the source's size; what it can't take is
    shared out again by weight. That has a closed form: with the sources in
    order of size per weight, the first ones are full and all others get the
    same amount per unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    listed = sizes.withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (place + 1).cast("int")))
    listed = listed.withColumn("cap", F.lit(max_epochs) * F.col("source_size"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
             ) / F.sum("weight").over(onward)
    levels = listed.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
        F.col("cap") / F.col("weight"), "source", F.col("level").alias("level")))).over(everything)
    return levels.select(
        "source", "source_size",
        F.least(F.col("cap").cast("double"),
                F.coalesce(open_level["level"] * F.col("weight"), F.col("cap").cast("double"))
                ).alias("target"))


def _places(docs: DataFrame, carried: list[str], weights: tuple[int, ...], max_epochs: int,
            seed: int, id_column: str, key_ranges: int) -> DataFrame:
    """Each document's whole epochs and the words taken of it in the last, partial one."""
    sized = docs.select(
        F.struct(*carried).alias("document"), F.col(id_column).alias("id"),
        F.xxhash64("text").alias("text_key"), F.col("source").alias("source"),
        word_count(F.col("text")).alias("size"))
    sized = sized.withColumn("key", F.xxhash64(F.lit(seed), "id", "text_key")).withColumn(
        "range", F.shiftrightunsigned(
            F.shiftrightunsigned("key", 33) * F.lit(key_ranges).cast("bigint"), 31))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
        weights, max_epochs).withColumnRenamed("source", "t_source")
    budgets = ranges.join(targets, F.col("source").eqNullSafe(F.col("t_source"))).select(
        F.col("source").alias("b_source"), F.col("range").alias("b_range"), "before",
        "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy("key", "id", "text_key").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        budgets, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("range") == F.col("b_range")))
    budget = F.round("target").cast("bigint")
    return placed.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size")))
        .otherwise(0)).withColumn("part", F.greatest(F.lit(0), F.least(
            F.col("size"), budget - F.col("epochs") * F.col("source_size")
            - F.col("before") - F.col("within"))))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 42, id_column: str = "doc_id",
                key_ranges: int = KEY_RANGES) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has an id, ``text`` and ``source``. Returns the id, ``source``,
    ``size``, ``source_size``, ``target`` and ``taken``. The taken words of a
    source add up to its target, rounded; only the document at the cut is
    taken in part. Null texts have size 0, and rows with null ids or sources
    take part like others. Rows that are equal in id and text are
    interchangeable; reruns give the same counts.

    The order is cut into ``key_ranges`` ranges of the random key for each
    source, so that no task holds a whole source; raise it with the data.
    """
    placed = _places(docs, [id_column], weights, max_epochs, seed, id_column, key_ranges)
    return placed.select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("part")).cast("bigint").alias("taken"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its first ``count`` words, spacing kept."""
    pieces = F.regexp_extract_all(text, F.lit(rf"([\x20\x09-\x0D]*{WORD}+)"), F.lit(1))
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                    max_epochs: int = MAX_EPOCHS, seed: int = 42, id_column: str = "doc_id",
                    key_ranges: int = KEY_RANGES) -> DataFrame:
    """The mix itself: the documents with their own columns, once per epoch.

    A document taken in part is cut after its last taken word; documents
    without taken words are left out.
    """
    placed = _places(docs, docs.columns, weights, max_epochs, seed, id_column, key_ranges)
    takes = F.filter(F.concat(F.array_repeat(F.col("size"), F.col("epochs").cast("int")),
                              F.array("part")), lambda n: n > 0)
    text = F.when(F.col("take") < F.col("size"), first_words(F.col("document.text"), F.col("take"))
                  ).otherwise(F.col("document.text"))
    return placed.select("document", "size", F.explode(takes).alias("take")).select(
        F.col("document").withField("text", text).alias("document")).select("document.*")
