"""Reproducible shuffle into shards of equal row counts.

Rows get global numbers, a Feistel network over the number range permutes
them, and the permuted number gives shard and slot. Anyone who knows a row's
number, the row count and the seed can compute where the row is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.text_sql import let

ROUNDS = 4
NUMBER_RANGES = 4096


def _half(count: int) -> int:
    """The side of the smallest square that holds ``count`` numbers."""
    side = int(count ** 0.5)
    while side * side < count:
        side += 1
    while side > 1 and (side - 1) * (side - 1) >= count:
        side -= 1
    return max(side, 1)


def permuted(number: Column, count: int, seed: int = 42) -> Column:
    """A seeded permutation of the numbers 0 to ``count - 1``.

    The Feistel network permutes a square of numbers barely larger than
    ``count``. A number that lands outside the range walks on along its cycle
    until it is inside, which takes at most as many steps as there are numbers
    outside; nearly all rows need one step.
    """
    side = _half(count)
    surplus = side * side - count

    def step(value: Column) -> Column:
        halves = F.struct(F.floor(value / side).cast("bigint").alias("left"),
                          F.pmod(value, F.lit(side)).cast("bigint").alias("right"))
        return F.aggregate(
            F.array(*[F.lit(r) for r in range(ROUNDS)]), halves,
            lambda half, r: F.struct(
                half["right"].alias("left"),
                F.pmod(half["left"] + F.pmod(F.xxhash64(F.lit(seed), r, half["right"]), F.lit(side)),
                       F.lit(side)).cast("bigint").alias("right")),
            lambda half: half["left"] * side + half["right"])

    def walk(value: Column) -> Column:
        if not surplus:
            return value
        return F.when(value < count, value).otherwise(F.aggregate(
            F.sequence(F.lit(1), F.lit(surplus)), value,
            lambda at, _: F.when(at < count, at).otherwise(step(at))))

    return let(step(number.cast("bigint")), walk)


def numbered(rows: DataFrame, order: list[str], number: str = "number",
             ranges: int = NUMBER_RANGES) -> DataFrame:
    """Number all rows from 0 without gaps, in an order fixed by the ``order`` columns.

    The order is that of a hash of these columns, cut into ``ranges`` ranges:
    rows are counted per range, and only the table of range counts is summed
    up in one place.
    """
    keyed = rows.withColumn("_key", F.xxhash64(*order)).withColumn(
        "_range", F.shiftrightunsigned(
            F.shiftrightunsigned("_key", 33) * F.lit(ranges).cast("bigint"), 31))
    counts = keyed.groupBy("_range").agg(F.count("*").alias("_n"))
    before = counts.select(F.col("_range").alias("_at"), F.coalesce(F.sum("_n").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_key", *order)) - 1
    return (keyed.withColumn("_place", place)
            .join(before, F.col("_range") == F.col("_at"))
            .withColumn(number, (F.col("_before") + F.col("_place")).cast("bigint"))
            .drop("_key", "_range", "_at", "_before", "_place"))


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 42,
                    id_column: str = "doc_id") -> DataFrame:
    """Assign every document a shard and a slot; shard sizes differ by at most one row.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 16 for its record),
    ``text_crc32``, ``number``, ``shard`` and ``slot`` (gapless from 0 in each
    shard). Null texts have no bytes. Rows with null or repeated ids are
    documents of their own; rows that are equal in id and text are
    interchangeable. An empty table gives an empty result.
    """
    data = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = numbered(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(data) + 16).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32")), ["id", "text_crc32", "size"])
    count = max(docs.count(), 1)
    return rows.withColumn("position", permuted(F.col("number"), count, seed)).select(
        F.col("id").alias(id_column), "size", "text_crc32", "number",
        F.pmod("position", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("bigint").alias("slot"))
