"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import materialize

#: Rounds keep their edges in files of about so many, not in one tiny file per partition.
EDGES_PER_FILE = 200_000


def _with_lowest(rows: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``low`` of each row's ``high``.

    The second join key makes Spark deal both sides out for the join alone.
    Adaptive execution can then split a hub's rows over several tasks, which it
    can't when the join takes over the grouping's partitions.
    """
    lowest = rows.groupBy(F.col("high").alias("n")).agg(F.min("low").alias("m"))
    return rows.join(lowest, (F.col("high") == F.col("n"))
                     & (F.xxhash64("high") == F.xxhash64("n"))).drop("n")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has the bigint columns ``a`` and ``b``. Returns ``node`` and
    ``root``. Alternates two steps until nothing changes: every node passes
    the smallest neighbour on to its larger neighbours, then to its smaller
    ones. The number of edges never grows, and a hub's edges can be spread
    over several tasks.
    """
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # Larger neighbours of each node now hang on the smallest one known to it.
        large = _with_lowest(both).where("low > high").select(
            F.col("low").alias("high"), F.least("m", "high").alias("low")).distinct()
        joined = _with_lowest(large)
        small = joined.select("high", F.col("m").alias("low")).unionByName(
            joined.select(F.col("low").alias("high"), F.col("m").alias("low"))).where(
            "high <> low").distinct()
        links = materialize(small.coalesce(1 + state[0] // EDGES_PER_FILE))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()).groupBy(
        "node").agg(F.min("root").alias("root"))
