"""Alarms of one source, grouped into incidents by the pauses between them.

All alarms of a source within one slot of the clock, as long as the longest
pause, belong together whatever lies between them. Alarms are therefore reduced
to slots first, and only slots are put in order: a source that raises a third of
all alarms still has at most 48 half-hour slots a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import materialize

PAUSE_MINUTES = 30


def group_incidents(alarms: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per incident of ``alarms`` (``source, at, target, setups``, one row each).

    An incident goes on until an alarm comes more than ``pause_minutes`` after
    the one before it. Returns ``source, started_at, ended_at, alarms``,
    ``targets`` (distinct, nulls not counted) and ``setups`` (distinct members of
    the ``setups`` arrays). Alarms without a source share one; those without a
    time form an incident of their own.
    """
    pause = pause_minutes * 60_000_000
    at = F.unix_micros("at")
    parts = materialize(alarms.groupBy("source", (at - F.pmod(at, F.lit(pause))).alias("slot"), "target").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("alarms"),
        F.array_distinct(F.flatten(F.collect_set("setups"))).alias("setups")))
    in_order = Window.partitionBy("source").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = parts.groupBy("source", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).withColumn(
        "opens", F.when(F.coalesce(waited > pause, F.lit(True)), F.col("first")))
    incidents = slots.select(
        F.col("source").alias("s_source"), F.col("slot").alias("s_slot"),
        F.last("opens", ignorenulls=True).over(in_order).alias("started_at"))
    return parts.join(incidents, F.col("source").eqNullSafe(F.col("s_source"))
                      & F.col("slot").eqNullSafe(F.col("s_slot"))).groupBy("source", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("alarms").alias("alarms"),
        F.count_distinct("target").alias("targets"),
        F.size(F.array_distinct(F.flatten(F.collect_set("setups")))).cast("bigint").alias("setups"))
