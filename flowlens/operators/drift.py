"""How far the columns of new rows differ from those of a reference table.

Both tables are first reduced to counts of their distinct values, so the
comparison sorts and shuffles values, not rows. The distance of a column is the
largest gap between the two cumulative shares (Kolmogorov-Smirnov).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.literals import literal_frame
from flowlens.operators.metrics import cumulative_counts
from flowlens.session import materialize

#: Parts that the values of one column and group are sorted in.
SORTED_PARTS = 64


def value_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per group, column and value: ``*by, feature, value, rows``.

    Values are compared as doubles, as models see them. ``value`` is null for
    everything a model cannot use: nulls, NaN, infinities and text that is no
    number. A column that ``df`` lacks counts as null in every row.
    """
    present = {name.lower() for name in df.columns}

    def usable(name: str):
        if name.lower() not in present:
            return F.lit(None).cast("double")
        value = F.col(f"`{name}`").try_cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)

    cells = F.array(*[F.struct(F.lit(name).alias("feature"), usable(name).alias("value"))
                      for name in columns])
    return df.select(*by, F.inline(cells)).groupBy(*by, "feature", "value").agg(
        F.count(F.lit(1)).alias("rows"))


def compare_columns(reference: DataFrame, rows: DataFrame, columns: Sequence[str], by: str,
                    groups: Sequence[str]) -> DataFrame:
    """Each of ``groups`` of ``rows`` (named by the column ``by``) against the reference.

    One row per group and column: ``by, feature, n_rows`` (of the group),
    ``reference_unusable`` and ``unusable`` (shares of rows without a usable
    value) and ``distance``, from 0 (same values, equally often) to 1. Shares of
    no rows are null, and so is a distance to or from no usable value.
    """
    grid = literal_frame(reference.sparkSession, [(g, c) for g in groups for c in columns],
                         f"{by} string, feature string")
    if not columns or not groups:
        return grid.selectExpr(by, "feature", "0L AS n_rows", "0D AS reference_unusable",
                               "0D AS unusable", "0D AS distance")
    # ``pos`` counts rows of the reference and ``neg`` rows of the group.
    known = value_counts(reference, columns).select(
        F.explode(F.array(*[F.lit(g) for g in groups])).alias(by), "feature",
        F.col("value").alias("score"), F.col("rows").alias("pos"), F.lit(0).alias("neg"))
    new = value_counts(rows.where(F.col(by).isin(list(groups))), columns, [by]).select(
        by, "feature", F.col("value").alias("score"), F.lit(0).alias("pos"),
        F.col("rows").alias("neg"))
    counts = materialize(known.unionByName(new).groupBy(by, "feature", "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    lost = F.col("score").isNull()
    shares = counts.groupBy(by, "feature").agg(
        F.sum("neg").alias("n_rows"),
        F.try_divide(F.sum(F.when(lost, F.col("pos")).otherwise(0)), F.sum("pos")).alias(
            "reference_unusable"),
        F.try_divide(F.sum(F.when(lost, F.col("neg")).otherwise(0)), F.sum("neg")).alias("unusable"))
    gap = F.abs(F.try_divide("tp", "P") - F.try_divide("fp", "N"))
    distances = cumulative_counts(counts.where(~lost), [by, "feature"], SORTED_PARTS).groupBy(
        by, "feature").agg(F.max(gap).alias("distance"))
    return grid.join(shares, [by, "feature"], "left").join(distances, [by, "feature"], "left").select(
        by, "feature", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "reference_unusable",
        "unusable", "distance")
