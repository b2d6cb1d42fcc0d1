"""Training setups: which classifier, label, features and grid to fit.

A setup row (``model_setups`` table) names the classifier kind, the label
column (matched to the flow table ignoring case), the feature columns, the
grid of depths and tree counts, bins, folds, parallelism, the selection
metric and the seed. Setups are checked against the flow schema before any
fitting starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.functions.checks import is_numeric
from flowlens.functions.literals import literal_frame


class SetupError(ValueError):
    """A setup that cannot be fitted on the given table."""


@dataclass(frozen=True)
class Setup:
    setup_id: int
    name: str
    kind: str
    classifier: str
    label_col: str
    feature_cols: tuple[str, ...]
    max_depth: tuple[int, ...]
    num_trees: tuple[int, ...] | None
    max_bins: int
    num_folds: int | None
    parallelism: int
    metric: str | None
    seed: int

    @staticmethod
    def from_row(row) -> "Setup":
        return Setup(
            setup_id=int(row["setup_id"]), name=row["name"], kind=row["kind"],
            classifier=row["classifier"], label_col=row["label_col"],
            feature_cols=tuple(row["feature_cols"]), max_depth=tuple(row["max_depth"]),
            num_trees=tuple(row["num_trees"]) if row["num_trees"] is not None else None,
            max_bins=int(row["max_bins"]),
            num_folds=int(row["num_folds"]) if row["num_folds"] is not None else None,
            parallelism=int(row["parallelism"]), metric=row["metric"], seed=int(row["seed"]))


def load_setup(setups: DataFrame, setup_id: int) -> Setup:
    """One setup row of a setups table (a small configuration table)."""
    rows = setups.filter(F.col("setup_id") == setup_id).limit(2).collect()
    if len(rows) != 1:
        raise SetupError(f"expected one setup with id {setup_id}, found {len(rows)}")
    return Setup.from_row(rows[0])


def schema_columns(spark: SparkSession, schema: StructType) -> DataFrame:
    """The columns of a table schema as rows: ``column_lc, column, numeric``.

    Bounded by the schema width, so it is safe to broadcast.
    """
    rows = [(f.name.lower(), f.name, is_numeric(f.dataType)) for f in schema.fields]
    return literal_frame(spark, rows, "column_lc string, column string, numeric boolean")


def check_setups(setups: DataFrame, schema: StructType) -> DataFrame:
    """One row per setup: ``setup_id, ok, reason``.

    Reasons, first that applies: ``missing_feature`` (a feature that no
    column has, ignoring case), ``bad_label`` (the label names no numeric
    column, ignoring case), ``bad_folds`` (a cross-validator with fewer than
    2 folds or none).
    """
    cols = F.broadcast(schema_columns(setups.sparkSession, schema))
    features = setups.select("setup_id", F.explode("feature_cols").alias("feature"))
    missing = (features.join(cols, F.lower(F.col("feature")) == F.col("column_lc"), "left_anti")
               .select("setup_id").distinct().withColumn("missing", F.lit(True)))
    numeric = cols.filter("numeric").select("column_lc")
    labels = (setups.select("setup_id", F.lower("label_col").alias("label_lc"))
              .join(numeric, F.col("label_lc") == F.col("column_lc"), "left_semi")
              .select("setup_id").withColumn("label_ok", F.lit(True)))
    checked = setups.join(missing, "setup_id", "left").join(labels, "setup_id", "left")
    bad_folds = (F.col("kind") == "cross-validator") & (
        F.col("num_folds").isNull() | (F.col("num_folds") < 2))
    reason = (F.when(F.col("missing").isNotNull(), F.lit("missing_feature"))
              .when(F.col("label_ok").isNull(), F.lit("bad_label"))
              .when(bad_folds, F.lit("bad_folds")))
    return checked.select(F.col("setup_id").cast("int").alias("setup_id"),
                          reason.isNull().alias("ok"), reason.alias("reason"))


def resolve_columns(setup: Setup, schema: StructType) -> tuple[str, list[str]]:
    """The stored names of a setup's label and features, matched ignoring case.

    Raises ``SetupError`` before any fitting for a missing feature, a label
    that names no numeric column, or a cross-validator with fewer than 2 folds.
    """
    by_lower = {f.name.lower(): f for f in schema.fields}
    missing = [c for c in setup.feature_cols if c.lower() not in by_lower]
    if missing:
        raise SetupError(f"setup {setup.setup_id}: missing feature columns {missing}")
    label = by_lower.get(setup.label_col.lower())
    if label is None or not is_numeric(label.dataType):
        raise SetupError(f"setup {setup.setup_id}: label {setup.label_col!r} is no numeric column")
    if setup.kind == "cross-validator" and (setup.num_folds is None or setup.num_folds < 2):
        raise SetupError(f"setup {setup.setup_id}: cross-validation needs at least 2 folds")
    return label.name, [by_lower[c.lower()].name for c in setup.feature_cols]
