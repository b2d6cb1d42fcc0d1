"""Batch scans of flow files: stored schema, declared schema, or by suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaConflictError(ValueError):
    """A declared field whose type differs from the stored column of that name."""


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in its footers."""
    return spark.read.parquet(path)


def check_declared(declared: StructType, stored: StructType) -> None:
    """Fail when a declared field's type conflicts with the stored column.

    Declared fields the files lack are allowed (they read as null), and
    stored columns the document leaves out are dropped.
    """
    stored_types = {f.name: f.dataType for f in stored.fields}
    conflicts = [f"{f.name}: declared {f.dataType.simpleString()}, "
                 f"stored {stored_types[f.name].simpleString()}"
                 for f in declared.fields
                 if f.name in stored_types and stored_types[f.name] != f.dataType]
    if conflicts:
        raise SchemaConflictError("declared schema conflicts with the data: " + "; ".join(conflicts))


def scan_with_schema(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet under a declared schema, after checking it against the footers.

    Output columns are the declared fields in declared order; declared but
    absent columns are null; undeclared columns are not read at all.
    Required flags do not filter a batch read.
    """
    check_declared(declared, spark.read.parquet(path).schema)
    return spark.read.schema(declared).parquet(path)


def scan_by_extension(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Read a ``.csv`` file (header row, inferred types) or a ``.parquet`` file.

    Inferring CSV types reads the data once before the scan; on large inputs
    ``sampling_ratio`` below 1 infers them from a share of the rows.
    """
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        return spark.read.csv(path, header=True, inferSchema=True, samplingRatio=sampling_ratio)
    if lowered.endswith(".parquet"):
        return spark.read.parquet(path)
    raise ValueError(f"unsupported file type: {path} (expected .csv or .parquet)")
