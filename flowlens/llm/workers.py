"""Run Arrow functions of this package on executors that don't have it installed."""

from __future__ import annotations

import os
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import flowlens

_shipped: set[str] = set()


def ship_package(context: SparkContext) -> None:
    """Send the package's source to all executors, once per Spark application."""
    if context.applicationId in _shipped:
        return
    root = Path(flowlens.__file__).parent
    folder = Path(SparkFiles.getRootDirectory()) / "package"
    folder.mkdir(exist_ok=True)
    archive = folder / f"{root.name}.zip"
    with zipfile.ZipFile(archive, "w") as bundle:
        for source in sorted(root.rglob("*.py")):
            bundle.write(source, os.path.join(root.name, source.relative_to(root)))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def _returning_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; what Arrow keeps of those before goes back to the system."""
    pool = pa.default_memory_pool()
    for batch in batches:
        yield batch
        del batch
        pool.release_unused()


def map_batches(df: DataFrame,
                function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors.

    Workers live on between tasks, so they don't hold on to memory that the
    function no longer uses.
    """
    ship_package(df.sparkSession.sparkContext)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(_returning_memory(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
