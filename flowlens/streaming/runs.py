"""Which earlier run a stream may go on with.

A checkpoint only remembers what was read, not what it was. Going on after the
topic's files were replaced would return results of the old ones. Each run
therefore keeps a list of the files it knows, beside its checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from flowlens.session import is_missing_path
from flowlens.sources.topics import FileTopic

_FILES = "name string, size bigint, modified bigint"


def _known_files(spark: SparkSession, run: str) -> dict[str, tuple[int, int]] | None:
    """The files that a run has met; None if there was no such run."""
    try:
        return {row.name: (row.size, row.modified) for row in spark.read.schema(_FILES).parquet(
            f"{run}/files").toLocalIterator()}
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        return None


def current_run(spark: SparkSession, root: str, topic: FileTopic) -> str:
    """The folder under ``root`` for a stream over ``topic``.

    This is the last run's folder, if all files that it knows are unchanged;
    more files may have come. Otherwise it is a new folder, so everything is
    read anew.
    """
    files = topic.segments(spark)
    number, known = 0, _known_files(spark, f"{root}/run-0")
    while known is not None and (later := _known_files(spark, f"{root}/run-{number + 1}")) is not None:
        number, known = number + 1, later
    if known is not None and any(files.get(name) != state for name, state in known.items()):
        number, known = number + 1, None
    run = f"{root}/run-{number}"
    if known != files:
        rows = [(name, *state) for name, state in sorted(files.items())]
        spark.createDataFrame(rows, _FILES).coalesce(1).write.mode("overwrite").parquet(f"{run}/files")
    return run
