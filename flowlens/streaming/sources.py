"""Flow files read as streams under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlens.functions import codecs


def split_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A folder and an optional file-name filter for ``path``.

    A file stream reads folders; a single file is read as its folder
    filtered to that file's name. The file system says which of the two a
    path is, as table folders may have a suffix as well.
    """
    path = path.rstrip("/")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(place) and store.getFileStatus(place).isFile():
        folder, _, name = path.rpartition("/")
        return folder or "/", name
    return path, None


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files (a folder, or one file) as a stream under ``schema``."""
    folder, name = split_path(spark, path)
    reader = spark.readStream.schema(codecs.nullable(schema))
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_csv(spark: SparkSession, folder: str, schema: StructType,
               null_marker: str | None = codecs.NULL_MARKER, header: bool = False,
               suffix: str = ".csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's CSV files (chosen by suffix) as a stream under ``schema``.

    Fields bind by position; with ``header`` the first line of each file
    is skipped. Parsing follows the message decoder: permissive, UTC.
    """
    reader = (spark.readStream.schema(codecs.nullable(schema))
              .options(**codecs.csv_options(null_marker))
              .option("header", str(header).lower())
              .option("multiLine", "true")  # quoted fields may hold line breaks
              .option("pathGlobFilter", f"*{suffix}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def limit_stream(stream: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows in total across micro-batches; ``n <= 0`` keeps all."""
    return stream.limit(n) if n > 0 else stream
