"""Session factory and the shared work folder.

Jobs that save models, stream checkpoints or staged tables write them under
one shared folder. On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir`` (or ``spark.flowlens.workspace``); it must be visible to
every executor, so a machine-local temporary folder is never chosen here.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from flowlens import __version__

WORKSPACE_CONF = "spark.flowlens.workspace"


def build_session(app_name: str = "flowlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, Arrow for pandas transfers and the web UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Metric jobs checkpoint small aggregates; drop them once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for models, checkpoints and staged tables.

    Taken from ``spark.flowlens.workspace`` if set, else from the checkpoint folder
    the cluster names. Raises when neither is set, rather than guessing a
    local path.
    """
    path = spark.conf.get(WORKSPACE_CONF, None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or spark.flowlens.workspace")
    return path.rstrip("/")


def data_tag(data_dir: str) -> str:
    """A short stable tag for an input folder, used to keep per-input artefacts apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, scoped by library version.

    Saved models, stream checkpoints and staged tables of one version are
    never resumed or reused by another.
    """
    return "/".join([workspace(spark), "flowlens", __version__, *parts])


def checkpoint_ready(spark: SparkSession) -> bool:
    """Whether reliable checkpoints can be written.

    Applies ``spark.checkpoint.dir`` from the session's settings when the
    context has not taken it up yet; never invents a folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return True
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return True
    return False


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Written to the session's checkpoint folder (shared, reliable storage), so
    everything derived from it reads it there instead of recomputing it, and
    a lost executor does not send the job back to the input scan. Without a
    checkpoint folder the rows are kept persisted instead (same single
    computation, recomputed from lineage only if cached blocks are lost).
    """
    if checkpoint_ready(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def is_missing_path(exc: BaseException) -> bool:
    """Whether ``exc`` is Spark reporting that a path does not exist."""
    condition = getattr(exc, "getCondition", None)
    return isinstance(exc, AnalysisException) and condition is not None \
        and condition() == "PATH_NOT_FOUND"
