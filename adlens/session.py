"""Spark session settings and the shared folders jobs write through.

Jobs never pick a machine-local folder on a cluster: lineage is cut with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``, and scratch outputs of convenience entry points go
under ``spark.adlens.work.dir`` (or, failing that, under the checkpoint
folder). Only a local-mode session with neither setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.adlens.work.dir"

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# and shuffle partition counts from runtime sizes, splits skewed join
# partitions, and broadcasts a join side only once its measured size is below
# the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.ui.enabled": "false",
    # Wide log rows make generated methods larger than the JVM's default
    # compile limit; without this they run in the bytecode interpreter.
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    # Remove a checkpoint's files once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "adlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering ``spark.checkpoint.dir`` when needed.

    A local session with no setting gets a new temporary folder; a cluster
    session with no setting is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="adlens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """The shared folder under which convenience entry points write their outputs."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return _strip_slash(configured)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if base:
        return _strip_slash(base) + "/adlens-work"
    if not _is_local(spark):
        raise RuntimeError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    path = tempfile.mkdtemp(prefix="adlens-work-")
    spark.conf.set(WORK_DIR_CONF, path)
    return path


# Folders and tables that this process made for results; nothing else is ever removed.
_scratch_paths: list[str] = []
_scratch_tables: list[str] = []


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing output path under :func:`work_dir`, there until :func:`clean_up`."""
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _scratch_paths.append(path)
    return path


def fresh_table(label: str) -> str:
    """A new table name, whose table is there until :func:`clean_up`."""
    table = f"{label}_{uuid.uuid4().hex[:12]}"
    _scratch_tables.append(table)
    return table


def clean_up(spark: SparkSession) -> None:
    """Remove the folders and tables that queries of this process wrote their results to.

    Call it when no DataFrame that reads them is needed any more.
    """
    while _scratch_tables:
        spark.sql(f"DROP TABLE IF EXISTS {_scratch_tables.pop()}")
    while _scratch_paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(_scratch_paths.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
