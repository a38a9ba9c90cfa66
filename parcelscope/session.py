"""Session settings and shared working folders.

Jobs write intermediate tables (the clean table, the split, stream state) below a
shared folder so that lineage can be cut and lost executors do not force a recompute
from the sources. That folder is the cluster's ``spark.checkpoint.dir``; a caller may
pass another one explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on: adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (ids seen, running aggregates) lives in RocksDB on local disk with
    # its snapshots in the checkpoint, not on the JVM heap: exact deduplication keeps
    # every id, and that state grows with the stream.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime options above on an existing session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (session conf or SparkContext). Where that is
    unset, a folder below the warehouse (``spark.sql.warehouse.dir``), which a cluster
    keeps on shared storage, is used instead; never a machine-local temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = join_path(spark.conf.get("spark.sql.warehouse.dir"), "_parcelscope_work")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a target, using ``spark.checkpoint.dir``."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for one run of job ``name`` below ``base`` or the shared folder."""
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/parcelscope/{name}/{uuid.uuid4().hex}"


def join_path(*parts: str) -> str:
    """Join path parts with ``/`` whether they are local paths or URIs."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists. A path without a scheme is on Spark's default file system,
    as it is for Spark's readers and writers."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the tables below ``folder`` that Spark has finished writing, sorted."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(join_path(folder, "*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])
