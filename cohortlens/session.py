"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every cohortlens job relies on: naive timestamps are compared in
# UTC, adaptive execution re-plans joins and coalesces small shuffles, and
# skewed shuffle partitions are split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# A shuffle of so many rows gets a partition, and small partitions are joined up to this size.
PARTITION_ROWS = 250_000
PARTITION_SIZE = "32m"


def build_session(app_name: str = "cohortlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Return a session configured with :data:`DEFAULT_CONF`.

    ``master`` is left to the launcher (spark-submit) when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh private folder, so
    that tests and single-machine runs work; a cluster session without it is
    an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(f"{configured.rstrip('/')}/rdd")
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by "
            "the whole cluster")
    folder = tempfile.mkdtemp(prefix="cohortlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def job_folder(spark: SparkSession, name: str) -> str:
    """A named sub-folder of :func:`work_root` for one job's outputs."""
    return f"{work_root(spark)}/{name}"


def input_key(base_dir: str) -> str:
    """A short stable name for an input folder, to keep per-input state apart."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Give the shuffles of queries run inside a number of partitions that fits ``rows``.

    With a fixed number, the rows that a task sorts in memory grow with the
    input. The session's own number is the least.
    """
    count, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: spark.conf.get(key) for key in (count, size)}
    needed = -(-rows // PARTITION_ROWS)
    if needed > int(before[count]):
        spark.conf.set(count, str(needed))
        spark.conf.set(size, PARTITION_SIZE)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
