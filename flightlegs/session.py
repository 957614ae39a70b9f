"""Session settings and shared folders used by the jobs.

The jobs rely on three session settings:

* ``spark.sql.session.timeZone=UTC``: UTC dates and local-date arithmetic are
  computed with ``to_date`` on shifted instants, which is only right in UTC.
* ``spark.sql.variant.allowDuplicateKeys=true``: a JSON object with a repeated
  key keeps the last value, as ordinary JSON readers do, instead of failing.
* ``spark.sql.parquet.outputTimestampType=TIMESTAMP_MICROS``: row-group
  statistics on timestamps are only written for this encoding, so range reads
  can skip data.

Unless the session says otherwise, a task reads at most 16 MB of files
(``spark.sql.files.maxPartitionBytes``). The facts take 10 to 30 times as much
memory as in Parquet, and a task that groups or sorts what it reads holds all of it.

Outputs of the jobs go below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). A folder of our own is only created when the
session names none, which is the case for local runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
SPLIT_SIZE = ("spark.sql.files.maxPartitionBytes", "16m")
SMALL_FILES = {
    "spark.sql.files.openCostInBytes": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job depends on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(SPLIT_SIZE[0], None) is None:
        spark.conf.set(*SPLIT_SIZE)
    checkpoint_folder(spark)
    return spark


@contextmanager
def many_small_files(spark: SparkSession):
    """Within this block a task lists many folders and reads many small files.

    By default Spark starts a task per folder, and counts every file as 4 MB
    more than it holds, so that a task reads a handful of them.
    """
    before = {key: spark.conf.get(key, None) for key in SMALL_FILES}
    for key, value in SMALL_FILES.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _spark_context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local
    session gets a fresh folder; on a cluster that would be a disk that other
    machines can't see, so the setting is required there.
    """
    sc = _spark_context(spark)
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="flightlegs-checkpoints-")
    if sc is not None:
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the shared folder for one job run."""
    base = checkpoint_folder(spark)
    path = f"{base.rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def remove_folder_we_made(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run.

    Uses the Hadoop file system of the path, so it works on any storage the
    cluster can write to. Never call it on a path received from a caller.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)
