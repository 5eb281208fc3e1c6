"""Session settings the jobs rely on, and the shared work folder.

Jobs that write state (checkpoints, ledgers, staged tables) keep it under the
folder the cluster names in `spark.checkpoint.dir`, which must be shared
storage visible to every executor. It is read from the session, never
invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC session zone for readable output, adaptive
# execution for runtime partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "changeloom", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (plus `conf`), for command-line runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of a path in whatever store it names, or None if nothing is there; other errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.getFileStatus(place) if store.exists(place) else None


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder, in whatever store it is; none if the folder isn't there."""
    if path_status(spark, path) is None:
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)]


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's state under the cluster's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    return f"{base.rstrip('/')}/changeloom/{purpose}-{uuid.uuid4().hex[:12]}"
