"""Session-level helpers: where jobs keep their tables and checkpoints."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    On a cluster this folder is set by the deployment and is visible to every
    executor; when it is unset there, this raises. Only a local-mode session
    (tests) gets a fresh folder made and registered for it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "feedlens keeps its tables and checkpoints there"
        )
    local = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def table_location(spark: SparkSession, source_dir: str, name: str) -> str:
    """Default location of a job's output table for one event store.

    Tables sit in the shared folder under a key derived from the source path, so
    jobs over different event stores never mix their partitions or progress.
    """
    # Only a local path depends on the working directory.
    place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/feedlens-tables/{key}/{name}"


def reliable_checkpoint(df):
    """Cut a long lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
