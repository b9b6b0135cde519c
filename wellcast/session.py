"""Shared-storage locations taken from the Spark session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class MissingSharedFolder(RuntimeError):
    """Raised when a job needs shared storage and the session names none."""


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``).

    Every executor must be able to read it, so jobs write intermediate tables,
    stream checkpoints and bundles below it when the caller gives no path.
    When the setting is unset, a local-mode session (one machine) gets a
    fresh local folder; a cluster session must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise MissingSharedFolder(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wellcast-shared-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return f"{shared_folder(spark)}/wellcast-{purpose}-{uuid.uuid4().hex[:12]}"


def materialized(df, purpose: str, sort_within: tuple[str, ...] = ()):
    """Write ``df`` as a Parquet table in a new shared run folder and read it back.

    The written table cuts the lineage and survives the loss of the
    executors that computed it (unlike a cached or locally checkpointed
    copy), and, unlike an RDD checkpoint, later filters and projections are
    pushed into its scan.  Sorting within files by ``sort_within`` keeps
    row-group statistics narrow, so range filters on those columns skip
    most row groups.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.parquet(path)
    return spark.read.parquet(path)
