"""Session helpers: the reliable checkpoint folder and a session for command-line runs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    """Raised on a cluster whose session names no ``spark.checkpoint.dir``."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is
    used as it is.  Only a local-mode session without one gets a fresh folder
    of its own; on a cluster a missing setting is an error, because lineage
    must be cut in storage that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="doctally-checkpoint-"))
        return sc.getCheckpointDir()
    raise CheckpointDirMissing("set spark.checkpoint.dir to a folder shared by the cluster")


def stable(df: DataFrame) -> DataFrame:
    """``df`` materialised in the reliable checkpoint folder, with its lineage cut.

    Used where two passes over the same rows must see the same partitions, in
    the same order, even if an executor is lost between them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app: str = "doctally", cores: str = "*") -> SparkSession:
    """A local session for command-line runs, with adaptive execution and UTC time."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
