"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder jobs use to cut lineage or stage intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(shuffle_partitions: int = 8, cores: str = "*") -> SparkSession:
    """A local SparkSession with the settings the jobs expect.

    UTC session time zone, AQE with partition coalescing and skew handling,
    no web UI.  A checkpoint folder is set only when none is configured.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sessionspark")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="sessionspark-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "work", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and continue from there.

    Used where several jobs read one intermediate result (a model fit makes
    several passes over the training targets), so the raw bars are not read
    again for each pass and a lost executor does not recompute the lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
