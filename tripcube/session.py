"""Session helpers: a local session for tests and tools, and the shared
folder where jobs keep durable state (cubes, ledgers, stream checkpoints).

On a cluster the shared folder is whatever ``spark.checkpoint.dir`` names;
a job never invents a machine-local folder there.  Only when the setting is
absent (a laptop, a test) does :func:`checkpoint_root` create one and set it
on the context so later calls agree.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "tripcube") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    no web UI, UTC session clock (trip timestamps carry no zone anyway)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder: what ``spark.checkpoint.dir``
    names, else the context's own checkpoint folder.  A local session with
    neither gets a private folder, set once on the context so that later
    calls agree; a cluster session must name a shared one."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tripcube-"))
    return context.getCheckpointDir()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root for
    one run of one job (never reused, so two runs never collide)."""
    root = checkpoint_root(spark)
    return _join(root, f"tripcube/{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, rel: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + rel
    return os.path.join(root, rel)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back: later steps read
    finished files, whatever happens to the executors that made them."""
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
