"""Session and shared-storage helpers.

Jobs that cut lineage or keep state (checkpoints, stores, saved models,
stream checkpoints) write below the folder named by ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage; only a local-mode session
without the setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "costwise",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh private folder;
    any other session without it is an error, because a machine-local folder
    is not visible to the executors of a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="costwise-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/costwise/{name}/{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a parquet table in the shared checkpoint folder.

    Used where later steps must all see one evaluation of a plan whose row
    placement is decided at run time (range partitioning, sampling), so a
    lost executor re-reads the written table instead of re-sampling.  One
    write job; the read-back scan is columnar and prunes unused columns.
    """
    spark = df.sparkSession
    path = work_dir(spark, "frozen")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of the parquet table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
