"""Spark session settings and the shared work folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every clinic job relies on: ANSI arithmetic, UTC wall clock, AQE.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clinicflow", extra: dict | None = None) -> SparkSession:
    """Return a session configured for clinic jobs (local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment to a folder every executor
    can reach; when it is unset there, this raises rather than fall back to a
    machine-local folder. Only a ``local[...]`` session, whose one machine is
    the whole cluster, gets a fresh folder of its own when none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; clinic jobs need a shared folder")
        root = tempfile.mkdtemp(prefix="clinicflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return f"{root}/clinicflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def read_if_written(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. Any other
    storage error is raised: taken for an empty table, it would make a job repeat its work."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df, rebalance: bool = True):
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and
    continue from that table.

    Used where one intermediate result feeds several outputs: each output then reads
    the written rows instead of recomputing the plan, lineage stops here, and a lost
    executor cannot make two outputs disagree. With ``rebalance`` the rows pass through
    a rebalancing shuffle first, so adaptive execution writes evenly sized files (few
    for small results, skewed partitions split).
    """
    spark = df.sparkSession
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/clinicflow-materialized/{uuid.uuid4().hex}"
    if rebalance:
        df = df.hint("rebalance")
    df.write.parquet(path)
    return spark.read.parquet(path)
