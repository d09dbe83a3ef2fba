"""Session settings and the shared working folder.

Jobs that write tables, models or stream state put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is read from the running
session; only a local session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Malformed-row detection of the CSV reader must not depend on which
    # columns a query happens to read.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    # Streaming aggregation state (one row per listing or per day) kept off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lodgeframe", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the library relies on (UTC above all)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). A local session with neither gets a new temporary
    folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="lodgeframe-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return f"{checkpoint_root(spark)}/lodgeframe/{name}-{uuid.uuid4().hex[:12]}"


def unique_table_name(prefix: str) -> str:
    """A table name not used before, for jobs that build a table from scratch."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
