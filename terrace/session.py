"""Session setup and the shared working folder.

Jobs that must write intermediate or published tables put scratch data under the folder the
cluster names as its checkpoint directory, so every executor sees it and it survives the loss
of an executor. The folder is read from the session; it is never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the job shapes in this library: adaptive execution re-plans joins and
# coalesces partitions at run time, splits skewed join partitions, all times are UTC,
# checkpoint files of frozen intermediate results are removed once no longer referenced, and
# streaming state (de-duplication keeps every distinct row) lives in RocksDB, off the heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(master: str | None = None, app_name: str = "terrace", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (web UI off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Prefers the directory set on the SparkContext, then the ``spark.checkpoint.dir`` setting.
    Raises when neither is set: writing to a machine-local temporary folder would break on a
    cluster.
    """
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if jsc_dir:
        # The context appends a random sub-folder; its parent is the configured folder.
        return jsc_dir.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: set the context's folder from the setting."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/terrace/{name}-{uuid.uuid4().hex[:12]}"
