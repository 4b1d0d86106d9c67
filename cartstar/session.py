"""Session settings and the shared working folder.

Jobs never pick machine-local folders on their own. Stored tables, streaming
checkpoints and lineage cuts all live under the shared folder the cluster names
in ``spark.checkpoint.dir``. Only a local-mode session without that setting
(tests, a laptop) gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins and coalesces small
# partitions at run time and splits skewed join partitions (one proxy address
# sends a large share of all events).
# Shuffles aim at 128 MB partitions: set spark.sql.shuffle.partitions high
# enough for the largest stage (input size / 128 MB) and AQE coalesces the
# rest. Streaming state (seen event ids, open sale lines) lives in RocksDB,
# on local disk with checkpointed changelogs, so it may exceed memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "cartstar", master: str | None = None,
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset and let spark-submit decide; the
    cluster's own ``spark.checkpoint.dir`` is then used as the shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local session without it gets a new
    private folder, also registered as the checkpoint folder so
    ``DataFrame.checkpoint()`` uses it. A cluster session without it is a
    configuration error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    chosen = spark.conf.get("cartstar.shared.dir", None)
    if chosen:
        return chosen
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share")
    chosen = tempfile.mkdtemp(prefix="cartstar-")
    spark.conf.set("cartstar.shared.dir", chosen)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(chosen + "/rdd-checkpoints")
    return chosen


def warehouse_root(spark: SparkSession) -> str:
    """Where the stored layers live: ``cartstar.warehouse.dir`` if set, else
    a ``warehouse`` folder inside the shared folder."""
    explicit = spark.conf.get("cartstar.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return shared_dir(spark) + "/warehouse"
