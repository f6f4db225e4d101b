"""Session construction and the shared working folder.

Jobs that must cut lineage (surrogate keys, iterative graph walks) or persist
tables need a folder every executor can reach.  The library never invents one:
it uses the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from runtime sizes
# (broadcasting only sides that measured small) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Partition sizing for large inputs: scans split at 256 MB, and AQE merges
    # or splits shuffle partitions toward 256 MB, so a generous initial
    # spark.sql.shuffle.partitions is coalesced to what the data needs.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``conf`` entries override the defaults; on a cluster leave ``master`` unset
    so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, the same one for every session with the same setting.

    This is ``spark.checkpoint.dir``, or else the folder that was given to
    ``SparkContext.setCheckpointDir`` (Spark adds a random subfolder for each
    session, which is left off).  Raises when neither is set, because a
    machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    configured, current = sc.getConf().get("spark.checkpoint.dir", None), sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/").rpartition("/")[0]
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def work_folder(spark: SparkSession, purpose: str, source_dir: str) -> str:
    """A stable folder under the checkpoint root for one job and one input.

    The same job over the same input always lands in the same folder, so a
    rerun after a stop finds its earlier tables and stream progress.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/starforge/{purpose}/{digest}"
