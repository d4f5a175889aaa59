"""Session helpers: building a session and finding shared storage for a job.

Jobs that cut lineage (``DataFrame.checkpoint``) or write results need a folder
that every executor can reach.  On a cluster that is the folder named by the
``spark.checkpoint.dir`` setting; the jobs read it from the session and never
pick a machine-local folder there.  Only a ``local[...]`` session without that
setting gets a private temporary folder, because then the driver is the whole
cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "kinsight", extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UTC, no UI, checkpoints deleted once unused)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints and job outputs, shared by all executors.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a fresh temporary folder is created and registered; on a
    cluster the setting is required.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach (HDFS, S3, ...)")
    folder = tempfile.mkdtemp(prefix="kinsight-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_output_dir(spark: SparkSession, job_name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_dir(spark)}/kinsight-out/{job_name}-{uuid.uuid4().hex[:12]}"
