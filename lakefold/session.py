"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are read and written as
# UTC wall-clock time, and AQE re-plans joins, coalesces small shuffle
# partitions and splits skewed ones at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Of repeated keys in a JSON object the last one counts, as in most parsers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Tables of file groups have thousands of folders. By default each is listed by a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# How much one task reads. Unpacked and sorted, shuffled data takes up to twenty times its size in
# memory and files up to fifteen times, so tasks get less than Spark's 64 and 128 MB unless the
# session says otherwise. The cost of opening a file is a quarter of Spark's too, which leaves as
# many small files to a task.
ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
TASK_READS = {
    ADVISORY: "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(master: str = "local[*]", app: str = "lakefold",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the session settings the jobs depend on."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    for key, value in TASK_READS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system every executor can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then registered as the checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lakefold-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/lakefold/{name}-{uuid.uuid4().hex[:12]}"
