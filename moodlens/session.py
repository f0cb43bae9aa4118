"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "moodlens", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Time zone is pinned to UTC, adaptive execution is on (coalescing and skew
    splitting), file splits and post-shuffle partitions aim at 128 MB, and the
    web UI stays off. On a cluster, set `shuffle_partitions` to about the
    shuffled bytes / 128 MB of the largest job; adaptive execution coalesces
    the partitions that turn out small.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.files.maxPartitionBytes", "128m")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by spark.checkpoint.dir.

    Jobs write their outputs, snapshots and stream checkpoints below it, so a
    lost executor never takes state with it. On a cluster the setting must be
    given; only a local-mode session without it gets a fresh temporary folder
    (there every executor shares the one machine).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile
        root = tempfile.mkdtemp(prefix="moodlens-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/moodlens/{job}/run-{uuid.uuid4().hex[:12]}"
