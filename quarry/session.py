"""Session helpers: a sensible local session and the shared work folder for lineage cuts."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app_name: str = "quarry", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session tuned for tests and single-machine runs.

    On a cluster, build the session with the cluster's own settings instead; the jobs only
    rely on adaptive execution being on, which is Spark's default.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    fresh folder of its own (and the setting is filled in); a cluster session must name a shared
    folder, because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="quarry-work-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`work_root` for one run of one job."""
    root = work_root(spark)
    return root.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """The lasting folder of one job over one input, under :func:`work_root`.

    A job that keeps state there, such as a stream's checkpoint, goes on from it when it runs again.
    """
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_root(spark).rstrip("/") + f"/{name}-{key}"


def file_status(spark: SparkSession, path: str):
    """What the path's own file system knows of it; None if nothing is there.

    Spark's file system decides, so a path without a scheme means the same here as in a read.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getFileStatus(hadoop_path) if system.exists(hadoop_path) else None


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly into the shared work folder and return the checkpointed frame.

    Meant for small intermediate tables (one row per group) that later steps read several times:
    they are computed once, and a retry after a lost executor restarts from the saved copy.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def single_row(df: DataFrame):
    """The only row of a one-row result, such as a global aggregate, fetched to the driver."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    return rows[0]


BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else ``df`` as it is.

    The table is checkpointed first, so the count is exact and the table is not computed twice.
    Above the bound the join is a shuffle join, where adaptive execution splits skewed keys.
    """
    from pyspark.sql import functions as F

    saved = materialize(df)
    return F.broadcast(saved) if saved.limit(max_rows + 1).count() <= max_rows else saved
