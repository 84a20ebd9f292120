"""Session settings the jobs rely on, and the shared work folder.

The caller owns the ``SparkSession``. ``build_session`` is a convenience for
scripts and tests; on a cluster, pass the same settings through
``spark-submit --conf`` instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest per-group row limit that Spark may push below a shuffle as a partial
# top-k. The profile keeps the 2,500 newest URLs per keyword, which is above
# Spark's default of 1,000, so without this the cap would only apply after the
# whole (possibly skewed) group had been shuffled.
WINDOW_GROUP_LIMIT = 5000

# Most of a table that a task reads where it holds a row for every mention in memory.
SPLIT_BYTES = 16 << 20

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.windowGroupLimitThreshold": str(WINDOW_GROUP_LIMIT),
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    app_name: str = "newslens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs need, keeping stricter user values.

    Only the per-group limit threshold is raised when it is too low; nothing
    else of the caller's configuration is touched.
    """
    current = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    try:
        too_low = int(current) < WINDOW_GROUP_LIMIT
    except ValueError:
        too_low = True
    if too_low:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(WINDOW_GROUP_LIMIT))


def finely_reading(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` whose tasks read at most ``SPLIT_BYTES`` of a table each."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    return session


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store intermediate tables or cut lineage write below it. On a
    cluster it must be a shared file system (HDFS, object store), so it is
    read from the session and never invented. Only a local-mode session,
    where every task runs on this machine, gets a fresh local folder when
    the setting is missing.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        checkpoint = spark.sparkContext.getCheckpointDir()
        value = checkpoint if checkpoint else None
    if not value and spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="newslens-")
        spark.sparkContext.setCheckpointDir(value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    return value.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared folder once and go on from there."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the shared folder once and go on from there.

    For iterated joins: the table's size is known, while a checkpoint keeps the
    estimate of the plan behind it, which multiplies from round to round.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
