"""Session settings, table loading and job work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Event times are UTC throughout: text parsing, formatting and calendar parts
# (year, month, day) all follow the session time zone.
UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def use_utc(spark: SparkSession) -> None:
    """Make every time parse and format of this session UTC."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "hazardlake", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False) -> SparkSession:
    """Session with the settings the jobs expect (UTC, AQE, no web UI).

    On a cluster ``master`` stays ``None`` so the submitter decides; the
    shuffle partition count defaults to Spark's own unless given (adaptive
    execution coalesces small shuffle partitions and splits skewed ones at
    run time). ``rocksdb_state`` keeps streaming state (dedup keys, window
    aggregates, alert clocks) in RocksDB on executor disk instead of the JVM
    heap, for state larger than memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return builder.getOrCreate()


# Tables whose rows are events (large, and parsed row by row downstream).
EVENT_TABLES = frozenset({"quake_messages", "fire_messages", "fire_rows", "quake_snapshots"})


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``.

    Event tables are spread over the cluster's cores when the scan alone
    would give fewer splits (see :func:`spread`).
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in EVENT_TABLES else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan yields
    fewer partitions than that (a small file with one row group is one
    split), so that per-row parsing runs on every core.

    A large multi-file input already has more splits than cores and is
    returned unchanged: no extra shuffle at scale.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # A session without RDD access (Spark Connect) keeps the scan as it is.
        return df
    return df.repartition(target) if splits < target else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write files (sinks, stream checkpoints, lineage cuts) put them
    under this folder, which on a cluster must be shared storage that every
    executor and the driver can reach.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs "
            "that write files")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/hazardlake/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and continue
    from the stored copy.

    Used where several branches of a plan read one intermediate, which Spark
    would otherwise recompute per branch. The copy is a reliable checkpoint
    (not executor-local), so the loss of an executor does not lose it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
