"""Session helpers: a tuned local session for tests and the shared checkpoint root."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "planar") -> SparkSession:
    """A session with the settings these jobs are designed around.

    AQE stays on so that shuffle partitions coalesce and skewed join partitions
    are split at run time; the session time zone is UTC because landing times
    are stored in UTC.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and stored tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without either gets a fresh temporary folder, which is then
    recorded as the session's checkpoint dir; a cluster session must name one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="planar-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{kind}-{uuid.uuid4().hex}"


def stored(spark: SparkSession, df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    What follows starts from files that all executors share, knows their size, and
    does not repeat the work behind them.
    """
    folder = fresh_folder(spark, kind)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def table_path(tables_dir: str, name: str) -> str:
    """Location of one raw table (a parquet file or folder) inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir else f"{tables_dir.rstrip('/')}/{name}.parquet"


def write_small_text(spark: SparkSession, folder: str, lines: list[str]) -> None:
    """Write a few driver-side lines as ``folder/part-00000`` plus a ``_SUCCESS`` marker.

    For results of a handful of rows (k-means centres) that already sit on the
    driver: the file is written under a temporary name and renamed, so a reader
    never sees a partial part file, and ``_SUCCESS`` marks the folder complete.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    target = Path(folder)
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        fs.delete(target, True)
    fs.mkdirs(target)
    tmp = Path(folder + "/_part-00000.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray("".join(line + "\n" for line in lines).encode("utf-8")))
    finally:
        out.close()
    fs.rename(tmp, Path(folder + "/part-00000"))
    fs.create(Path(folder + "/_SUCCESS"), True).close()
