"""Session helpers: building a session, locating shared storage, reading input tables.

Large jobs cut their lineage by writing to the folder named by ``spark.checkpoint.dir``.
That folder must be shared storage on a cluster, so the library only invents one when the
setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "martkit.work.dir"

_local_dirs: dict[str, str] = {}


def build_session(app_name: str = "martkit", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and splits skewed
    join partitions. Timestamps are pinned to UTC so date arithmetic never shifts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Read from ``spark.checkpoint.dir``. When unset, local mode gets a fresh temporary
    folder (made once per application); a cluster must configure it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running martkit jobs")
        app = sc.applicationId
        if app not in _local_dirs:
            _local_dirs[app] = tempfile.mkdtemp(prefix="martkit-ckpt-")
        configured = _local_dirs[app]
    current = sc.getCheckpointDir()
    if current is None or not current.startswith(configured.rstrip("/")):
        sc.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession) -> str:
    """Root folder for files and tables the jobs write.

    ``martkit.work.dir`` when set, else a folder inside the checkpoint folder.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/martkit-work"


def dataset_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A stable output folder for one job over one input folder.

    Stable, so that running a job twice over the same input replaces its own output.
    """
    tag = hashlib.sha1(qualified(spark, source_dir).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{tag}/{job}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame reading it.

    Used where a result feeds several later steps, or where an ordering-dependent step
    (partition-local numbering) must see exactly the same rows every time.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and return a frame reading it.

    For many wide rows, which take several times less space than with ``cut_lineage``. Their order
    and partitions are not kept.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Partition folders in which one task keeps a file open; rows of further ones are sorted.
OPEN_FILES = 200
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Within it, ``partitionBy`` writes keep a file open in each folder.

    Otherwise each task sorts its rows by folder, which for many wide rows spills them to disk.
    """
    before = spark.conf.get(_OPEN_FILES_CONF, None)
    spark.conf.set(_OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES_CONF)
        else:
            spark.conf.set(_OPEN_FILES_CONF, before)


def located(spark: SparkSession, path: str) -> tuple:
    """(file system, path), both as Hadoop objects, for a plain path or a URI."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    fs, found = located(spark, path)
    return bool(fs.exists(found))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    fs, found = located(spark, path)
    return bool(fs.exists(found)) and bool(fs.getFileStatus(found).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system: the same text for `/data` and `file:///data`."""
    fs, found = located(spark, path)
    return fs.makeQualified(found).toString()


def path_stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(size, time of the last change) of a file or folder; None if there is none."""
    fs, found = located(spark, path)
    if not fs.exists(found):
        return None
    return fs.getContentSummary(found).getLength(), fs.getFileStatus(found).getModificationTime()
