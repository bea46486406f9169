"""Session settings and the shared working folder.

Jobs that must cut lineage, keep streaming progress or stage intermediate
tables write under the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting points at shared storage and is read from the session;
only when it is unset (a laptop or a test run) is a fresh local folder made.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Per-store product tables cut at 3,000
# rows, so the window group limit must reach that far to run map-side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "bazaarlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    For large inputs also set ``spark.sql.shuffle.partitions`` to about the
    shuffled bytes divided by 256 MB (adaptive execution coalesces small
    partitions back, so erring high is cheap).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh local one only if unset and Spark runs in one process.

    On a cluster each executor would write to its own disk, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="bazaarlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared checkpoint folder; ``unique`` adds a run id."""
    pieces = [checkpoint_root(spark), "bazaarlens", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def _stage_path(spark: SparkSession, name: str) -> str:
    path = work_path(spark, "stage", name, unique=True)
    staged = _STAGED.get()
    if staged is not None:
        staged.append(path)
    return path


def stage(df: DataFrame, spark: SparkSession, name: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Used where several outputs come from one input: the input is computed
    once, survives executor loss, and later stages start from the files
    rather than from the whole lineage.  Inside ``temporary_stages`` the files
    are removed at the end of the block.  ``codec`` compresses them in another
    way than the session does, which pays for long texts.
    """
    path = _stage_path(spark, name)
    writer = df.write.mode("overwrite")
    (writer.option("compression", codec) if codec else writer).parquet(path)
    return spark.read.parquet(path)


def stage_by_key(df: DataFrame, spark: SparkSession, name: str, key: str, buckets: int) -> DataFrame:
    """Like ``stage``, with the rows dealt to ``buckets`` by ``key``, so that joins on it don't shuffle them again.

    The table's entry in the catalog only serves to read the buckets and goes at once; the files stay.
    """
    path = _stage_path(spark, name)
    table = f"staged_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(table)
    staged = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return staged


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove what is staged in the block when the block ends, also after an error.

    For jobs whose results are written by then.  Only folders that ``stage``
    made in this very block are removed, so other running jobs lose nothing.
    """
    staged: list[str] = []
    token = _STAGED.set(staged)
    try:
        yield
    finally:
        _STAGED.reset(token)
        for path in staged:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python inside tasks (``mapInPandas``) refer to functions of
    this package; workers import them by name.  When the package is not
    installed on the workers, a zip of it is added with ``addPyFile``, which
    Spark distributes to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="bazaarlens-package-")
    archive = shutil.make_archive(os.path.join(folder, "bazaarlens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="bazaarlens")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
