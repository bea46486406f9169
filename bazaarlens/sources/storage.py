"""Files on the cluster file system: existence checks and versioned snapshots.

A snapshot table is a folder of versions ``v=00000001``, ``v=00000002`` ...
Each version is written by one Spark job, whose commit leaves ``_SUCCESS``
behind; readers take the newest committed version.  A failed or running
write is never visible, so a table is replaced only once its new version is
complete, and a rerun simply adds an identical version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers of a snapshot table whose write job committed."""
    fs, hpath = _fs_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                versions.append(int(name[2:]))
    return sorted(versions)


def split_by_key(df: DataFrame, key: str, distinct: bool = False) -> DataFrame:
    """Files that each hold a range of keys; a hot key spans several by page and position.

    With ``distinct``, equal rows count once; they meet in one range, so this takes no shuffle of its own.
    """
    split = df.repartitionByRange(key, "page", "pos")
    return (split.distinct() if distinct else split).sortWithinPartitions(key, "page", "pos")


def next_version(spark: SparkSession, table_dir: str) -> str:
    """Path of a version after all that exist, complete or not."""
    fs, hpath = _fs_path(spark, table_dir)
    taken = []
    if fs.exists(hpath):
        taken = [int(s.getPath().getName()[2:]) for s in fs.listStatus(hpath)
                 if s.getPath().getName().startswith("v=")]
    return f"{table_dir.rstrip('/')}/v={max(taken, default=0) + 1:08d}"


def commit_version(spark: SparkSession, path: str) -> None:
    """Mark a version that several jobs wrote as complete."""
    fs, done = _fs_path(spark, f"{path}/_SUCCESS")
    fs.create(done, True).close()


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``."""
    fs, hpath = _fs_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_snapshot(df: DataFrame, table_dir: str, fmt: str = "parquet", version: int | None = None) -> str:
    """Write ``df`` as the next version of a snapshot table and return its path.

    With ``version`` the number is given by the caller: a complete version of
    that number stays as it is, and one left behind by a failed write is
    written anew.
    """
    spark = df.sparkSession
    if version is not None:
        path = f"{table_dir.rstrip('/')}/v={version:08d}"
        if version not in committed_versions(spark, table_dir):
            df.write.format(fmt).mode("overwrite").save(path)
        return path
    path = next_version(spark, table_dir)
    df.write.format(fmt).mode("errorifexists").save(path)
    return path


def read_snapshot(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of a snapshot table, or None when there is none."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.format(fmt).load(f"{table_dir.rstrip('/')}/v={versions[-1]:08d}")


def partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Integer values of the ``column=<n>`` sub-folders of ``folder`` (none when it is absent).

    With dynamic partition overwrite a partition folder appears only when its
    job commits, so every listed value is complete.
    """
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return sorted(int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(hpath)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))
