"""Tables whose rows belong to products or stores, which are replaced one by one.

A table is a base, holding the rows of all entities, and numbered change sets
after it.  A change set holds the new rows of some entities and a marker row
for each, so that an entity without rows any more loses its old ones.  Writing
one touches no other entity's files, and writing it again replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.sources.storage import committed_versions, partition_values, write_snapshot
from bazaarlens.streaming.changelog import write_changes


def write_change_set(rows: DataFrame, changed: DataFrame, key: str, table_dir: str, number: int) -> None:
    """Write the new rows of the entities listed in ``changed`` (column ``key``) as change set ``number``."""
    marks = changed.select(*[F.col(key) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema])
    marked = rows.withColumn("is_mark", F.lit(False)).unionByName(marks.withColumn("is_mark", F.lit(True)))
    write_changes(marked, table_dir, number)


def write_base(rows: DataFrame, table_dir: str, number: int) -> None:
    """Write all rows as the base that change sets after ``number`` build on; a complete one is kept as it is."""
    write_snapshot(rows, f"{table_dir}_base", version=number)


def last_change(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest base or change set; None when there is neither."""
    return max([*committed_versions(spark, f"{table_dir}_base"), *partition_values(spark, table_dir, "batch_id")], default=None)


def changed_after(spark: SparkSession, table_dir: str, key: str, number: int) -> DataFrame:
    """The entities (``key`` and the ``batch_id`` of their last change) that change sets after ``number`` mark."""
    changes = spark.read.parquet(table_dir).where(F.col("is_mark") & (F.col("batch_id") > number))
    return changes.groupBy(key).agg(F.max("batch_id").alias("batch_id"))


def read_entities(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """The current rows: each entity's from the last change set that marks it, others from the base."""
    bases = committed_versions(spark, f"{table_dir}_base")
    base = spark.read.parquet(f"{table_dir}_base/v={bases[-1]:08d}") if bases else None
    if not partition_values(spark, table_dir, "batch_id"):
        return base
    last = changed_after(spark, table_dir, key, bases[-1] if bases else -1)
    current = spark.read.parquet(table_dir).where("NOT is_mark").join(last, [key, "batch_id"], "left_semi").drop("batch_id", "is_mark")
    return current if base is None else base.join(last, key, "left_anti").unionByName(current)
