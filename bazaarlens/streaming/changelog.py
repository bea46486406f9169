"""A keyed changelog: streaming upserts written per micro-batch, read as a current table.

Each micro-batch writes its changed rows into its own ``batch_id=N`` folder
(overwritten when the batch is replayed after a restart, so a replay never
duplicates anything).  The current table keeps, per key, the row of the
highest batch id, computed with ``max_by`` (partial aggregation, without a
sort if there is a single number to keep).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.sources.storage import path_exists


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch of changed rows; replays of the same batch overwrite it."""
    (changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(path))


def read_current(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame | None:
    """The latest row of every key, or None when nothing was written yet."""
    if not path_exists(spark, path):
        return None
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in set(key) | {"batch_id"}]
    if len(values) == 1:
        return log.groupBy(*key).agg(F.max_by(values[0], "batch_id").alias(values[0]))
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return log.groupBy(*key).agg(latest.alias("_v")).select(*key, *[f"_v.{c}" for c in values])
