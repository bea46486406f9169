"""Streaming store URL registration, in submission order whatever the arrival order.

The write-once rule only needs two facts per user: the earliest submission
(by ``submitted_at``, then ``submission_id``) with a usable URL, and the
latest submission.  Both are monotone aggregates (``min_by``, ``max_by``),
so they are a streaming aggregation in update mode; repeated or late
submissions change them exactly as the batch rule would.  Each micro-batch
applies the changed users' picks to the base registry and upserts those
registry rows into a keyed changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarlens.streaming.changelog import read_current, write_changes

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless another non-default provider is set."""
    current = spark.conf.get(_PROVIDER_KEY, _DEFAULT_PROVIDER)
    if current == _DEFAULT_PROVIDER:
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


REGISTRY_COLUMNS = ("user_email", "user_login", "store_url", "registered_at", "changed")


def _picks(submissions: DataFrame) -> DataFrame:
    order = F.struct("submitted_at", "submission_id")
    usable = F.col("url").isNotNull() & (F.col("url") != "")
    return (submissions.groupBy("user_email")
            .agg(F.min_by(F.when(usable, F.col("url")), F.when(usable, order)).alias("_first_set"),
                 F.max_by("url", order).alias("_last_url")))


def apply_picks(registry: DataFrame, picks: DataFrame) -> DataFrame:
    """Registry rows of the users in ``picks`` with their URL applied write-once."""
    joined = registry.join(picks, "user_email")
    unset = F.col("store_url").isNull() | (F.col("store_url") == "")
    new_url = F.when(unset, F.coalesce("_first_set", "_last_url")).otherwise(F.col("store_url"))
    return joined.select("user_email", "user_login", new_url.alias("store_url"), "registered_at",
                         (~new_url.eqNullSafe(F.col("store_url"))).alias("changed"))


def start_url_registration(spark: SparkSession, registry: DataFrame, source_dir: str, schema,
                           out_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Stream posted URLs into registry upserts under ``out_dir``."""
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    picks = _picks(reader.parquet(source_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_changes(apply_picks(registry, batch), out_dir, batch_id)

    writer = (picks.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_registry(spark: SparkSession, registry: DataFrame, out_dir: str) -> DataFrame:
    """The current registry: upserted rows over the base registry (unchanged rows as they were)."""
    base = registry.select("user_email", "user_login", "store_url", "registered_at",
                           F.lit(False).alias("changed"))
    current = read_current(spark, out_dir, ["user_email"])
    if current is None:
        return base
    untouched = base.join(current.select("user_email"), "user_email", "left_anti")
    return current.select(*REGISTRY_COLUMNS).unionByName(untouched)
