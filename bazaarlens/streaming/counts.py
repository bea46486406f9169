"""Streaming month counts of product and seller reviews, late rows included.

Flattened review rows stream in, and a slot that arrives twice counts once,
however late.  Each micro-batch

1. writes the slots that it brings to a log, in one row per page and month
   with a bit for each position;
2. joins the bits of all batches for the products or stores that it brings,
   and writes their counts to a keyed changelog, whose latest row per key is
   the current table.

A bit that is set twice is still one bit, so a replayed batch, which overwrites
its own folders, changes nothing.  Every ``compact_every`` batches the log is
joined into one table, and later batches read that and what came after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarlens.functions.calendar import DEFAULT_TZ, epoch_ms_to_local_date, month_name, review_date
from bazaarlens.sources.storage import committed_versions, partition_values, write_snapshot
from bazaarlens.streaming.changelog import read_current, write_changes

DEFAULT_COMPACT_EVERY = 10


def _slot_bits(rows: DataFrame, key: str, month: Column) -> DataFrame:
    """The slots of ``rows`` that have a month: a bit for each of 64 neighbouring positions of a page."""
    bit = F.expr("shiftleft(1L, coalesce(pos & 63, 0))")
    return (rows.select(key, "page", F.shiftright("pos", 6).alias("block"), month.alias("month"), bit.alias("bits"))
                .where(F.col("month").isNotNull()))


def _joined(bits: DataFrame, key: str) -> DataFrame:
    return bits.groupBy(key, "page", "block", "month").agg(F.bit_or("bits").alias("bits"))


def _logged(spark: SparkSession, out_dir: str) -> DataFrame:
    """The slots of all batches so far."""
    log, bases = spark.read.parquet(f"{out_dir}/slots"), committed_versions(spark, f"{out_dir}/slots_base")
    if not bases:
        return log.drop("batch_id")
    base = spark.read.parquet(f"{out_dir}/slots_base/v={bases[-1]:08d}")
    return base.unionByName(log.where(F.col("batch_id") > bases[-1]).drop("batch_id"))


def _start(slots: DataFrame, key: str, out_dir: str, checkpoint_dir: str, available_now: bool, compact_every: int) -> StreamingQuery:
    out_dir = out_dir.rstrip("/")

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_changes(_joined(batch, key), f"{out_dir}/slots", batch_id)
        if batch_id not in partition_values(spark, f"{out_dir}/slots", "batch_id"):
            return
        came = spark.read.parquet(f"{out_dir}/slots").where(F.col("batch_id") == batch_id).select(F.col(key).alias("_came")).distinct()
        logged = _logged(spark, out_dir)
        changed = logged.join(came, F.col(key).eqNullSafe(F.col("_came")), "left_semi")
        counts = _joined(changed, key).groupBy(key, "month").agg(F.sum(F.bit_count("bits")).alias("review_count"))
        write_changes(counts, f"{out_dir}/counts", batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            write_snapshot(_joined(logged, key), f"{out_dir}/slots_base", version=batch_id)

    writer = slots.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_product_month_counts(spark: SparkSession, source_dir: str, schema, out_dir: str,
                               checkpoint_dir: str, max_files_per_trigger: int | None = None,
                               available_now: bool = False,
                               compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Stream flattened product review rows into per-product month counts."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir).select("product_id", "page", "pos", "comment_date")
    slots = _slot_bits(rows, "product_id", F.month(review_date("comment_date")))
    return _start(slots, "product_id", out_dir, checkpoint_dir, available_now, compact_every)


def start_seller_month_counts(spark: SparkSession, source_dir: str, schema, out_dir: str,
                              checkpoint_dir: str, tz: str = DEFAULT_TZ,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = False,
                              compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Stream flattened seller review rows into per-store month counts (local dates)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir).select("store_id", "page", "pos", "creation_ms")
    slots = _slot_bits(rows, "store_id", F.month(epoch_ms_to_local_date("creation_ms", tz)))
    return _start(slots, "store_id", out_dir, checkpoint_dir, available_now, compact_every)


def read_month_counts(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """The current month counts with Turkish month names."""
    current = read_current(spark, f"{out_dir.rstrip('/')}/counts", [key, "month"])
    if current is None:
        return spark.createDataFrame([], f"{key} string, month int, month_name string, review_count long")
    return current.select(key, "month", month_name("month").alias("month_name"), "review_count")
