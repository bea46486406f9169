"""Streaming ingestion of saved feed pages into typed review tables.

Pages arrive in any order: late, out of page order, or as newer copies of a
page already seen (a 200 copy may replace an earlier error).  A product's or
store's rows depend on all of its newest page copies, so each micro-batch

1. parses its pages, once and for all, and appends what they hold to a page log
   partitioned by ``bucket`` (a hash of the entity id) and ``batch_id``; a
   replayed batch overwrites its own folder;
2. reads the logged pages of the products or stores in the batch, and of no
   others, and applies the same rules to them as the batch ingest;
3. writes their new rows as a change set of its own, with one marker row per
   product or store, so that one without rows any more loses its old ones.

What earlier batches wrote is never touched.  ``read_ingested`` takes each
entity's rows from the last change set that marks it.  Progress lives in the
streaming checkpoint; a restart replays at most the last batch, whose writes
are idempotent.

Every ``compact_every`` batches the newest page copies of the touched buckets
are written as a snapshot (``upto=<batch>``), and the current rows of all
entities as a new base table, so that readers and later batches don't go
through all earlier ones.  A batch never reads the page snapshot it writes
itself, so a replayed batch rewrites the same snapshot from the same input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaarlens.functions.json import without_fields
from bazaarlens.operators.wanted import keep_wanted
from bazaarlens.session import stage, temporary_stages
from bazaarlens.sources import feeds
from bazaarlens.sources.entities import read_entities, write_base, write_change_set
from bazaarlens.sources.storage import partition_values

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DEFAULT_BUCKETS = 64
DEFAULT_COMPACT_EVERY = 10

def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _any_of(conditions):
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def _with_long(logged: T.StructType, name: str) -> T.StructType:
    """The log's columns with ``name`` in place of the batch number."""
    return T.StructType([f for f in logged if f.name != "batch_id"] + [T.StructField(name, T.LongType())])


def _logged_pages(spark: SparkSession, schema: T.StructType, log_dir: str, snapshot_dir: str, touched: list[int],
                  batch_id: int) -> DataFrame:
    """Pages of the touched buckets: newest earlier snapshot plus the log batches after it."""
    points: dict[int, list[int]] = {}  # buckets by their newest snapshot
    for b in touched:
        earlier = [u for u in partition_values(spark, f"{snapshot_dir}/bucket={b}", "upto") if u < batch_id]
        points.setdefault(max(earlier, default=-1), []).append(b)
    bucket, batch = F.col("bucket"), F.col("batch_id")
    logged = (spark.read.schema(schema).parquet(log_dir)
                   .where(_any_of([bucket.isin(of) & (batch > u) for u, of in points.items()]))
                   .drop("batch_id"))
    if points.keys() == {-1}:
        return logged
    snapshots = (spark.read.schema(_with_long(schema, "upto")).parquet(snapshot_dir)
                      .where(_any_of([bucket.isin(of) & (F.col("upto") == u) for u, of in points.items() if u >= 0]))
                      .drop("upto"))
    return logged.unionByName(snapshots)


def _without_buyers(pages: DataFrame) -> DataFrame:
    return pages.withColumn("body", without_fields("body", "userFullName", "shipmentNumber"))


def _ingest_batch(feed: str, parse: Callable[[DataFrame], DataFrame], job: Callable[[DataFrame], DataFrame], key: str,
                  out_dir: str, buckets: int, compact_every: int):
    log_dir = f"{out_dir}/page_log"
    snapshot_dir = f"{out_dir}/page_snapshots"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # names and shipment numbers of buyers are never written, not even to the log
        pages = (parse(batch.where(F.col("feed") == feed))
                 .withColumn("bucket", _bucket("entity_id", buckets))
                 .withColumn("batch_id", F.lit(batch_id).cast("long")))
        (pages.repartition("bucket").sortWithinPartitions("bucket", "entity_id").write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy("bucket", "batch_id").parquet(log_dir))
        arrived = spark.read.schema(pages.schema).parquet(log_dir).where(F.col("batch_id") == batch_id)
        touched = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
        if not touched:
            return
        changed = stage(arrived.select("entity_id").distinct(), spark, "changed-entities")
        logged = _logged_pages(spark, pages.schema, log_dir, snapshot_dir, touched, batch_id)
        own_pages = keep_wanted(logged, changed, ["entity_id"]).join(changed, "entity_id", "left_semi").drop("bucket")
        latest = stage(feeds.latest_pages(own_pages), spark, "latest-pages")
        write_change_set(job(latest), changed.withColumnRenamed("entity_id", key), key, f"{out_dir}/table", batch_id)
        write_change_set(feeds.rejected(latest), changed, "entity_id", f"{out_dir}/rejects", batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            (feeds.latest_pages(logged.repartition("bucket"), dealt_by="bucket").withColumn("upto", F.lit(batch_id).cast("long"))
                  .sortWithinPartitions("bucket", "entity_id").write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic")
                  .partitionBy("bucket", "upto").parquet(snapshot_dir))
            write_base(read_ingested(spark, out_dir, key), f"{out_dir}/table", batch_id)
            write_base(read_ingested(spark, out_dir, "entity_id", "rejects"), f"{out_dir}/rejects", batch_id)

    return run


def _start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, feed: str,
           parse: Callable[[DataFrame], DataFrame], job: Callable[[DataFrame], DataFrame], key: str, buckets: int,
           max_files_per_trigger: int | None, available_now: bool,
           compact_every: int) -> StreamingQuery:
    ingest = _ingest_batch(feed, parse, job, key, out_dir.rstrip("/"), buckets, compact_every)

    def run(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch.sparkSession):
            ingest(batch, batch_id)

    reader = spark.readStream.schema(FEED_PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream
              .foreachBatch(run)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_product_review_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                                checkpoint_dir: str, buckets: int = DEFAULT_BUCKETS,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = False,
                                compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Keep the table that ``read_ingested`` reads equal to the batch product review ingest of all pages seen."""
    return _start(spark, source_dir, out_dir, checkpoint_dir, feeds.PRODUCT_FEED,
                  lambda pages: feeds.parse_product_pages(_without_buyers(pages)), feeds.product_reviews_on, "product_id", buckets, max_files_per_trigger,
                  available_now, compact_every)


def start_seller_review_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                               checkpoint_dir: str, buckets: int = DEFAULT_BUCKETS,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = False,
                               compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Keep the table that ``read_ingested`` reads equal to the batch seller review ingest of all pages seen.

    A store that becomes failed under a newer copy loses its rows.
    """
    return _start(spark, source_dir, out_dir, checkpoint_dir, feeds.SELLER_FEED,
                  feeds.parse_seller_pages, feeds.seller_reviews_on, "store_id", buckets, max_files_per_trigger,
                  available_now, compact_every)


def read_ingested(spark: SparkSession, out_dir: str, key: str, table: str = "table") -> DataFrame:
    """The current rows of all products or stores (``table="rejects"``: their unusable pages)."""
    return read_entities(spark, f"{out_dir.rstrip('/')}/{table}", key)
