"""Streaming jobs end equal to their batch jobs, across a stop and restart."""

import datetime as dt
import json
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from bazaarlens.operators import registry as registry_ops
from bazaarlens.operators import reviews
from bazaarlens.operators.common import distinct_slots
from bazaarlens.sources import feeds
from bazaarlens.streaming import changelog, counts, pages, registry
from helpers import PAGE_SCHEMA, REVIEW_SCHEMA

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
# Pages, reviews and submissions below are made up for the tests.


def _review_page(*ids):
    return json.dumps({"result": {"productReviews": {"content": [
        {"id": i, "commentDateISOtype": f"2023-0{1 + i % 9}-01T00:00:00", "rate": 1 + i % 5,
         "comment": f"yorum {i}", "sellerName": "S"} for i in ids]}}})


def _seller_page(total, *ids):
    return json.dumps({"sellerReviews": {"totalPages": total, "content": [
        {"id": i, "creationDate": 1677965400000 + i, "ratings": [], "comment": "c"} for i in ids]}})


# Saved pages in arrival order; later arrivals replace, extend or break earlier state.
ARRIVALS = [
    [("product_reviews", "p1", 0, 200, _review_page(1, 2)), ("product_reviews", "p1", 2, 200, _review_page(5)),
     ("seller_reviews", "s1", 0, 200, _seller_page(2, 10)), ("seller_reviews", "s2", 0, 200, _seller_page(1, 20))],
    [("product_reviews", "p1", 1, 200, _review_page(3, 4)), ("product_reviews", "p2", 0, 200, _review_page(7)),
     ("seller_reviews", "s1", 1, 503, "<html/>")],
    [("product_reviews", "p2", 0, 200, "{}"), ("seller_reviews", "s1", 1, 200, _seller_page(2, 11)),
     ("seller_reviews", "s2", 0, 500, "<html/>")],
]


def _write_arrivals(spark, folder, batches):
    fid = 0
    for minute, batch in enumerate(batches):
        rows = []
        for feed, ent, page, status, body in batch:
            fid += 1
            rows.append((fid, feed, ent, page, status, T0 + dt.timedelta(minutes=minute), body))
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _all_pages(spark, folder):
    return spark.read.schema(pages.FEED_PAGE_SCHEMA).parquet(folder)


@pytest.mark.parametrize("compact_every", [1, 2, 10])
def test_page_streams_equal_batch_after_restart(spark, compact_every):
    base = tempfile.mkdtemp(prefix="bazaarlens-stream-test-")
    src = f"{base}/src"
    _write_arrivals(spark, src, ARRIVALS[:1])
    for start, out in ((pages.start_product_review_ingest, "prod"), (pages.start_seller_review_ingest, "sell")):
        start(spark, src, f"{base}/{out}", f"{base}/{out}_ck", buckets=4, available_now=True,
              compact_every=compact_every).awaitTermination()
    mid = pages.read_ingested(spark, f"{base}/sell", "store_id")
    assert sorted(r.review_id for r in mid.collect()) == [20]
    _write_arrivals(spark, src, ARRIVALS[1:])
    for start, out in ((pages.start_product_review_ingest, "prod"), (pages.start_seller_review_ingest, "sell")):
        start(spark, src, f"{base}/{out}", f"{base}/{out}_ck", buckets=4, max_files_per_trigger=1,
              available_now=True, compact_every=compact_every).awaitTermination()
    everything = _all_pages(spark, src)
    prod = pages.read_ingested(spark, f"{base}/prod", "product_id")
    assert sorted(map(tuple, prod.collect())) == sorted(map(tuple, feeds.read_product_reviews(everything).collect()))
    assert sorted(r.review_id for r in prod.collect()) == [1, 2, 3, 4, 5]
    sell = pages.read_ingested(spark, f"{base}/sell", "store_id")
    assert sorted(map(tuple, sell.collect())) == sorted(map(tuple, feeds.ingest_seller_reviews(everything).collect()))
    assert sorted(r.review_id for r in sell.collect()) == [10, 11]
    rejects = pages.read_ingested(spark, f"{base}/prod", "entity_id", table="rejects")
    assert rejects.count() == 0
    assert os.path.isdir(f"{base}/prod/page_snapshots") == (compact_every <= 2)


def _files(folder):
    """Every data file below ``folder`` with the time of its last change."""
    return {os.path.join(where, name): os.stat(os.path.join(where, name)).st_mtime_ns
            for where, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_batch_recomputes_only_products_whose_pages_it_brings(spark):
    base = tempfile.mkdtemp(prefix="bazaarlens-stream-test-")
    src, out = f"{base}/src", f"{base}/out"

    def ingest():
        pages.start_product_review_ingest(spark, src, out, f"{base}/ck", buckets=1, available_now=True).awaitTermination()

    _write_arrivals(spark, src, [[("product_reviews", f"p{i}", 0, 200, _review_page(i)) for i in range(20)]])
    ingest()
    before = _files(f"{out}/table")
    _write_arrivals(spark, src, [[("product_reviews", "p3", 1, 200, _review_page(103))]])
    ingest()
    after = _files(f"{out}/table")
    assert before.items() <= after.items() and len(after) > len(before)
    written = spark.read.parquet(*sorted(after.keys() - before.keys()))
    assert {r.product_id for r in written.collect()} == {"p3"}
    current = pages.read_ingested(spark, out, "product_id")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, feeds.read_product_reviews(_all_pages(spark, src)).collect()))
    assert current.count() == 21


def test_month_count_stream_counts_late_and_repeated_rows_once(spark):
    base = tempfile.mkdtemp(prefix="bazaarlens-stream-test-")
    src = f"{base}/src"
    first = [(1, "p1", 0, 0, "2023-01-05", 5, "a", "S"), (2, "p1", 0, 1, "2023-02-05", 5, "a", "S")]
    late = [(1, "p1", 0, 0, "2023-01-05", 5, "a", "S"), (3, "p1", 5, 0, "2021-01-09T00:00:00+03:00", 4, "b", "S"),
            (4, "p2", 0, 0, "", 1, "c", "S")]
    spark.createDataFrame(first, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    counts.start_product_month_counts(spark, src, REVIEW_SCHEMA, f"{base}/out", f"{base}/ck",
                                      available_now=True).awaitTermination()
    spark.createDataFrame(late, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    counts.start_product_month_counts(spark, src, REVIEW_SCHEMA, f"{base}/out", f"{base}/ck",
                                      available_now=True).awaitTermination()
    got = sorted(map(tuple, counts.read_month_counts(spark, f"{base}/out", "product_id").collect()))
    batch = reviews.reviews_by_month(distinct_slots(spark.read.parquet(src)))
    assert got == sorted(map(tuple, batch.collect()))
    assert got == [("p1", 1, "Ocak", 2), ("p1", 2, "Şubat", 1)]


def test_current_counts_are_read_without_a_sort(spark):
    folder = f"{tempfile.mkdtemp(prefix='bazaarlens-stream-test-')}/log"
    for batch_id, rows in enumerate([[("a", 1, 5), ("b", 1, 2)], [("a", 1, 7), ("b", 1, None)]]):
        changelog.write_changes(spark.createDataFrame(rows, "key string, month int, n long"), folder, batch_id)
    current = changelog.read_current(spark, folder, ["key", "month"])
    assert "SortAggregate" not in current._jdf.queryExecution().toString()
    assert sorted(map(tuple, current.collect())) == [("a", 1, 7), ("b", 1, None)]


@pytest.mark.parametrize("key", ["product_id", "store_id"])
def test_month_count_stream_keeps_no_row_per_slot(spark, key):
    base = tempfile.mkdtemp(prefix="bazaarlens-stream-test-")
    start, time, first, late = {
        "product_id": (counts.start_product_month_counts, "comment_date string", "2023-01-05", "2023-02-05"),
        "store_id": (counts.start_seller_month_counts, "creation_ms long", 1672900000000, 1675600000000),
    }[key]
    schema = f"{key} string, page int, pos int, {time}"
    arrivals = [[("a", 0, i, first) for i in range(100)], [("a", 0, i, first) for i in range(90, 110)] + [("b", 0, 0, late)], [("a", 1, 0, late)]]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/src")
        start(spark, f"{base}/src", schema, f"{base}/out", f"{base}/ck", available_now=True, compact_every=2).awaitTermination()
    got = sorted(map(tuple, counts.read_month_counts(spark, f"{base}/out", key).collect()))
    assert got == [("a", 1, "Ocak", 110), ("a", 2, "Şubat", 1), ("b", 2, "Şubat", 1)]
    assert not os.path.exists(f"{base}/ck/state")
    assert spark.read.parquet(f"{base}/out/slots_base").count() == 3


def test_registry_stream_orders_by_submission_time(spark):
    base = tempfile.mkdtemp(prefix="bazaarlens-stream-test-")
    src = f"{base}/src"
    reg = spark.createDataFrame([("a@example.com", "a", None, T0), ("b@example.com", "b", "x", T0)],
                                "user_email string, user_login string, store_url string, registered_at timestamp")
    schema = "submission_id long, user_email string, submitted_at timestamp, url string"
    late_first = [(2, "a@example.com", T0 + dt.timedelta(seconds=5), "https://s.example/late-m-2")]
    early = [(1, "a@example.com", T0 + dt.timedelta(seconds=1), "https://s.example/early-m-1"),
             (2, "a@example.com", T0 + dt.timedelta(seconds=5), "https://s.example/late-m-2")]
    sub_schema = spark.createDataFrame([], schema).schema
    for rows in (late_first, early):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        registry.start_url_registration(spark, reg, src, sub_schema, f"{base}/out", f"{base}/ck",
                                        available_now=True).awaitTermination()
    got = sorted(map(tuple, registry.read_registry(spark, reg, f"{base}/out").collect()))
    batch = registry_ops.register_store_urls(reg, spark.read.parquet(src))
    assert got == sorted(map(tuple, batch.collect()))
    assert [g[2] for g in got] == ["https://s.example/early-m-1", "x"]
