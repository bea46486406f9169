"""Snapshot writers: complete versions only, and reruns give the same tables."""

import os
import tempfile
from bazaarlens.plans import feeds, registry
from bazaarlens.sources.storage import committed_versions, read_snapshot
from bazaarlens.sources.tables import read_store_registry
from helpers import product_reviews


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_ingested_feeds_rerun_writes_the_same_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="bazaarlens-parsed-")
    first = feeds.write_ingested_feeds(spark, sf001, out)
    second = feeds.write_ingested_feeds(spark, sf001, out)
    assert set(first) == {"product_reviews", "store_products", "seller_reviews", "feed_page_rejects",
                          "failed_stores"}
    for name in first:
        table = os.path.join(out, name)
        assert committed_versions(spark, table) == [1, 2]
        newest = read_snapshot(spark, table)
        assert _rows(newest) == _rows(spark.read.parquet(first[name]))
    reviews = read_snapshot(spark, os.path.join(out, "product_reviews"))
    assert reviews.count() == reviews.select("product_id", "page", "pos").distinct().count()
    assert _rows(reviews) == _rows(feeds.ingest_product_reviews(spark, sf001))
    assert second["product_reviews"].endswith("v=00000002")


def test_merged_reviews_and_registry_snapshots(spark, sf001):
    base = tempfile.mkdtemp(prefix="bazaarlens-snapshots-")
    feeds.write_merged_reviews(spark, sf001, f"{base}/reviews")
    assert _rows(read_snapshot(spark, f"{base}/reviews")) == _rows(feeds.merge_product_reviews(spark, sf001))
    registry.write_registry_snapshot(spark, sf001, f"{base}/registry")
    once = read_snapshot(spark, f"{base}/registry")
    assert _rows(once) == _rows(registry.register_store_urls(spark, sf001))
    from bazaarlens.operators import registry as registry_ops
    from bazaarlens.sources.tables import URL_SUBMISSIONS, read_table
    again = registry_ops.register_store_urls(once.drop("changed"), read_table(spark, sf001, URL_SUBMISSIONS))
    assert again.where("changed").count() == 0


def test_registry_reader_selects_the_known_columns(spark, sf001):
    df = read_store_registry(spark, sf001)
    assert df.columns == ["user_email", "user_login", "store_url", "registered_at"]
    assert df.count() > 0
