import datetime as dt
import json

from bazaarlens.plans.feeds import merge_reviews
from bazaarlens.sources import feeds
from helpers import PAGE_SCHEMA

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
# Saved pages, reviews and sellers below are made up for the tests.


def _pages(spark, rows):
    data = [(i + 1, feed, ent, page, status, T0 + dt.timedelta(minutes=minute), body)
            for i, (feed, ent, page, status, minute, body) in enumerate(rows)]
    return spark.createDataFrame(data, PAGE_SCHEMA)


def _review_page(*reviews):
    return json.dumps({"result": {"productReviews": {"content": list(reviews)}}})


def _review(i, **extra):
    base = {"id": i, "commentDateISOtype": "2023-01-01T10:00:00", "rate": 5, "comment": f"yorum {i}",
            "sellerName": "Satıcı"}
    base.update(extra)
    return {k: v for k, v in base.items() if v != "<missing>"}


def test_product_pages_stop_at_first_unusable_page(spark):
    pages = _pages(spark, [
        ("product_reviews", "p1", 0, 200, 0, _review_page(_review(1), _review(2))),
        ("product_reviews", "p1", 1, 200, 1, _review_page(_review(2))),
        ("product_reviews", "p1", 2, 200, 2, '{"result": {"productReviews": null}}'),
        ("product_reviews", "p1", 3, 200, 3, _review_page(_review(9))),
        ("product_reviews", "p2", 0, 429, 0, '{"error": "too many requests"}'),
        ("product_reviews", "p3", 1, 200, 0, _review_page(_review(5))),
    ])
    rows = sorted((r.product_id, r.page, r.pos, r.review_id) for r in feeds.read_product_reviews(pages).collect())
    assert rows == [("p1", 0, 0, 1), ("p1", 0, 1, 2), ("p1", 1, 0, 2)]


def test_missing_keys_and_nulls(spark):
    pages = _pages(spark, [("product_reviews", "p1", 0, 200, 0, _review_page(
        _review(1, sellerName="<missing>", commentDateISOtype="<missing>"),
        _review(2, sellerName=None, rate=None, comment=None),
        _review(3, rate=4.0), _review(4, rate=4.5)))])
    got = sorted((r.review_id, r.comment_date, r.rate, r.comment, r.seller_name)
                 for r in feeds.read_product_reviews(pages).collect())
    assert got == [(1, "", 5, "yorum 1", ""), (2, "2023-01-01T10:00:00", None, "", None),
                   (3, "2023-01-01T10:00:00", 4, "yorum 3", "Satıcı"),
                   (4, "2023-01-01T10:00:00", None, "yorum 4", "Satıcı")]


def test_newest_copy_counts_and_truncated_body_stops(spark):
    pages = _pages(spark, [
        ("product_reviews", "p1", 0, 200, 0, _review_page(_review(1))),
        ("product_reviews", "p1", 0, 200, 5, _review_page(_review(7))),
        ("product_reviews", "p1", 1, 200, 1, _review_page(_review(2))[:-10]),
        ("product_reviews", "p1", 2, 200, 2, _review_page(_review(3))),
    ])
    rows = [(r.page, r.review_id) for r in feeds.read_product_reviews(pages).collect()]
    assert rows == [(0, 7)]
    rejects = [(r.page, r.reason) for r in feeds.feed_page_rejects(pages).collect()]
    assert rejects == [(1, "unparsable")]


def _listing_page(*ids):
    return json.dumps([{"id": i, "brand": "M", "title": f"t{i}", "link": f"/t-p-{i}",
                        "price": {"current": 1.0}, "rating": {"total": 5, "average": 4.0}} for i in ids])


def test_listing_stop_and_failed_store(spark):
    pages = _pages(spark, [
        ("store_products", "s1", 0, 200, 0, _listing_page(1, 2)),
        ("store_products", "s1", 1, 200, 1, "{}"),
        ("store_products", "s1", 2, 200, 2, _listing_page(3)),
        ("store_products", "s2", 0, 200, 0, _listing_page(4)),
        ("store_products", "s2", 1, 500, 1, "<html>error</html>"),
        ("store_products", "s2", 2, 200, 2, "[]"),
        ("store_products", "s3", 0, 200, 0, _listing_page(5)),
        ("store_products", "s3", 1, 200, 1, '{"error": "x"}'),
    ])
    rows = sorted((r.store_id, r.page, r.pos, r.id) for r in feeds.ingest_store_listings(pages).collect())
    assert rows == [("s1", 0, 0, 1), ("s1", 0, 1, 2)]
    failed = sorted(tuple(r) for r in feeds.failed_stores(pages).collect())
    assert failed == [("store_products", "s2", 1, "status"), ("store_products", "s3", 1, "unparsable")]


def _seller_page(total_pages, *ids):
    body = {"sellerReviews": {"content": [
        {"id": i, "creationDate": 1677965400000, "ratings": [{"voteType": "SELLER", "vote": {"rate": 4}}],
         "comment": "ok", "userFullName": "A*** B***", "shipmentNumber": "X1"} for i in ids]}}
    if total_pages is not None:
        body["sellerReviews"]["totalPages"] = total_pages
    return json.dumps(body)


def test_seller_pages_follow_total_pages(spark):
    pages = _pages(spark, [
        ("seller_reviews", "s1", 0, 200, 0, _seller_page(2, 1)),
        ("seller_reviews", "s1", 1, 200, 1, _seller_page(2, 2)),
        ("seller_reviews", "s1", 2, 200, 2, _seller_page(2, 3)),
        ("seller_reviews", "s2", 0, 200, 0, _seller_page(None, 4)),
        ("seller_reviews", "s2", 1, 200, 1, _seller_page(None, 5)),
        ("seller_reviews", "s3", 0, 200, 0, _seller_page(3, 6)),
        ("seller_reviews", "s4", 0, 200, 0, _seller_page(2, 7)),
        ("seller_reviews", "s4", 1, 503, 1, "<html/>"),
        ("seller_reviews", "s4", 1, 200, 9, _seller_page(2, 8)),
        ("seller_reviews", "s5", 0, 500, 0, "<html/>"),
    ])
    got = sorted((r.store_id, r.page, r.review_id, r.seller_rate, str(r.review_date))
                 for r in feeds.ingest_seller_reviews(pages).collect())
    assert got == [("s1", 0, 1, 4, "2023-03-05"), ("s1", 1, 2, 4, "2023-03-05"),
                   ("s2", 0, 4, 4, "2023-03-05"), ("s4", 0, 7, 4, "2023-03-05"),
                   ("s4", 1, 8, 4, "2023-03-05")]
    failed = sorted(tuple(r) for r in feeds.failed_stores(pages).collect())
    assert failed == [("seller_reviews", "s3", 1, "missing"), ("seller_reviews", "s5", 0, "status")]


def test_merge_replaces_recrawled_products_whole(spark):
    from helpers import product_reviews
    stored = product_reviews(spark, product_id="p1").unionByName(product_reviews(spark, product_id="p2"))
    stored = stored.unionByName(stored.limit(1))
    crawl = feeds.read_product_reviews(_pages(spark, [
        ("product_reviews", "p1", 0, 200, 0, _review_page(_review(1)))]))
    merged = merge_reviews(stored, crawl)
    got = sorted((r.product_id, r.page, r.pos) for r in merged.collect())
    assert got == [("p1", 0, 0)] + [("p2", 0, i) for i in range(6)]
