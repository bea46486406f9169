"""Page-reading rules against a plain-Python reading of the same saved pages (Hypothesis)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bazaarlens.sources import feeds
from helpers import PAGE_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2024, 5, 1)

# A saved copy: (entity, page, minute saved, status, kind, size); kinds are body shapes
# made up for the tests.
copies = st.lists(st.tuples(st.sampled_from(["e1", "e2"]), st.integers(0, 4), st.integers(0, 50),
                            st.sampled_from([200, 200, 200, 500]),
                            st.sampled_from(["full", "full", "full", "empty", "null", "truncated", "object"]),
                            st.integers(1, 3)),
                  min_size=1, max_size=14)


def _newest(rows):
    best = {}
    for fid, (ent, page, minute, status, kind, size) in enumerate(rows, start=1):
        key = (ent, page)
        if key not in best or (minute, fid) > best[key][0]:
            best[key] = ((minute, fid), status, kind, size)
    return {k: v[1:] for k, v in best.items()}


def _frame(spark, feed, rows, body):
    data = [(fid, feed, ent, page, status, T0 + dt.timedelta(minutes=minute), body(ent, page, kind, size))
            for fid, (ent, page, minute, status, kind, size) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, PAGE_SCHEMA)


def _review_body(ent, page, kind, size):
    content = [{"id": page * 10 + i, "rate": 5, "comment": "c", "sellerName": "S"} for i in range(size)]
    text = json.dumps({"result": {"productReviews": {"content": content}}})
    return {"full": text, "empty": json.dumps({"result": {"productReviews": {"content": []}}}),
            "null": '{"result": {"productReviews": null}}', "truncated": text[:-3],
            "object": '{"result": {}}'}[kind]


@SETTINGS
@given(copies)
def test_product_pages(spark, rows):
    newest = _newest(rows)
    want = set()
    for ent in {e for e, _ in newest}:
        page = 0
        while (ent, page) in newest and newest[(ent, page)][1] == "full":
            want |= {(ent, page, i, page * 10 + i) for i in range(newest[(ent, page)][2])}
            page += 1
    got = feeds.read_product_reviews(_frame(spark, "product_reviews", rows, _review_body))
    assert {(r.product_id, r.page, r.pos, r.review_id) for r in got.collect()} == want


def _listing_body(ent, page, kind, size):
    items = json.dumps([{"id": page * 10 + i, "title": "t", "link": "/x", "rating": {"total": 5, "average": 4.0}}
                        for i in range(size)])
    return {"full": items, "empty": "[]", "null": "{}", "truncated": items[:-2], "object": '{"error": 1}'}[kind]


@SETTINGS
@given(copies)
def test_listing_pages(spark, rows):
    newest = _newest(rows)
    want, failed = set(), {}
    for ent in {e for e, _ in newest}:
        page, read = 0, []
        while (ent, page) in newest and newest[(ent, page)][1] not in ("empty", "null"):
            read.append(page)
            page += 1
        bad = [(p, "status" if newest[(ent, p)][0] != 200 else "unparsable") for p in read
               if newest[(ent, p)][0] != 200 or newest[(ent, p)][1] != "full"]
        if bad:
            failed[ent] = bad[0]
        else:
            want |= {(ent, p, i, p * 10 + i) for p in read for i in range(newest[(ent, p)][2])}
    pages = _frame(spark, "store_products", rows, _listing_body)
    got = feeds.ingest_store_listings(pages)
    assert {(r.store_id, r.page, r.pos, r.id) for r in got.collect()} == want
    got_failed = {r.store_id: (r.page, r.reason) for r in feeds.failed_stores(pages).collect()}
    assert got_failed == failed


def _seller_body(ent, page, kind, size):
    # "size" doubles as totalPages, so chains of pages get followed or cut.
    content = [{"id": page * 10 + i, "creationDate": 1677965400000, "ratings": [], "comment": "c"}
               for i in range(size)]
    text = json.dumps({"sellerReviews": {"totalPages": size + page, "content": content}})
    return {"full": text, "empty": json.dumps({"sellerReviews": {"content": []}}), "null": "{}",
            "truncated": text[:-3], "object": '{"sellerReviews": {"totalPages": 9}}'}[kind]


def _seller_total(page, kind, size):
    return {"full": size + page, "empty": 0, "null": 0, "object": 9}.get(kind, 0)


def _seller_count(kind, size):
    return size if kind == "full" else 0


@SETTINGS
@given(copies)
def test_seller_pages(spark, rows):
    newest = _newest(rows)
    want, failed = set(), {}
    for ent in {e for e, _ in newest}:
        page, read, reason = 0, [], None
        while True:
            if (ent, page) not in newest:
                reason = "missing"
                break
            status, kind, size = newest[(ent, page)]
            if status != 200:
                reason = "status"
                break
            if kind == "truncated":
                reason = "unparsable"
                break
            read.append(page)
            if _seller_total(page, kind, size) > page + 1:
                page += 1
            else:
                break
        if reason:
            failed[ent] = (page, reason)
        else:
            want |= {(ent, p, i) for p in read for i in range(_seller_count(newest[(ent, p)][1],
                                                                           newest[(ent, p)][2]))}
    pages = _frame(spark, "seller_reviews", rows, _seller_body)
    got = feeds.ingest_seller_reviews(pages)
    assert {(r.store_id, r.page, r.pos) for r in got.collect()} == want
    got_failed = {r.store_id: (r.page, r.reason) for r in feeds.failed_stores(pages).collect()}
    assert got_failed == failed
