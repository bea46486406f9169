"""Jobs over one small marketplace, with results worked out by hand.

All names, reviews and votes are made up for the tests.
"""

import datetime as dt
import io
import os
import tempfile
from contextlib import redirect_stdout
from decimal import Decimal

import pytest

from bazaarlens.plans import exports, feeds, pages, products, registry, stores, words
from bazaarlens.sources.sinks import newest_report, read_report
from helpers import LISTING_SCHEMA, PAGE_SCHEMA, VOTES, product_reviews

SECOND_PRODUCT = [(0, "2023-01-02", 3, "Beta", "kumaş"), (1, "2023-01-02", 3, "Alfa", "")]

# 2023-01-31 22:30 UTC is already February in Istanbul.
SELLER_REVIEWS = [
    (1, "7", 0, 0, 1675204200000, [("SELLER", (5,)), ("CARGO", (3,))], "Hızlı kargo", "Geçmiş olsun"),
    (2, "7", 0, 1, 1676030400000, [("SELLER", (4,))], "kargo", " "),
    (3, "7", 0, 2, 1677974400000, None, None, None),
    (4, "7", 0, 3, None, [("CARGO", (1,))], "", None),
]

LISTINGS = [
    ("7", 0, 0, 11, "A", "Gömlek", "/g", (100.0,), (10, 4.125)),
    ("7", 0, 1, 12, "A", "Etek", "/e", (50.0,), (2, 2.675)),
    ("7", 1, 0, 13, None, "Ceket", "/c", None, (1, 5.0)),
    ("7", 1, 1, 14, "B", "Şal", "/s", None, (3, 4.6)),
]

JAN, FEB, MARCH, DEC = (dt.date(2023, m, 1) for m in (1, 2, 3, 12))


@pytest.fixture(scope="module")
def shop(spark):
    folder = tempfile.mkdtemp(prefix="bazaarlens-shop-")
    reviews = product_reviews(spark).unionByName(product_reviews(spark, SECOND_PRODUCT, "p2"))
    now = dt.datetime(2024, 1, 1)
    tables = {
        "product_reviews": reviews.unionByName(reviews.limit(1)),
        "store_products": spark.createDataFrame(LISTINGS, LISTING_SCHEMA),
        "seller_reviews": spark.createDataFrame(
            SELLER_REVIEWS, f"review_id long, store_id string, page int, pos int, creation_ms long, "
                            f"ratings {VOTES.simpleString()}, comment string, customer_satisfaction_response string"),
        "store_registry": spark.createDataFrame(
            [("ann", "Ann", "https://shop.example/ann-m-7", now), ("bob", "Bob", None, now),
             ("cem", "Cem", "m-9", now)],
            "user_email string, user_login string, store_url string, registered_at timestamp"),
        "url_submissions": spark.createDataFrame(
            [(1, "ann", now, "https://shop.example/ann-m-7"), (2, "bob", now, "https://shop.example/bob-M-7")],
            "submission_id long, user_email string, submitted_at timestamp, url string"),
        "report_requests": spark.createDataFrame(
            [(1, "ann", "p2"), (2, "ann", "p1"), (3, "bob", "p3"), (4, "bob", "p3")],
            "request_id long, user_email string, product_id string"),
        "store_offers": spark.createDataFrame(
            [(1, "7", "p1", "Beta"), (2, "7", "p1", "Beta"), (3, "7", "p3", "Beta"), (4, "9", "p1", None)],
            "offer_id long, store_id string, product_id string, seller_name string"),
        "seller_review_items": spark.createDataFrame(
            [(1, 11), (2, 11), (3, 99), (4, None)], "review_id long, item_id long"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


EXPECTED = {
    products.monthly_rating_trend: [
        ("p1", dt.date(2022, 1, 1), 1, 1, 1.0), ("p1", JAN, 2, 2, 4.5), ("p1", MARCH, 2, 2, 3.5),
        ("p1", DEC, 1, 1, 5.0), ("p2", JAN, 2, 2, 3.0)],
    products.repeated_reviews: [("p1", 7, 6, 1, 0), ("p2", 2, 2, 0, 0)],
    products.review_field_issues: [("p1", 0, 5, False, False, False, True), ("p2", 0, 1, False, False, False, True)],
    products.seller_marketplace_stats: [("Alfa", 2, 3, 4.0), ("Beta", 2, 4, 2.75), ("Cem", 1, 1, 5.0)],
    products.seller_monthly_rating: [
        ("Alfa", JAN, 2, 2, 2, 3.5), ("Alfa", MARCH, 1, 1, 1, 5.0), ("Beta", dt.date(2022, 1, 1), 1, 1, 1, 1.0),
        ("Beta", JAN, 2, 2, 2, 4.0), ("Beta", MARCH, 1, 1, 1, 2.0), ("Cem", DEC, 1, 1, 1, 5.0)],
    products.product_report: [
        ("p1", 6, 6, 22 / 6, 3, "Beta",
         ["kargo", "güzel", "iade", "kumaş", "hızlı", "geç", "ben", "ettim", "ince", "sadece"]),
        ("p2", 2, 2, 3.0, 2, "Alfa", ["kumaş"])],
    products.seller_rivals: [
        ("Alfa", "Beta", 2, 1, 0), ("Alfa", "Cem", 1, 0, 1), ("Beta", "Alfa", 2, 0, 1), ("Beta", "Cem", 1, 0, 1),
        ("Cem", "Alfa", 1, 1, 0), ("Cem", "Beta", 1, 1, 0)],
    words.issues_needing_action: [
        ("p1", rank, word, 2 if word == "iade" else 1, 2) for rank, word in
        enumerate(["iade", "ben", "ettim", "kumaş", "ince", "sadece", "gün", "dayandı"], 1)],
    stores.rating_bubble_points: [
        ("7", 1, Decimal("2.67"), 2, "A", "Etek", 50.0), ("7", 2, Decimal("4.12"), 10, "A", "Gömlek", 100.0),
        ("7", 3, Decimal("4.60"), 3, "B", "Şal", None)],
    stores.store_report: [("7", 3, 11.39 / 3, 12, 14, [0, 0, 1, 1, 1], 4)],
    stores.store_monthly_votes: [("7", FEB, 2, 4.5, 3.0), ("7", MARCH, 1, None, None)],
    stores.store_reply_rate: [("7", FEB, 2, 1, 0.5), ("7", MARCH, 1, 0, 0.0)],
    stores.store_review_forecast: [("7", 2, -1.0, 2.0, dt.date(2023, 4, 1), 0.0)],
    stores.store_comment_words: [("7", 1, "kargo", 2), ("7", 2, "hızlı", 1)],
    stores.product_seller_satisfaction: [
        ("7", 11, "Gömlek", Decimal("4.12"), 2, 4.5, 3.0), ("7", 99, None, None, 1, None, None)],
    stores.store_product_review_report: [
        ("7", 2, 1, 3, 8 / 3, 3, 14 / 3, ["iade", "ben", "dayandı", "ettim", "gün", "ince", "kumaş", "sadece"]),
        ("9", 1, 1, 0, None, 6, 22 / 6, [])],
    registry.registered_store_reports: [("ann", "Ann", "7", 3, 11.39 / 3, 4), ("cem", "Cem", "9", 0, None, 0)],
    registry.submission_store_ids: [
        (1, "ann", "https://shop.example/ann-m-7", "7"), (2, "bob", "https://shop.example/bob-M-7", None)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_gives_the_worked_result(spark, shop, job):
    got = _rows(job(spark, shop))
    want = sorted(EXPECTED[job], key=repr)
    assert len(got) == len(want)
    for have, expected in zip(got, want):
        for a, b in zip(have, expected, strict=True):
            assert a == (pytest.approx(b) if isinstance(b, float) else b)


def test_word_jobs(spark, shop):
    counts = {(r.product_id, r.word): r.occurrences for r in words.word_counts(spark, shop).collect()}
    assert counts["p1", "kargo"] == 2 and counts["p1", "hızlı"] == 1 and counts["p2", "kumaş"] == 1
    assert not {w for _, w in counts} & {"çok", "ürün", "ama", "posta"}
    by_rate = _rows(words.top_words_by_rate(spark, shop).where("rate = 4"))
    assert by_rate == [("p1", 4, 1, "güzel", 1), ("p1", 4, 2, "kargo", 1), ("p1", 4, 3, "geç", 1)]
    top = _rows(words.marketplace_top_words(spark, shop).where("rank <= 4"))
    assert top == [(1, "kumaş", 3, 2), (2, "güzel", 2, 1), (3, "iade", 2, 1), (4, "kargo", 2, 1)]


def test_product_page_shows_the_chosen_product_only(spark, shop):
    page = pages.product_page(spark, shop, "p2")
    assert _rows(page) == [("p2", 0, 0, dt.date(2023, 1, 2), 1, 3, "kumaş", "Beta"),
                           ("p2", 0, 1, dt.date(2023, 1, 2), 1, 3, "", "Alfa")]
    # p3 is asked for most but has no reviews; p1 and p2 tie.
    assert {r.product_id for r in pages.product_page(spark, shop).collect()} == {"p1"}
    assert pages.product_page(spark, shop, "unknown").count() == 0


def test_store_page_ranks_every_rated_product(spark, shop):
    page = pages.store_page(spark, shop, "https://shop.example/ann-m-7?page=2")
    assert _rows(page.select("rank", "id", "average_rating")) == [
        (1, 12, Decimal("2.67")), (2, 11, Decimal("4.12")), (3, 14, Decimal("4.60"))]
    assert pages.store_page(spark, shop, "https://shop.example/no-number").count() == 0
    assert pages.store_page(spark, shop).count() == 3


def test_the_choice_of_a_product_reaches_the_scan(spark, shop):
    plan = io.StringIO()
    with redirect_stdout(plan):
        products.product_slots(spark, shop).where("product_id = 'p1'").explain("formatted")
    assert "EqualTo(product_id,p1)" in plan.getvalue()


def test_written_reports_hold_their_full_tables(spark, shop):
    out = tempfile.mkdtemp(prefix="bazaarlens-report-")
    manifest = {r.table_name: r["rows"] for r in exports.export_report_tables(spark, shop, out).collect()}
    assert manifest["review_table"] == 8 and manifest["review_field_issues"] == 2
    assert manifest["rated_products"] == 3 and manifest["seller_review_facts"] == 4
    assert manifest["product_report"] == 2 and manifest["seller_stats"] == 5
    facts = read_report(spark, newest_report(spark, out))["seller_review_facts"]
    assert "customer_satisfaction_response" not in facts.columns


def _page(fetch_id, feed, entity, page, body, status=200, hour=0):
    return (fetch_id, feed, entity, page, status, dt.datetime(2024, 1, 1, hour), body)


def test_recrawl_plan_names_the_first_broken_page(spark, tmp_path):
    reviews = '{"result":{"productReviews":{"content":[{"id":1}]}}}'
    end = '{"result":{"productReviews":{"content":[]}}}'
    rows = [
        _page(1, "product_reviews", "whole", 0, reviews), _page(2, "product_reviews", "whole", 1, end),
        _page(3, "product_reviews", "gap", 0, reviews), _page(4, "product_reviews", "gap", 2, reviews),
        _page(5, "product_reviews", "gap", 3, end),
        _page(6, "product_reviews", "mended", 0, "busy", 503), _page(7, "product_reviews", "mended", 0, end, hour=1),
        _page(8, "store_products", "cut", 0, '[{"id":1}'), _page(9, "store_products", "empty", 0, "{}\n"),
        _page(10, "store_products", "object", 0, '[{"id":1}]\n'), _page(11, "store_products", "object", 1, '{"error":1}'),
        _page(12, "seller_reviews", "late", 0, '{"sellerReviews":{"totalPages":2}}'),
        _page(13, "seller_reviews", "late", 1, "", 429),
        _page(14, "seller_reviews", "one", 0, '{"sellerReviews":{}}'),
    ]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "feed_pages.parquet"))
    assert _rows(feeds.recrawl_plan(spark, str(tmp_path))) == [
        ("product_reviews", "gap", 1, "missing", 2), ("seller_reviews", "late", 1, "status", 0),
        ("store_products", "cut", 0, "unparsable", 0), ("store_products", "object", 1, "unparsable", 0)]
