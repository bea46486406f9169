"""Nightly runs renew only what a crawl changed, and requests are answered once."""

import datetime as dt
import json
import os
import tempfile

import pytest

from bazaarlens.plans import pages, words
from bazaarlens.streaming import requests
from helpers import PAGE_SCHEMA, REVIEW_SCHEMA

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
REQ = ("request_id long, user_email string, product_id string, sellers array<string>, "
       "rates array<string>, sort string, requested_at timestamp")
# Reviews, crawled pages and requests are made up for the tests.


def crawl(spark, folder, night, comments):
    """Save one crawled page per product, with one comment each."""
    rows = [(night * 100 + i, "product_reviews", product, 0, 200, T0 + dt.timedelta(days=night), json.dumps({"result": {"productReviews": {"content": [
        {"id": 500 + i, "commentDateISOtype": "2024-01-05", "rate": 4, "comment": comment, "sellerName": "Yeni"}]}}}))
        for i, (product, comment) in enumerate(comments.items())]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/feed_pages.parquet")


@pytest.fixture
def folder(spark):
    path = tempfile.mkdtemp(prefix="bazaarlens-refresh-test-")
    stored = [(i, f"p{i % 5}", 0, i // 5, "2023-01-15", 1 + i % 5, f"kumaş {i}", "Eski") for i in range(20)]
    spark.createDataFrame(stored, REVIEW_SCHEMA).selectExpr("*", f"timestamp'{T0}' AS fetched_at").write.parquet(f"{path}/product_reviews.parquet")
    return path


def rows(df):
    return sorted(map(str, df.collect()))


def files(folder):
    return {os.path.join(where, name) for where, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_second_night_reports_only_on_products_that_changed(spark, folder):
    out = f"{folder}/out"
    crawl(spark, folder, 1, {"p1": "iade"})
    first = pages.refresh_product_reports(spark, folder, out)
    assert {r.product_id: (r.review_count, r.recrawled) for r in first.collect()} == {
        "p0": (4, False), "p1": (1, True), "p2": (4, False), "p3": (4, False), "p4": (4, False)}
    before = files(out)
    crawl(spark, folder, 2, {"p2": "kargo", "p9": "yeni"})
    second = pages.refresh_product_reports(spark, folder, out)
    written = files(f"{out}/product_report") - before
    assert {r.product_id for r in spark.read.parquet(*written).collect()} == {"p2", "p9"}
    assert before <= files(out)
    again = rows(pages.refresh_product_reports(spark, folder, out))
    assert again == rows(second)
    merged = pages.entities.read_entities(spark, f"{out}/product_reviews", "product_id")
    report = pages.product_report_tables(merged)["product_report"]
    assert rows(report) == rows(second.select(*report.columns))


def noting(log):
    def answer(prompt):
        with open(log, "a") as calls:
            calls.write(prompt + "\n")
        if "fail" in prompt:
            raise RuntimeError("no answer")
        return prompt[-9:]
    return answer


def test_only_products_with_new_prompts_are_summarised_again(spark, folder):
    log, store = f"{folder}/calls", f"{folder}/answers"
    words.summarize_reviews(spark, folder, noting(log), store)
    assert len(open(log).readlines()) == 5
    crawl(spark, folder, 1, {"p1": "iade", "p8": "fail"})
    renewed = {r.product_id: (r.changed, r.error) for r in words.refresh_review_summaries(spark, folder, noting(log), store).collect()}
    assert renewed == {"p0": (False, None), "p1": (True, None), "p2": (False, None), "p3": (False, None), "p4": (False, None),
                       "p8": (True, "RuntimeError: no answer")}
    assert len(open(log).readlines()) == 7
