"""How often rows are shuffled, and how they are spread, whatever the size of the tables."""

from pyspark.sql import functions as F

from bazaarlens.operators import common, summaries, words
from bazaarlens.plans import feeds, products, words as word_jobs
from bazaarlens.sources.feeds import PRODUCT_REVIEW_COLUMNS, feed_page_rejects
from bazaarlens.sources.storage import split_by_key

SLOT = "product_id string, page int, pos int"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _reviews(spark, rows):
    return spark.createDataFrame(rows, f"{SLOT}, review_id long, comment_date string, rate int, comment string, seller_name string")


def test_words_are_counted_before_their_only_shuffle(spark):
    tokens = spark.createDataFrame([("p", 0, 0, 3, "iyi"), ("p", 0, 1, 0, "iyi"), ("p", 0, 0, 1, "hızlı"), ("p", 0, 0, 1, "kargo")],
                                   f"{SLOT}, token_pos int, word string")
    top = words.top_words(tokens)
    assert _plan(top).count("Exchange") == 3  # the counts, and two for the cut
    assert [(r.word, r.occurrences) for r in top.where("rank = 1").collect()] == [("iyi", 2)]


def test_words_by_rate_are_counted_before_their_only_shuffle(spark):
    tokens = spark.createDataFrame([("p", 5, 0, 0, 3, "iyi")], "product_id string, rate int, page int, pos int, token_pos int, word string")
    assert _plan(words.top_words(tokens, ["product_id", "rate"])).count("Exchange") == 3


def test_merged_reviews_are_spread_by_slot_before_the_join(spark):
    stored = _reviews(spark, [("p", 0, 0, 1, "", 5, "a", "s")] * 2 + [("q", 0, 0, 2, "", 5, "b", "s"), (None, 0, 0, 3, "", 5, "c", "s")])
    crawled = _reviews(spark, [("q", 0, 0, 4, "", 1, "d", "s")])
    merged = feeds.merge_reviews(stored, crawled)
    plan = _plan(merged)
    assert merged.columns == list(PRODUCT_REVIEW_COLUMNS)
    assert plan.index("LeftOuter") < plan.index("REPARTITION_BY_NUM")
    assert sorted(r.review_id for r in merged.collect()) == [1, 3, 4]


def test_report_tables_share_the_counted_words(spark):
    tables = products.product_report_tables(_reviews(spark, [("p", 0, 0, 1, "2024-01-02", 5, "iyi kargo", "s")]))
    assert all("Generate" not in _plan(tables[name]) for name in ("product_report", "top_words"))


def test_distinct_rows_are_split_in_one_shuffle(spark):
    rows = _reviews(spark, [("p", 0, 0, 1, "", 5, "a", "s")] * 3)
    split = split_by_key(rows, "product_id", distinct=True)
    assert _plan(split).count("Exchange") == 1 and split.count() == 1


def test_prompts_are_written_once(spark, tmp_path, monkeypatch):
    held = []
    plain = summaries.stage
    monkeypatch.setattr(summaries, "stage", lambda df, *rest: held.append(df.columns) or plain(df, *rest))
    prompts = spark.createDataFrame([("p", "x"), ("q", "x"), ("r", "y")], "product_id string, prompt string")
    got = summaries.summarize_reviews(spark, prompts, summaries.central_sentence, store=str(tmp_path / "answers"))
    assert {r.product_id: r.summary for r in got.collect()} == {"p": "x", "q": "x", "r": "y"}
    assert sum("prompt" in columns for columns in held) == 1


def test_tasks_that_split_comments_grow_in_number_with_the_table(spark, tmp_path, monkeypatch):
    rows = [("p", i // 20, i % 20, i, "", 5, "iyi kargo", "s") for i in range(4000)]
    _reviews(spark, rows + rows[:50]).write.parquet(str(tmp_path / "product_reviews.parquet"))
    monkeypatch.setattr(common, "TASK_SLOTS", 50)
    tokens = word_jobs.review_tokens(spark, str(tmp_path))
    assert tokens.rdd.getNumPartitions() == 82 and tokens.count() == 8000


def test_words_of_neighbouring_pages_are_counted_in_one_task(spark, tmp_path):
    _reviews(spark, [("p", i // 20, i % 20, i, "", 5, "iyi kargo", "s") for i in range(1000)]).write.parquet(str(tmp_path / "product_reviews.parquet"))
    slots = common.slots_by_page(spark.read.parquet(str(tmp_path / "product_reviews.parquet")), common.PRODUCT_SLOT, ("comment", "rate"))
    assert slots.select(F.spark_partition_id()).distinct().count() == 1 and slots.count() == 1000


def test_bodies_of_rejected_pages_are_not_shuffled(spark):
    pages = spark.createDataFrame([(1, "product_reviews", "p", 0, 200, 1, "[]"), (2, "product_reviews", "p", 0, 200, 2, "[")],
                                  "fetch_id long, feed string, entity_id string, page int, status int, fetched_at long, body string")
    rejects = feed_page_rejects(pages)
    plan = _plan(rejects)
    assert "body" not in plan[:plan.index("Exchange")]
    assert [tuple(r) for r in rejects.collect()] == [(2, "product_reviews", "p", 0, 200, "unparsable")]
