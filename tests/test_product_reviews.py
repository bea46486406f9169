from pyspark.sql import functions as F

from bazaarlens.operators import reviews, sellers, words
from bazaarlens.operators.common import distinct_slots
from helpers import product_reviews


def test_seller_figures(spark):
    slots = product_reviews(spark)
    stats = sellers.seller_stats(slots)
    got = {r.seller_name: (r.total_reviews, r.average_rating) for r in stats.collect()}
    assert got == {"Alfa": (2, 4.5), "Beta": (3, 8 / 3), "Cem": (1, 5.0)}
    board = sellers.seller_leaderboard(stats).orderBy("rank").collect()
    assert [(r["rank"], r.seller_name) for r in board] == [(1, "Cem"), (2, "Alfa"), (3, "Beta")]
    top = sellers.most_reviewed_seller(stats).collect()
    assert [(r.seller_name, r.total_reviews) for r in top] == [("Beta", 3)]
    shares = {r.seller_name: round(r.share_pct, 1) for r in sellers.seller_review_share(stats).collect()}
    assert shares == {"Alfa": 33.3, "Beta": 50.0, "Cem": 16.7}


def test_rating_mix_and_months(spark):
    slots = product_reviews(spark)
    mix = {r.rate: (r.review_count, r.pct) for r in reviews.rating_distribution(slots).collect()}
    assert mix == {5: (3, 50.0), 4: (1, 100 / 6), 1: (1, 100 / 6), 2: (1, 100 / 6)}
    months = sorted((r.month, r.month_name, r.review_count)
                    for r in reviews.reviews_by_month(slots).collect())
    assert months == [(1, "Ocak", 3), (3, "Mart", 2), (12, "Aralık", 1)]


def test_top_words_base_and_extended_lists(spark):
    slots = product_reviews(spark)
    top = words.top_words(words.review_tokens(slots)).orderBy("rank").collect()
    assert [r.word for r in top] == ["kargo", "güzel", "iade", "kumaş",
                                     "hızlı", "geç", "ben", "ettim", "ince", "sadece"]
    assert [r.occurrences for r in top[:5]] == [2, 2, 2, 2, 1]
    tail = reviews.tail_reviews(slots)
    extended = words.top_words(words.tail_tokens(tail)).orderBy("rank").collect()
    assert [r.word for r in extended] == ["kargo", "güzel", "iade", "kumaş",
                                          "hızlı", "geç", "ettim", "ince", "gün", "dayandı"]


def test_tokens_lowercase_dotted_capital_i_by_default_rules(spark):
    slots = product_reviews(spark)
    toks = words.review_tokens(slots).where("pos = 4").orderBy("token_pos").collect()
    assert [(r.token_pos, r.word) for r in toks] == [(0, "i̇yi̇"), (1, "kumaş")]


def test_tokens_number_pieces_including_leading_blank(spark):
    # Made-up comments with blanks, no-break spaces and punctuation runs.
    rows = [(0, "2023-01-01", 5, "A", "  Güzel ürün... harika--çok 'iyi' güzel."),
            (1, "2023-01-01", 5, "A", None)]
    toks = words.review_tokens(product_reviews(spark, rows)).orderBy("pos", "token_pos").collect()
    assert [(r.pos, r.token_pos, r.word) for r in toks] == [
        (0, 1, "güzel"), (0, 3, "harika"), (0, 6, "güzel")]


def test_tail_and_prompt(spark):
    slots = product_reviews(spark)
    tail = reviews.tail_reviews(slots, n=2).orderBy("tail_rank").collect()
    assert [(r.tail_rank, r.pos) for r in tail] == [(1, 5), (2, 4)]
    prompt = reviews.summary_prompts(reviews.tail_reviews(slots, n=2)).first()
    assert prompt.review_count == 2
    assert prompt.prompt == "Özetle: ***İYİ kumaş e-posta 10numara "


def test_copies_of_a_slot_count_once(spark):
    slots = product_reviews(spark)
    doubled = distinct_slots(slots.unionByName(slots))
    assert sellers.seller_stats(doubled).count() == 3
    assert doubled.count() == 6


def test_missing_and_null_sellers(spark):
    rows = [(0, "2023-01-01", 4, "", "a"), (1, "2023-01-01", 2, None, "b"), (2, "2023-01-01", None, "X", "c")]
    stats = sellers.seller_stats(product_reviews(spark, rows))
    got = sorted((r.seller_name, r.total_reviews, r.average_rating) for r in stats.collect())
    assert got == [("", 1, 4.0), ("X", 0, None)]
    share = sellers.seller_review_share(stats).collect()
    assert sorted((r.seller_name, r.share_pct) for r in share) == [("", 100.0), ("X", 0.0)]


def test_monthly_counts_zero_fill_and_forecast(spark):
    rows = [(0, "2023-01-10", 5, "A", "x"), (1, "2023-01-11", 5, "A", "x"), (2, "2023-03-01", 5, "A", "x"),
            (3, "", 5, "A", "x")]
    series = reviews.monthly_review_counts(product_reviews(spark, rows))
    got = sorted((str(r.month_start), r.review_count) for r in series.collect())
    assert got == [("2023-01-01", 2), ("2023-02-01", 0), ("2023-03-01", 1)]
    fc = reviews.review_count_forecast(series).first()
    assert fc.months == 3 and abs(fc.slope + 0.5) < 1e-12 and abs(fc.intercept - 1.5) < 1e-12
    assert str(fc.next_month) == "2023-04-01" and abs(fc.forecast - 0.0) < 1e-12


def test_rating_gap_to_best_seller(spark):
    gaps = sellers.product_rating_gap(sellers.seller_stats(product_reviews(spark)))
    got = {r.seller_name: (r.best_rating, round(r.gap, 9)) for r in gaps.collect()}
    assert got == {"Cem": (5.0, 0.0), "Alfa": (5.0, -0.5), "Beta": (5.0, round(8 / 3 - 5.0, 9))}
