import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bazaarlens.functions import (
    day_month_swapped, epoch_ms_to_local_date, extract_store_id, is_complete_json, is_json_array_text,
    is_empty_json_container, month_name, percent_label, review_date, round_rating, star_bucket,
    vote_rate, weekday_index, weekday_name,
)
from bazaarlens.functions.json import without_fields


def test_round_rating_uses_exact_binary_value_ties_to_even(spark):
    df = spark.createDataFrame([(2.675,), (4.125,), (4.496,), (0.9,), (1.005,), (5.0,), (None,)], "x double")
    got = [r[0] for r in df.select(round_rating("x")).collect()]
    assert got == [Decimal("2.67"), Decimal("4.12"), Decimal("4.50"), Decimal("0.90"),
                   Decimal("1.00"), Decimal("5.00"), None]


def test_round_rating_matches_python_formatting_on_a_grid(spark):
    values = [i / 1000 for i in range(0, 5001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_rating("x")).collect()]
    assert got == [Decimal(f"{v:.2f}") for v in values]


def test_star_bucket_edges(spark):
    df = spark.createDataFrame([(Decimal(s),) for s in
                                ["0.99", "1.00", "1.49", "1.50", "2.49", "2.50", "3.50", "4.49", "4.50", "5.00"]],
                               "r decimal(3,2)")
    assert [r[0] for r in df.select(star_bucket("r")).collect()] == [None, 1, 1, 2, 2, 3, 4, 4, 5, 5]


def test_percent_label(spark):
    df = spark.createDataFrame([(12.5,), (0.0,), (100.0,), (16.65,), (33.33333,)], "p double")
    assert [r[0] for r in df.select(percent_label("p")).collect()] == [
        "(12.5%)", "(0.0%)", "(100.0%)", f"({16.65:.1f}%)", "(33.3%)"]


def test_extract_store_id(spark):
    urls = ["/shop-m-107703", "/kalem-24-m-107703", "/m-007", "/shop", "/shop-M-12", None, ""]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(extract_store_id("u")).collect()] == [
        "107703", "24", "007", None, None, None, None]


def test_review_date_takes_first_ten_characters(spark):
    texts = ["2023-03-05T10:00:00", "2023-03-05T23:30:00+03:00", "2023-03-05T01:00:00.000Z",
             "", None, "05.03.2023", "2023-02-30T00:00:00", "2023-3-5", "2023-03"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(review_date("t")).collect()]
    d = dt.date(2023, 3, 5)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_epoch_ms_to_local_date_in_istanbul(spark):
    ms = [1677965400000, 1679745600000, 1672522200000, None]
    df = spark.createDataFrame([(m,) for m in ms], "ms long")
    local = epoch_ms_to_local_date("ms")
    got = df.select(local.alias("d"), weekday_name(weekday_index(local)).alias("w"),
                    weekday_name(weekday_index(day_month_swapped(local))).alias("c"),
                    month_name(F.month(local)).alias("m")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2023, 3, 5), "Pazar", "Çarşamba", "Mart"),
        (dt.date(2023, 3, 25), "Cumartesi", "Cumartesi", "Mart"),
        (dt.date(2023, 1, 1), "Pazar", "Pazar", "Ocak"),
        (None, None, None, None)]


def test_local_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1677965400000,)], "ms long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(epoch_ms_to_local_date("ms")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.date(2023, 3, 5)


def test_vote_rate_takes_first_exact_match(spark):
    schema = "ratings array<struct<voteType:string, vote:struct<rate:int>>>"
    df = spark.createDataFrame([
        ([("SELLER", (5,)), ("CARGO", (3,))],),
        ([("CARGO", (2,)), ("CARGO", (4,))],),
        ([],),
        (None,),
        ([("seller", (1,)), ("SELLER", (None,))],),
    ], schema)
    got = [tuple(r) for r in df.select(vote_rate("ratings", "SELLER"), vote_rate("ratings", "CARGO")).collect()]
    assert got == [(5, 3), (None, 2), (None, None), (None, None), (None, None)]


def test_json_checks(spark):
    bodies = ['{"a": 1}', '{"a": [1, 2', "<html></html>", "[]", " {} ", '{"a":1} x', "[1, 2]", "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [tuple(r) for r in df.select(is_complete_json("b"), is_empty_json_container("b")).collect()]
    assert got == [(True, False), (False, False), (False, False), (True, True), (True, True),
                   (False, False), (True, False), (False, False), (False, False)]


def test_json_bodies_with_white_space_and_trailing_values(spark):
    valid = ['{"a":1}\n', "\n[1]", '{"a":1,"a":2}', "\t{}\r\n"]
    invalid = ["429 Too Many Requests", '{"a":1} {"b":2}', '{"a":1}}', "[1][2]", "1,2", " \n"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(valid + invalid)], "i int, b string").orderBy("i")
    got = df.select(is_complete_json("b").alias("ok"), is_json_array_text("b").alias("array")).collect()
    assert [r.ok for r in got] == [True] * len(valid) + [False] * len(invalid)
    assert [r.array for r in got] == [False, True] + [False] * (len(valid) + len(invalid) - 2)


def test_personal_fields_are_blanked(spark):
    # invented buyer data, once cut off in the middle
    bodies = [r'{"userFullName":"A \" B","shipmentNumber":123,"x":"y"}', '[{"x":1,"userFullName":"Ay']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(without_fields("b", "userFullName", "shipmentNumber")).collect()]
    assert got == ['{"userFullName":null,"shipmentNumber":null,"x":"y"}', '[{"x":1,"userFullName":null']


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace
    import pytest
    from bazaarlens.session import checkpoint_root
    context = SimpleNamespace(master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
