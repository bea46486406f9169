"""Plan shape: JVM-only evaluation, map-side limits and pruned scans."""

import io
from contextlib import redirect_stdout

from bazaarlens.plans import products, stores, words


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_evaluation_in_batch_jobs(spark, sf001):
    for job in (products.seller_leaderboard, products.product_report, words.top_words,
                stores.store_report, stores.seller_reviews_by_weekday):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_top_k_cuts_map_side_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(products.tail_reviews(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(products.seller_stats(spark, sf001))
    schema_lines = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schema_lines and all("comment:" not in line and "fetched_at" not in line for line in schema_lines)
