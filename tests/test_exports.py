"""Written report tables read back equal to what was written; stored summaries are reused."""

import os
import tempfile
from collections import Counter

import pytest

from bazaarlens.operators import reviews, sellers, summaries, words
from bazaarlens.plans import exports, products
from bazaarlens.session import checkpoint_root, stage
from bazaarlens.sources.sinks import newest_report, read_report, write_report
from bazaarlens.sources.storage import read_snapshot, write_snapshot
from helpers import product_reviews


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select(*a.columns).collect()))


def test_round_trip_in_each_format(spark):
    slots = product_reviews(spark)
    tables = {"seller_stats": sellers.seller_stats(slots),
              "top_words": words.top_words(words.review_tokens(slots))}
    for fmt in ("parquet", "json", "orc", "csv"):
        out = tempfile.mkdtemp(prefix=f"bazaarlens-export-{fmt}-")
        paths = write_report(tables, out, fmt)
        back = read_report(spark, paths, fmt)
        for name, df in tables.items():
            assert back[name].count() == df.count(), (fmt, name)
            if fmt in ("parquet", "orc"):
                assert _same(df, back[name]), (fmt, name)


def test_csv_keeps_line_breaks_quotes_blanks_and_leading_zeros(spark):
    # Made-up rows with everything that a naive CSV file breaks on.
    rows = [("007", 'two\nlines, "quoted"', ["a", 'b"c'], 1.5), ("008", "  outer blanks ", [], None), ("009", None, None, 0.0),
            ("010", "", ["x\ny"], 2.0), ("011", "back\\slash\\", None, 3.0)]
    table = spark.createDataFrame(rows, "product_id string, comment string, words array<string>, rate double")
    paths = write_report({"t": table}, tempfile.mkdtemp(prefix="bazaarlens-export-csv-"), "csv")
    back = read_report(spark, paths, "csv", {"t": table.schema})["t"]
    want = [(i, comment or None, words, rate) for i, comment, words, rate in rows]  # an empty text is read as null
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)
    assert {r.product_id for r in read_report(spark, paths, "csv")["t"].collect()} == {r[0] for r in rows}


def test_snapshots_become_visible_when_complete(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="bazaarlens-snapshot-"), "registry")
    assert read_snapshot(spark, table) is None
    first = product_reviews(spark)
    write_snapshot(first, table)
    write_snapshot(first.limit(2), table)
    assert read_snapshot(spark, table).count() == 2


def test_readers_find_a_whole_set_of_tables_while_the_next_is_written(spark):
    out = tempfile.mkdtemp(prefix="bazaarlens-sets-")
    assert newest_report(spark, out) == {}
    old, new = spark.range(3), spark.range(5)
    broken = spark.range(5).selectExpr("raise_error('stopped') AS id")
    first = write_report({"a": old, "b": old}, out)
    with pytest.raises(Exception):
        write_report({"a": new, "b": broken}, out)
    assert newest_report(spark, out) == first
    assert [df.count() for df in read_report(spark, newest_report(spark, out)).values()] == [3, 3]
    assert newest_report(spark, out) != write_report({"a": new, "b": new}, out) == newest_report(spark, out)


def test_finished_reports_leave_no_staged_inputs(spark, sf001):
    kept = stage(spark.range(3), spark, "of-another-job")
    folder = f"{checkpoint_root(spark)}/bazaarlens/stage"

    def staged():
        return {os.path.join(name, run) for name in os.listdir(folder) for run in os.listdir(f"{folder}/{name}")}

    before = staged()
    exports.write_store_report(spark, sf001, tempfile.mkdtemp(prefix="bazaarlens-reports-"))
    assert staged() == before and kept.count() == 3


def _failing_summariser():
    def failing(prompt):
        raise RuntimeError("summariser unavailable")
    return failing


def _mended_summariser():
    return lambda prompt: "fine"


def _name(summarizer):
    return f"{summarizer.__module__}.{summarizer.__qualname__}"


def test_summaries_are_answered_once_and_failures_recorded(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="bazaarlens-summaries-"), "answers")
    prompts = reviews.summary_prompts(reviews.tail_reviews(product_reviews(spark)))
    first = summaries.summarize_reviews(spark, prompts, lambda p: p.upper()[:20], store=store, name="upper").collect()
    assert [(r.summary, r.error) for r in first] == [("ÖZETLE: ***KARGO HIZ", None)]
    again = summaries.summarize_reviews(spark, prompts, _failing_summariser(), store=store, name="upper").collect()
    assert [(r.summary, r.error) for r in again] == [("ÖZETLE: ***KARGO HIZ", None)]
    other = reviews.summary_prompts(reviews.tail_reviews(product_reviews(spark, product_id="p2")))
    failed = summaries.summarize_reviews(spark, other, _failing_summariser(), store=store).collect()
    assert failed[0].summary is None and "summariser unavailable" in failed[0].error
    retried = summaries.summarize_reviews(spark, other, _mended_summariser(), store=store, name=_name(_failing_summariser())).collect()
    assert [(r.summary, r.error) for r in retried] == [("fine", None)]
    own = summaries.summarize_reviews(spark, prompts, _mended_summariser(), store=store).collect()
    assert [r.summary for r in own] == ["fine"]


def _counting_summariser(log, broken):
    """Notes every prompt that it gets; while ``broken`` exists, its process dies at one of them."""
    def answer(prompt):
        with open(log, "a") as calls:
            calls.write(prompt + "\n")
        if prompt == "p7" and os.path.exists(broken):
            os._exit(1)
        return prompt.upper()
    return answer


def test_answers_of_finished_tasks_survive_a_task_that_dies(spark):
    base = tempfile.mkdtemp(prefix="bazaarlens-summaries-")
    log, broken, store = f"{base}/calls", f"{base}/broken", f"{base}/answers"
    open(broken, "w").close()
    prompts = spark.createDataFrame([(str(i), f"p{i}") for i in range(40)], "product_id string, prompt string")

    def run():
        return summaries.summarize_reviews(spark, prompts, _counting_summariser(log, broken), store=store, name="counting", batch_prompts=2)

    with pytest.raises(Exception):
        run()
    kept = {r.summary.lower() for r in summaries.kept_answers(spark, store, "counting").collect()}
    os.rename(broken, f"{base}/mended")
    answers = {r.product_id: (r.summary, r.error) for r in run().collect()}
    assert answers == {str(i): (f"P{i}", None) for i in range(40)}
    calls = Counter(open(log).read().split())
    assert kept and "p7" not in kept and all(calls[prompt] == 1 for prompt in kept)
    written = [name for name in os.listdir(store) if name.endswith(".parquet")]
    assert len(written) >= 20  # one file per task of two prompts
