"""Stages of the corpus pipeline on small rows whose other columns have the names of results."""

import tempfile

import corpus_pipeline


def test_columns_named_like_results_keep_their_values(spark):
    folder = tempfile.mkdtemp(prefix="bazaarlens-pipeline-")
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "a", "said one two three", "s", 7, 5), (2, "a", "plain words", "t", 8, 6), (3, None, None, None, None, None)],
                                 "doc_id long, source string, text string, score string, n_hit int, copy int")
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.where("doc_id > 1").collect()))
    mixed = corpus_pipeline.mix_sources(spark, kept, folder)
    assert mixed.columns == ["doc_id", "source", "text", "score", "n_hit", "copy"]
    rows = {(r.doc_id, r.score, r.n_hit) for r in mixed.collect()}
    assert rows == {(2, "t", 8), (3, None, None)} and {r["copy"] for r in mixed.select("copy").collect()} <= {1, 2}
