"""The operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.llm import decontaminate, hosts, language_model, mixing, near_duplicates, neighbours, repeats, surrogates, templates, toxicity, whitening

#: Host, path and verdict of the standing URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str = "doc_id"):
    """Fifth of the rows, from 0 to 4, by checksum of the id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside a benchmark passage, and a digest of the items found."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(documents, _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words a mix of all sources takes."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(documents)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that fits, and whether to allow or block it."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return hosts.judge_pages(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def private_data_replaced(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by surrogates, and how many places changed.

    Who knows ``key`` can try which name gives a surrogate.  Without one a new
    random key is drawn, and two runs give different surrogates.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_entities(documents, key or secrets.token_hex(16))


def recurring_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(documents)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The classifier fitted to the labelled documents outside fold 0."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(_fold() != 0)
    return toxicity.train(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is toxic; fold 0 is held out from training."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(documents, toxicity_model(spark, folder))
    return scored.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability under word frequencies and under a suffix tree; fold 1 is held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", F.coalesce(_fold() != 1, F.lit(True)).alias("train"))
    scored = language_model.score_texts(documents, "train")
    return scored.select("doc_id", F.coalesce(_fold() == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its near-duplicate class, its exact copies and the different texts similar to it."""
    classes = near_duplicates.group_near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return classes.select("doc_id", "class_id", "n_copies", "n_links")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats earlier documents, and a digest of what remains."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.coalesce("text", F.lit("").cast("binary")), 256).alias("kept_sha256"))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and leading component: its whitened value, with figures on the fit."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    projected, model, identity_error = whitening.whiten(vectors)
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    rows = projected.select("vec_id", F.lit(model.count).cast("long").alias("n"),
                            whitening.squared_deviation(F.col("x"), model.count, model.sums).alias("deviation"),
                            F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                       F.get(explained, "place").alias("explained"), F.lit(identity_error).alias("identity_error"))
