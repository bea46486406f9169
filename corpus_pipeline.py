"""Preparation of a text corpus for training, as a chain of stages.

Each stage takes (spark, docs, folder), works on all documents that the one
before kept, and returns them with the columns of ``documents``.  ``run`` writes
every stage's result and continues from the written table, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm import decontaminate, mixing, near_duplicates, templates, toxicity
from bazaarlens.session import stage


_READ = ("doc_id", "source", "text")  # by the operators


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no operator reads in one, so that none has the name of a result."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in _READ]
    return docs.select(*_READ, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _back(docs: DataFrame, *without: str) -> list[Column]:
    """The columns of ``docs``, taken from what ``_apart`` made of it."""
    return [F.col(c if c in _READ else f"_others.`{c}`").alias(c) for c in docs.columns if c.lower() not in without]


def _like(result: DataFrame, docs: DataFrame) -> DataFrame:
    """``result`` with the columns of ``docs``, the text length up to date."""
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, fitted to the folder's labels, finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_texts(_apart(docs), model).where("score < 0.5").select(*_back(docs))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and documents of which nothing else is left."""
    cleaned = templates.drop_recurring_lines(docs)
    return _like(cleaned.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate class, once."""
    classes = near_duplicates.group_near_duplicates(docs).where("is_first")
    first = stage(classes.select("doc_id", F.col("text_hash").alias("_text")).distinct(), spark, "kept-texts")
    same = (docs.withColumn("_text", F.xxhash64("text")).withColumn("_id", F.xxhash64("doc_id"))
            .join(first.select(F.xxhash64("doc_id").alias("_id"), "_text"), ["_id", "_text"]))
    again = Window.partitionBy("_id", "_text").orderBy("_text")
    return same.withColumn("_time", F.row_number().over(again)).where("_time = 1").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.find_passages(_apart(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("n_hit = 0").select(*_back(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source supplies its share of words; ``copy`` counts from 1 and replaces a column of that name."""
    mixed = mixing.mix_sources(_apart(docs)).where("copies > 0")
    return mixed.select(*_back(docs, "copy"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
