"""Review summaries from a caller-supplied summariser, answered once and kept.

The summariser is any function from prompt text to summary text (for
example a client of a hosted language model).  It runs on the executors in
Arrow batches; a failure of one prompt is reported in ``error`` and does not
fail the job.  Answers are kept under the summariser's name and the prompt's
hash: equal prompts are asked once, reruns reuse earlier answers, and another
summariser gets its own.  A failed prompt is asked again by the next run.

Answers are kept in a ledger of small batches.  Each batch is a task, whose
answers are in the ledger for good once it ends.  So neither a retried task nor
a rerun after a stop asks for answers of other batches again, and the number of
tasks follows the number of prompts.

The summariser is shipped to the executors with the task: lambdas and
closures travel by value, module-level functions by reference, so their
module must be importable on the executors.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarlens.session import ship_package, stage, work_path
from bazaarlens.sources.storage import path_exists

ANSWER_SCHEMA = "summarizer string, prompt_hash string, summary string, error string, run string"

#: Prompts that a task answers before they are kept.
BATCH_PROMPTS = 20


def central_sentence(prompt: str) -> str:
    """A small extractive summariser: the sentence whose words are the most common in all comments of the prompt."""
    body = prompt.split("***", 1)[-1]
    sentences = [s.strip() for s in re.split(r"(?<=[.!?])\s+|\n|\*{3}", body) if s.strip()]
    counts = Counter(w for s in sentences for w in set(s.lower().split()))
    return max(sentences, key=lambda s: sum(counts[w] for w in set(s.lower().split())) / (len(set(s.split())) + 3), default="")


def _answer(summarizer: Callable[[str], str], name: str, run_id: str):
    def run(batches):
        for pdf in batches:
            out_summary, out_error = [], []
            for prompt in pdf["prompt"]:
                try:
                    out_summary.append(str(summarizer(prompt)))
                    out_error.append(None)
                except Exception as exc:  # one bad prompt must not fail the job
                    out_summary.append(None)
                    out_error.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"summarizer": name, "prompt_hash": pdf["prompt_hash"],
                                "summary": out_summary, "error": out_error, "run": run_id})
    return run


def kept_answers(spark: SparkSession, store: str, name: str) -> DataFrame:
    """``prompt_hash`` and ``summary`` of every prompt that the summariser ``name`` has answered."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], "prompt_hash string, summary string")
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(store).where((F.col("summarizer") == name) & F.col("error").isNull())
    return answers.groupBy("prompt_hash").agg(F.min("summary").alias("summary"))


def summarize_reviews(spark: SparkSession, prompts: DataFrame,
                      summarizer: Callable[[str], str], store: str | None = None,
                      key: str = "product_id", name: str | None = None, batch_prompts: int = BATCH_PROMPTS) -> DataFrame:
    """``key, summary, error`` for every prompt; new prompts are answered and kept in ``store``.

    ``name`` tells summarisers apart in the store (by default the function's own
    name).  A task answers ``batch_prompts`` prompts, and its answers are kept
    when it ends, whatever becomes of the other tasks or the job.
    """
    store = store or work_path(spark, "summary-answers")
    name = name or f"{summarizer.__module__}.{summarizer.__qualname__}"
    run_id = uuid.uuid4().hex
    ship_package(spark)
    keyed = stage(prompts.select(key, "prompt", F.sha2("prompt", 256).alias("prompt_hash"), F.monotonically_increasing_id().alias("_row")), spark, "prompts", "zstd")
    # hashes tell what to ask, so the prompts themselves are not de-duplicated, written again and compared
    asked = keyed.groupBy("prompt_hash").agg(F.min("_row").alias("_row"))
    pending = stage(asked.join(kept_answers(spark, store, name), "prompt_hash", "left_anti").select("_row"), spark, "pending-prompts")
    tasks = -(-pending.count() // batch_prompts)
    if tasks:
        texts = keyed.select("_row", "prompt_hash", "prompt").join(pending, "_row", "left_semi")
        # ranges of row numbers give every task as many prompts
        answers = texts.repartitionByRange(tasks, "_row").drop("_row").mapInPandas(_answer(summarizer, name, run_id), ANSWER_SCHEMA)
        # this version of the commit protocol moves a task's file into place when the task ends, not when the job does
        answers.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").mode("append").parquet(store)
    failures = spark.read.schema(ANSWER_SCHEMA).parquet(store).where((F.col("run") == run_id) & F.col("error").isNotNull()) if tasks else (
        spark.createDataFrame([], ANSWER_SCHEMA))
    failures = failures.groupBy("prompt_hash").agg(F.min("error").alias("error"))
    answered = keyed.join(kept_answers(spark, store, name), "prompt_hash", "left").join(failures, "prompt_hash", "left")
    return answered.select(key, "summary", F.when(F.col("summary").isNull(), F.col("error")).alias("error"))
