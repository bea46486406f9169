"""Report requests answered as users post them.

Each micro-batch of requests gets the filtered product report of its own
requests, so only the reviews of their products are read past the scan.  The
summaries go through the ledger of answers, which a restart finds again:
a prompt whose answer was kept is not asked a second time, and one that fails
leaves a message in its row and doesn't stop the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaarlens.operators.summaries import central_sentence, summarize_reviews
from bazaarlens.plans.requests import filtered_product_report_tables
from bazaarlens.session import stage, temporary_stages
from bazaarlens.streaming.changelog import read_current, write_changes


def answer_requests(requests: DataFrame, reviews: DataFrame, summarizer: Callable[[str], str], store: str) -> DataFrame:
    """One report row per request, with the summariser's answer to its prompt in place of the prompt.

    Requests without chosen reviews have no prompt, and get neither a summary nor an error.
    """
    report = stage(filtered_product_report_tables(requests, reviews)["filtered_product_report"], requests.sparkSession, "request-reports", "zstd")
    prompts = report.where("prompt IS NOT NULL").select("request_id", "prompt")
    answers = summarize_reviews(requests.sparkSession, prompts, summarizer, store=store, key="request_id")
    return report.drop("prompt").join(answers, "request_id", "left")


def start_request_answers(spark: SparkSession, source_dir: str, schema: T.StructType, reviews: DataFrame, out_dir: str, checkpoint_dir: str,
                          summarizer: Callable[[str], str] = central_sentence, max_files_per_trigger: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Answer the requests that arrive in ``source_dir`` from the stored ``reviews``; ``read_answers`` reads the answers."""
    out_dir = out_dir.rstrip("/")

    def run(batch: DataFrame, batch_id: int) -> None:
        with temporary_stages(batch.sparkSession):
            requests = stage(batch.dropDuplicates(["request_id"]), batch.sparkSession, "requests")
            write_changes(answer_requests(requests, reviews, summarizer, f"{out_dir}/summary-answers"), f"{out_dir}/reports", batch_id)

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """One row per answered request; None before the first batch."""
    return read_current(spark, f"{out_dir.rstrip('/')}/reports", ["request_id"])
