"""Saving every report table so dashboards read them without recomputing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import summaries
from bazaarlens.plans.products import product_report_tables, product_slots
from bazaarlens.plans.requests import filtered_product_report_tables
from bazaarlens.plans.stores import facts, rated, store_report_tables
from bazaarlens.session import stage, temporary_stages, work_path
from bazaarlens.sources.sinks import manifest, write_report
from bazaarlens.sources.tables import PRODUCT_REVIEWS, REPORT_REQUESTS, read_table


def report_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Product and store report tables.  Each report's input is staged once and shared."""
    slots = stage(product_slots(spark, folder), spark, "product_slots")
    rated_rows = stage(rated(spark, folder), spark, "rated_products")
    seller_facts = stage(facts(spark, folder), spark, "seller_review_facts")
    return {**product_report_tables(slots), **store_report_tables(rated_rows, seller_facts)}


def export_report_tables(spark: SparkSession, folder: str, out_dir: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Write all report tables to ``out_dir`` in ``fmt``; returns the manifest of what was written."""
    out_dir = out_dir or work_path(spark, "reports", unique=True)
    with temporary_stages(spark):
        paths = write_report(report_tables(spark, folder), out_dir, fmt)
    return manifest(spark, paths, fmt)


def write_product_report(spark: SparkSession, folder: str, out_dir: str,
                         fmt: str = "parquet") -> dict[str, str]:
    """Write the product report: headline, seller figures in name order, rating mix, months,
    top words and seller shares, all from one staged read of the review table."""
    with temporary_stages(spark):
        slots = stage(product_slots(spark, folder), spark, "product_slots")
        return write_report(product_report_tables(slots), out_dir, fmt)


def write_store_report(spark: SparkSession, folder: str, out_dir: str,
                       fmt: str = "parquet") -> dict[str, str]:
    """Write the store report: headline, ranked products, star histogram, bubble points and
    seller review calendars."""
    with temporary_stages(spark):
        rated_rows = stage(rated(spark, folder), spark, "rated_products")
        seller_facts = stage(facts(spark, folder), spark, "seller_review_facts")
        return write_report(store_report_tables(rated_rows, seller_facts), out_dir, fmt)


def write_filtered_product_report(spark: SparkSession, folder: str, out_dir: str,
                                  summarizer: Callable[[str], str] | None = None,
                                  fmt: str = "parquet") -> dict[str, str]:
    """Write the filtered report of every request, with one summary per request prompt.

    Prompts are answered once through the caller's summariser and kept, so
    rewriting the report does not ask again.
    """
    with temporary_stages(spark):
        tables = filtered_product_report_tables(read_table(spark, folder, REPORT_REQUESTS), read_table(spark, folder, PRODUCT_REVIEWS))
        prompts = stage(tables["request_summary_prompts"], spark, "request_prompts")
        tables["request_summaries"] = summaries.summarize_reviews(
            spark, prompts, summarizer or summaries.central_sentence, key="request_id")
        return write_report(tables, out_dir, fmt)
