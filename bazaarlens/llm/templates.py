"""Lines that recur across documents, also where single fields in them vary.

Lines are sorted into a log-template tree of fixed depth: by number of tokens,
then by their leading tokens.  Tokens with a digit always count as a variable
field.  Within a leaf, a token that recurs at its place in enough documents is a
constant and any other is a variable field, written ``<*>``; the constants and
fields make the line's template.  Templates found in enough documents are
boilerplate, and only their first document keeps the line.  A line of few tokens
says too little with a field in it, so it is a template of its own, digits
included, and recurs only word for word.

The tree is a set of keys, not an object: leaves and templates are counted with
partial aggregation, so a leaf with a third of all lines loads no single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.texts import without
from bazaarlens.operators.wanted import keep_wanted
from bazaarlens.session import stage

FIELD = "<*>"


def _tokens(line: Column) -> Column:
    """Tokens between white space, those with a digit replaced by the field mark."""
    return F.transform(F.filter(F.split(line, r"\s+"), lambda t: t != ""), lambda t: F.when(t.rlike("[0-9]"), FIELD).otherwise(t))


def _squeezed(line: Column) -> Column:
    """The line trimmed, with one space for each run of white space; most lines need no pattern search."""
    uneven = reduce(lambda a, b: a | b, [F.contains(line, F.lit(gap)) for gap in ("  ", "\t", "\r", "\f", "\x0b")])
    return F.trim(F.when(uneven, F.regexp_replace(line, r"[\t\x0B\f\r]\s*| \s+", " ")).otherwise(line))


def _leaf(line: str, depth: int) -> Column:
    """Key of a trimmed line in the tree: its number of tokens and the leading ones, fields masked."""
    return F.xxhash64("n", F.regexp_replace(F.substring_index(line, " ", depth), r"\S*[0-9]\S*", FIELD))


def find_templates(lines: DataFrame, depth: int, min_documents: int, min_tokens: int, min_constant: float) -> DataFrame:
    """Lines of recurring templates: ``row``, ``at``, ``template`` and ``first`` (the row that keeps it).

    ``lines`` has ``row`` (a number per document), ``at`` (place of the line) and ``line`` (trimmed, one space between tokens).
    """
    spark = lines.sparkSession
    sized = lines.withColumn("n", F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    # a line of few tokens is a leaf of its own
    brief = F.col("n") < min_tokens
    placed = (sized.where(~brief | (F.col("line") != ""))
              .withColumn("leaf", F.when(brief, F.xxhash64("line")).otherwise(_leaf("line", depth))))
    # a leaf seen in one document only cannot hold a recurring line; the test needs two numbers per leaf
    shared = stage(placed.groupBy("leaf").agg(F.min("row").alias("a"), F.max("row").alias("b"), F.count("*").alias("lines"))
                   .where((F.col("a") != F.col("b")) & (F.col("lines") >= min_documents)).select("leaf"), spark, "template-leaves")
    # lines are filtered where they are read and never shuffled; a few from other leaves may pass, but recur nowhere
    found = stage(keep_wanted(placed, shared, ["leaf"]).select("leaf", "row", "at", F.when(brief, F.col("line")).alias("brief"),
                                                               F.when(~brief, _tokens(F.col("line"))).alias("tokens")), spark, "template-lines")
    kept = found.where(F.col("brief").isNull())
    places = kept.select("leaf", "row", F.posexplode("tokens").alias("place", "token")).where(F.col("token") != FIELD)
    constant = (places.select("leaf", "row", F.xxhash64("place", "token").alias("placed")).distinct()
                .groupBy("leaf", "placed").agg(F.count("*").alias("documents"))
                .where(F.col("documents") >= min_documents).groupBy("leaf").agg(F.collect_list("placed").alias("constants")))
    masked = F.transform("tokens", lambda t, i: F.when(F.array_contains("constants", F.xxhash64(i, t)), t).otherwise(FIELD))
    fixed = F.size(F.filter("template", lambda t: t != FIELD))
    known = stage(kept.join(constant, "leaf").select("row", "at", masked.alias("template"))
                  .where(fixed >= min_constant * F.size("template")).withColumn("template", F.array_join("template", " "))
                  .unionByName(found.where(F.col("brief").isNotNull()).select("row", "at", F.col("brief").alias("template"))), spark, "line-templates")
    recurring = (known.select("template", "row").distinct().groupBy("template")
                 .agg(F.count("*").alias("documents"), F.min("row").alias("first")).where(F.col("documents") >= min_documents))
    return stage(known.join(recurring, "template"), spark, "recurring-lines")


def drop_recurring_lines(documents: DataFrame, id_: str = "doc_id", text: str = "text", depth: int = 3, min_documents: int = 10,
                         min_tokens: int = 5, min_constant: float = 0.7) -> DataFrame:
    """``documents`` without the lines whose template recurs in at least ``min_documents`` documents.

    The document with the smallest id keeps the first line of each template, so
    no wording is lost from the corpus.  Lines of fewer than ``min_tokens``
    tokens must recur word for word; blank lines and templates with less than
    ``min_constant`` constant tokens stay.
    Adds ``n_lines``, ``n_dropped`` and ``templates`` (those dropped); existing
    columns of these names are replaced.  Null texts have no lines; rows without
    an id keep theirs; rows with one id count as one document.
    """
    base = without(documents, "n_lines", "n_dropped", "templates", "_id", "_gone")
    body = F.split(text, "\n", -1)
    lines = (base.where(F.col(id_).isNotNull()).select(F.col(id_).alias("row"), F.posexplode(body).alias("at", "line"))
             .withColumn("line", _squeezed(F.col("line"))))
    found = find_templates(lines, depth, min_documents, min_tokens, min_constant)
    keepers = found.where("row = first").groupBy("template").agg(F.min("at").alias("kept_at"))
    gone = (found.join(keepers, "template").where("row <> first or at <> kept_at")
            .groupBy(F.col("row").alias("_id")).agg(F.collect_set(F.struct("at", "template")).alias("_gone")))
    # files hold each template once, so Spark takes these rows for far smaller than they are and would broadcast them
    out = base.join(gone.hint("merge"), F.col(f"`{id_}`") == F.col("_id"), "left")
    places = F.transform("_gone", lambda g: g["at"])
    left = F.array_join(F.filter(body, lambda line, i: ~F.array_contains(places, i)), "\n")
    return (out.withColumn("n_lines", F.coalesce(F.when(F.col(text).isNotNull(), F.size(body)), F.lit(0)))
            .withColumn("n_dropped", F.coalesce(F.size("_gone"), F.lit(0)))
            .withColumn("templates", F.coalesce(F.array_sort(F.array_distinct(F.transform("_gone", lambda g: g["template"]))), F.array().cast("array<string>")))
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left)).drop("_id", "_gone"))
