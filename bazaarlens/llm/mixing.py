"""Mixing sources so that each supplies its share of the training words.

Targets are set per source by weight and limited to ``cap`` times what the
source holds.  Entropy balancing then finds the document rates closest to one
(in relative entropy, each rate between 0 and ``cap``) whose expected words
meet every target: the solution is an exponential tilt by document size with
one multiplier per source, found by Newton steps on the convex dual.  Rates are
rounded to whole copies with a keyed random offset, shifted per source so that
the words taken meet the target to within about one document.

The steps work on counts of documents per source and size, made once; only
per-source totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.texts import without
from bazaarlens.session import stage

MAX_SOURCES = 1_000_000
_ROUND_BINS = 1 << 14


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, cap: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``cap`` times its size; the excess goes to the others by weight."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    target, full = np.zeros(len(size)), size <= 0
    while not full.all():
        left = total - target[full].sum()
        target[~full] = left * weight[~full] / weight[~full].sum()
        over = ~full & (target > cap * size)
        if not over.any():
            break
        target[over] = cap * size[over]
        full |= over
    return target


def _rate(tilt: Column, relative: Column, cap: float) -> Column:
    """The rate of a document: 1 without a tilt, within 0 and ``cap``."""
    return F.lit(float(cap)) / (1 + (cap - 1) * F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), -tilt * relative))))


def balance(counts: DataFrame, sizes: np.ndarray, documents: np.ndarray, targets: np.ndarray, cap: float,
            steps: int = 60, tolerance: float = 1e-5) -> np.ndarray:
    """The multiplier of each source, by Newton steps with a bracket; one small aggregation per step.

    ``counts`` has ``source_no``, ``size`` and ``n`` (documents of that size).
    Raises an error if a source still misses its target after ``steps``.
    """
    spark = counts.sparkSession
    mean = np.maximum(sizes / np.maximum(documents, 1), 1.0)
    tilt, low, high = np.zeros(len(sizes)), np.full(len(sizes), -1e6), np.full(len(sizes), 1e6)
    full, none = targets >= cap * sizes, targets <= 0
    tilt[full], tilt[none] = np.inf, -np.inf
    open_ = ~(full | none)
    for _ in range(steps):
        if not open_.any():
            break
        state = spark.createDataFrame([(int(k), float(tilt[k]), float(mean[k])) for k in np.flatnonzero(open_)],
                                      "source_no int, tilt double, mean double")
        relative = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), relative, cap)
        words = F.col("n") * F.col("size")
        rows = (counts.join(state, "source_no").groupBy("source_no")
                .agg(F.sum(words * rate).alias("got"),
                     F.sum(words * relative * rate * (1 - rate / cap)).alias("slope")).collect())
        for r in rows:
            k, gap = r["source_no"], r["got"] - targets[r["source_no"]]
            if abs(gap) <= tolerance * sizes[k]:
                open_[k] = False
                continue
            low[k], high[k] = (low[k], tilt[k]) if gap > 0 else (tilt[k], high[k])
            step = tilt[k] - gap / r["slope"] if r["slope"] > 0 else np.nan
            tilt[k] = step if low[k] < step < high[k] else (low[k] + high[k]) / 2
    if open_.any():
        raise RuntimeError(f"{int(open_.sum())} sources miss their target after {steps} steps")
    return tilt


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: int = 2,
                key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``documents`` with how often each is taken so that the sources reach their targets.

    Sources are ordered by code point, null last, and get the ``weights`` in
    turn; together they aim at ``share`` times all words.  Adds ``size`` (words
    of the text), ``source_size``, ``target`` (both of its source), ``rate``,
    ``copies`` and ``taken`` (``copies`` times ``size``).  The choice depends
    only on the rows, so reruns agree; repeated rows are treated alike.  Null
    and empty texts have size 0 and are taken once.
    """
    spark = documents.sparkSession
    base = without(documents, "size", "source_size", "target", "rate", "copies", "taken", "source_no", "_draw")
    sized = base.withColumn("size", word_count(F.col(text)))
    drawn = stage(sized.select(F.col(source).alias("source"), "size", _draw(key, "size").alias("_draw")),
                  spark, "mixing-sizes")
    totals = drawn.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: {source} does not look like a source column")
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
    sizes, number = np.array([r["size"] for r in totals], float), np.array([r["n"] for r in totals], float)
    weight = [weights[i % len(weights)] for i in range(len(totals))]
    targets = source_targets(sizes, weight, share * sizes.sum(), cap)
    names = spark.createDataFrame([(r["source"], i) for i, r in enumerate(totals)], "name string, source_no int")
    numbered = drawn.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    counts = stage(numbered.groupBy("source_no", "size").agg(F.count("*").alias("n")), spark, "mixing-counts")
    tilt = balance(counts, sizes, number, targets, cap)
    mean = np.maximum(sizes / np.maximum(number, 1), 1.0)

    plan = [(r["source"], i, float(tilt[i]), float(mean[i]), int(sizes[i]), float(targets[i])) for i, r in enumerate(totals)]
    schema = "source string, source_no int, tilt double, mean double, source_size long, target double"
    state = spark.createDataFrame(plan, schema)
    shift = _shifts(numbered.join(F.broadcast(state.select("source_no", "tilt", "mean")), "source_no"), targets, cap)
    state = state.join(F.broadcast(spark.createDataFrame([(i, float(s)) for i, s in enumerate(shift)] or [(0, 0.0)],
                                                         "source_no int, shift double")), "source_no")
    state = state.withColumnRenamed("source", "_source").drop("source_no")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(_bounded(cap))
    out = (sized.join(F.broadcast(state), F.col(f"`{source}`").eqNullSafe(F.col("_source")))
           .withColumn("rate", rate)
           .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(
               F.least(F.lit(cap), F.greatest(F.lit(0), F.floor(F.col("rate") + _draw(key, "size") + F.col("shift"))))).cast("int"))
           .withColumn("taken", F.col("copies") * F.col("size")))
    return out.drop("_source", "tilt", "mean", "shift")


def _draw(key: str, size: str) -> Column:
    """A number from 0 to 1 that depends only on the row."""
    return F.pmod(F.xxhash64(F.lit("mixing"), F.col(f"`{key}`"), F.col(size)), F.lit(1 << 40)) / float(1 << 40)


def _bounded(cap: int) -> Column:
    tilt = F.col("tilt")
    return (F.when(tilt == float("inf"), float(cap)).when(tilt == float("-inf"), 0.0)
            .otherwise(_rate(tilt, F.col("size") / F.col("mean"), cap)))


def _shifts(drawn: DataFrame, targets: np.ndarray, cap: int) -> np.ndarray:
    """The offset per source at which rounding takes just the target's words.

    A document gains a copy whenever rate + draw + offset passes a whole
    number; the words gained are added up over bins of the offset.
    """
    value = _bounded(cap) + F.col("_draw")
    gains = F.transform(F.sequence(F.lit(1), F.lit(int(cap))), lambda k: k.cast("double") - value)
    at = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("need")))
    rows = (drawn.where("size > 0").select("source_no", "size", F.explode(gains).alias("need"))
            .groupBy("source_no", F.ceil(at * _ROUND_BINS).cast("int").alias("bin"))
            .agg(F.sum("size").alias("words")))
    # per source, the first bin whose running total comes nearest to the target
    bins = rows.groupBy("source_no").agg(F.sort_array(F.collect_list(F.struct("bin", "words"))).alias("bins"))
    shift = np.zeros(len(targets))
    for r in bins.toLocalIterator():
        edge, total = np.array([b["bin"] for b in r["bins"]]), np.cumsum([b["words"] for b in r["bins"]])
        miss = np.abs(np.concatenate([[0], total]) - targets[r["source_no"]])
        best = int(miss.argmin())
        shift[r["source_no"]] = (edge[best - 1] if best else edge[0] - 1) / _ROUND_BINS
    return shift
