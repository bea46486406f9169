"""Page verdicts from allow and block rules, spread to other hosts over links.

Rules decide the pages they fit.  For all other pages the host graph decides:
trust flows from hosts with allowed pages along links (personalised PageRank),
distrust flows from hosts with blocked pages against the links, since whoever
links to a blocked site is suspect.  A host whose distrust exceeds its trust by
the threshold is blocked; one that no seed reaches is allowed.

Everything is built-in column functions: tables of hosts and links stay in
Spark, and each step is one join and one partially aggregated sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.texts import without
from bazaarlens.session import stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


def _after_scheme(url: Column) -> Column:
    return F.substr(url, F.length(F.substring_index(url, "://", 1)) + 4)


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; empty for null or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to the query or fragment; empty for null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host, the rules of the host itself and of its parent domains, longest first.

    ``rules`` has ``rule_host``, ``rule_path`` (starting with a slash) and
    ``verdict``.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (hosts.select("host", F.explode(F.array_distinct(suffixes)).alias("rule_host")).join(rules, "rule_host")
               .groupBy("host").agg(F.collect_set(F.struct(
                   (-F.length("rule_host") - F.length("rule_path")).alias("order"),
                   F.concat("rule_host", "rule_path").alias("rule"), "rule_path", "verdict")).alias("rules")))
    return fitting.select("host", F.array_sort("rules").alias("rules"))


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number.  ``pages`` has ``host``."""
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1))).alias("found"))
    target = F.regexp_replace(F.translate("found", _UPPER, _LOWER), r"^[^@]*@", "")
    return (found.select("source", target.alias("target")).where("source <> '' and target <> '' and source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, steps: int = 400) -> DataFrame:
    """Trust and distrust of each host by personalised PageRank.

    ``seeds`` has ``host``, ``trust`` and ``distrust`` (shares of a whole each).
    Trust moves along the links and distrust against them, a step at a time,
    until less than ``tolerance`` of the whole is still moving.  Raises an error
    if ``steps`` do not suffice for that.
    """
    spark = links.sparkSession
    arcs = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "links"))
    out = arcs.groupBy("kind", "host").agg(F.sum("links").alias("all"))
    arcs = stage(arcs.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all")).alias("part")),
                 spark, "host-arcs")
    start = seeds.select("host", F.explode(F.map_from_arrays(F.array(F.lit("trust"), F.lit("distrust")), F.array("trust", "distrust"))).alias("kind", "share"))
    score = F.col("share") * (1 - damping)
    rank = stage(start.where("share > 0").select("kind", "host", score.alias("score"), score.alias("moving")), spark, "host-rank")
    for step in range(1, steps + 1):
        moved = F.col("moving") * F.col("part") * damping
        rank = (rank.join(arcs, ["kind", "host"]).select("kind", F.col("to").alias("host"), moved.alias("score"), moved.alias("moving"))
                .unionByName(rank.withColumn("moving", F.lit(0.0)))
                .groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("moving").alias("moving")))
        if step % 4 == 0:
            rank = stage(rank, spark, "host-rank")
            if (rank.agg(F.sum("moving")).first()[0] or 0.0) < tolerance:
                break
    else:
        raise RuntimeError(f"trust has not settled after {steps} steps")
    return rank.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
                                      for kind in ("trust", "distrust")])


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url", html: str = "html",
                threshold: float = 1.0) -> DataFrame:
    """``pages`` with the verdict on each URL.

    ``rules`` are (host, path, ``allow`` or ``block``); a rule fits the host and
    its subdomains where the URL's path starts with the rule's, and the longest
    fitting rule wins (ties: the smaller text).  Adds ``host``, ``path``,
    ``rule`` (null without one), ``trust``, ``distrust`` and ``verdict``;
    existing columns of these names are replaced.  Pages without a rule are
    blocked if their host's distrust is above ``threshold`` times its trust.
    Null URLs and URLs without ``://`` have an empty host and are allowed.
    """
    spark = pages.sparkSession
    base = without(pages, "host", "path", "rule", "trust", "distrust", "verdict", "rules")
    placed = base.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    table = spark.createDataFrame([(h.lower(), p, v) for h, p, v in rules], "rule_host string, rule_path string, verdict string")
    light = placed.select("host", "path")
    hosts = stage(light.groupBy("host", "path").agg(F.count("*").alias("n")), spark, "host-paths")
    names = hosts.select("host").distinct()
    ruled = stage(host_rules(names.where("host <> ''"), table), spark, "host-rules")
    won = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"])), F.lit(0))
    counts = (hosts.join(ruled, "host").withColumn("won", won).groupBy("host")
              .agg(F.sum(F.when(F.col("won.verdict") == "allow", F.col("n")).otherwise(0)).alias("allowed"),
                   F.sum(F.when(F.col("won.verdict") == "block", F.col("n")).otherwise(0)).alias("blocked")))
    total = counts.agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    seeds = counts.crossJoin(F.broadcast(total)).select(
        "host", F.coalesce(F.try_divide("allowed", "a"), F.lit(0.0)).alias("trust"),
        F.coalesce(F.try_divide("blocked", "b"), F.lit(0.0)).alias("distrust"))
    links = host_links(placed.select("host", F.col(f"`{html}`").alias("html")))
    scores = spread(links, seeds)
    known = names.join(ruled, "host", "left").join(scores, "host", "left")
    judged = placed.join(known, "host", "left").withColumn("won", won)
    method = F.when(F.col("distrust") > threshold * F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return judged.select(*base.columns, "host", "path", F.col("won.rule").alias("rule"),
                         F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
                         F.coalesce("won.verdict", method).alias("verdict"))
