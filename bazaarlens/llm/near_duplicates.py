"""Groups of texts whose word n-grams overlap, found with MinHash signatures.

Texts with the same words count once.  Each other text gets a signature of
minimum hashes in several bands, and texts that agree on a whole band become
candidates.  The bands are as long as the target recall allows for texts at the
similarity threshold; this length is the same for all texts, so that none loses
a link.  Candidates are then compared exactly.

Texts under one tree node are linked to the smallest of them, not to each other,
so the links grow with the texts.  Exact comparison works on connected
candidates; large sets are cut into blocks and compared block against block in
separate tasks, which return counts and a spanning set of links, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.components import connected_components
from bazaarlens.llm.hashing import ALNUM, Texts, chunks, mix
from bazaarlens.operators.wanted import keep_wanted
from bazaarlens.session import ship_package, stage

TREES, DEPTH, BLOCK = 20, 8, 1024


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """Longest prefix on which texts of the threshold similarity agree in some tree with the target recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray, list[bytes | None]]:
    """Hashes of the ``width`` consecutive words, the text number of each, and a digest of each text's words.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    held = Texts(texts)
    start, end, doc = held.words(ALNUM)
    word = held.spans(start, end)
    n = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(n) - n
    digests = [xxhash.xxh3_128_digest(word[a:a + k].tobytes()) if k else None for a, k in zip(first, n, strict=True)]
    joined = word.copy()
    for i in range(1, width):
        joined[:-i or None] = mix(joined[:-i] * np.uint64(0x9FB21C651E98DF25) + word[i:])
    at = np.arange(len(word)) - first[doc]
    keep = at <= np.maximum(n[doc] - width, 0)
    short = np.flatnonzero((n > 0) & (n < width))
    for k in short:  # words of the next text must not enter
        joined[first[k]] = xxhash.xxh3_64_intdigest(digests[k])
    return joined[keep], doc[keep], digests


def _signatures(width: int, prefix: int, id_: str):
    factors = np.random.default_rng(7).integers(1, 2**63, (TREES, prefix), dtype=np.uint64) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            hashes, doc, digests = shingles(texts, width)
            full = np.flatnonzero(np.bincount(doc, minlength=len(texts)))
            begin = np.searchsorted(doc, full)
            nodes = np.zeros((len(texts), TREES), np.uint64)
            for tree in range(TREES if len(full) else 0):
                path = np.full(len(full), tree, np.uint64)
                for factor in factors[tree]:
                    path = mix(path * np.uint64(0x9FB21C651E98DF25) + np.minimum.reduceat(hashes * factor, begin))
                nodes[full, tree] = path
            flat = pa.array(nodes.ravel().view(np.int64))
            offsets = pa.array(np.arange(0, nodes.size + 1, TREES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([rows.column(id_), rows.column("mark"), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, flat)],
                                              ["id", "mark", "words", "nodes"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            hashes, doc, digests = shingles(texts, width)
            cut = np.searchsorted(doc, np.arange(len(texts) + 1))
            wanted = rows.column("words").to_pylist()  # an id may belong to several texts
            own = [i for i, d in enumerate(digests) if d == wanted[i]]
            sets = [np.unique(hashes[cut[i]:cut[i + 1]]).tobytes() for i in own]
            yield pa.RecordBatch.from_arrays([pa.array([wanted[i] for i in own], pa.binary()), pa.array(sets, pa.binary())], ["words", "grams"])

    return run


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of sets with a Jaccard similarity of at least ``threshold``; within ``left`` if there is no ``right``."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets], float)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, gram, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[gram] > 1
    columns, gram = np.unique(gram[shared], return_inverse=True)
    owner, a, b = owner[shared], len(left), len(sets)
    common = np.zeros((a, b - a if right else a), np.float32)
    order = np.argsort(gram, kind="stable")
    gram, owner = gram[order], owner[order]
    step = max(64, (32 << 20) // (4 * b))
    for low in range(0, len(columns), step):
        lo, hi = np.searchsorted(gram, [low, low + step])
        has = np.zeros((b, min(step, len(columns) - low)), np.float32)
        has[owner[lo:hi], gram[lo:hi] - low] = 1
        common += has[:a] @ (has[a:] if right else has).T
    other = sizes[a:] if right else sizes
    union = sizes[:a, None] + other[None, :] - common
    x, y = np.nonzero(common >= threshold * union - 1e-6)
    return (x, y + a) if right else (x[x < y], y[x < y])


def _compare(threshold: float):
    """Compare the texts of each candidate set, or of two blocks of a large one."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.groupby(["component", "one", "two"], sort=False):
            group = group.sort_values("block", kind="stable")
            sets = [np.frombuffer(g, np.uint64) for g in group["grams"]]
            cut = int((group["block"] == group["one"].iloc[0]).sum()) if group["one"].iloc[0] != group["two"].iloc[0] else len(sets)
            if not 0 < cut <= len(sets) or (cut == len(sets) and group["one"].iloc[0] != group["two"].iloc[0]):
                continue
            x, y = similar_pairs(sets[:cut], sets[cut:] or None, threshold)
            links = np.bincount(np.concatenate([x, y]), minlength=len(sets))
            root = np.arange(len(sets))
            while len(x):  # every text takes the smallest number that it is linked to
                new = root.copy()
                np.minimum.at(new, x, root[y])
                np.minimum.at(new, y, root[x])
                new = new[new]
                if (new == root).all():
                    break
                root = new
            words = group["words"].to_numpy()
            hit = links > 0
            out.append(pd.DataFrame({"words": words[hit], "near": words[root[hit]], "links": links[hit]}))
        return pd.concat(out) if out else pd.DataFrame({"words": [], "near": [], "links": []})

    return run


def group_near_duplicates(documents: DataFrame, id_: str = "doc_id", text: str = "text", width: int = 5, threshold: float = 0.8,
                          recall: float = 0.9999) -> DataFrame:
    """Near-duplicate class of every text.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII characters;
    texts are similar if the sets of their ``width``-word shingles have a
    Jaccard similarity of at least ``threshold``, and a class holds all texts
    connected by such links.  Returns, for each row, its id, ``class_id`` (the
    smallest id of its class), ``n_copies`` (rows with the same words, itself
    included), ``n_links`` (different texts similar to it), ``text_hash`` (``xxhash64``
    of the text) and ``is_first``, true for one text of each class (and for its repeated rows).  Texts
    without words, null ones included, are in a class of their own; rows
    without an id are only matched by equal words.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_).alias("id"), F.col(text).cast("binary").alias("text"), F.xxhash64(text).alias("mark"))
    kind = dict(rows.dtypes)["id"]
    signed = stage(rows.mapInArrow(_signatures(width, prefix_length(threshold, recall), "id"), f"id {kind}, mark long, words binary, nodes array<long>"), spark, "signatures")
    known = signed.where("words is not null")
    texts = known.groupBy("words").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "mark"))).alias("first"), F.count("*").alias("copies"), F.min("nodes").alias("nodes"))
    texts = stage(texts, spark, "distinct-texts")
    under = texts.select("words", F.explode("nodes").alias("node"))
    hubs = under.groupBy("node").agg(F.min("words").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = under.join(hubs, "node").where("words <> hub").select(F.col("words").alias("a"), F.col("hub").alias("b"))
    sets = stage(connected_components(near), spark, "candidates")

    sizes = sets.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = stage(sets.join(sizes, "component").join(texts.select(F.col("words").alias("node"), "first.id"), "node"), spark, "candidate-texts")
    grams = (keep_wanted(rows, chosen, ["id"]).join(chosen.select("id", F.col("node").alias("words")), "id")
             .select("words", "text").mapInArrow(_sets(width), "words binary, grams binary").dropDuplicates(["words"]))
    placed = (chosen.select(F.col("node").alias("words"), "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")))
    tasks = max(8, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", "one", "two"))
    linked = (placed.join(grams, "words").withColumn("task", task).select("task", "component", "one", "two", "block", "words", "grams")
              .groupBy("task").applyInPandas(_compare(threshold), "words binary, near binary, links long"))
    linked = stage(linked, spark, "similar-texts")
    classes = connected_components(linked.select(F.col("words").alias("a"), F.col("near").alias("b")))
    counts = linked.groupBy("words").agg(F.sum("links").alias("n_links"))
    whole = texts.select("words", "first", "copies").join(classes.withColumnRenamed("node", "words"), "words", "left").join(counts, "words", "left")
    whole = stage(whole.withColumn("component", F.coalesce("component", "words")), spark, "text-classes")
    named = whole.groupBy("component").agg(F.min("first").alias("class_first"))
    final = whole.join(named, "component").select("words", "class_first", F.col("copies").alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    own = F.struct("id", "mark")
    return signed.join(final, "words", "left").select(
        F.col("id").alias(id_), F.coalesce("class_first.id", "id").alias("class_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("mark").alias("text_hash"),
        (F.col("class_first").isNull() | (own == F.col("class_first"))).alias("is_first"))
