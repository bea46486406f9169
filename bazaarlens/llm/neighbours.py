"""Approximate nearest neighbours by inner product, with NN-descent and greedy graph search.

Vectors are dealt into shards of bounded size.  Each shard's neighbour graph
starts at random and is improved by joining it with itself: the neighbours of a
vector's neighbours are likely neighbours too.  The join pairs links from and to
a vector with links from it, so its output is bounded by the number of links even
around vectors that are near to everything; only links new since the last step
take part.  A query walks each graph greedily from a few entry points, always
expanding the nearest vectors seen, and the shards' finds are merged.

Equal vectors share one node, which lists as many of their ids as a result can hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.session import ship_package, stage

SHARD_SIZE, QUERY_BLOCK = 8192, 2048

# Tasks that share the candidates of one shard, several hundred per node in the first step.
PARTS = 3


def usable(vector: Column) -> Column:
    """True for vectors of finite numbers, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float32)


def _best(node: np.ndarray, near: np.ndarray, score: np.ndarray, fresh: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores per node; of equal pairs the first given, ties to the smaller neighbour."""
    _, first = np.unique(node * np.int64(1 << 32) + near, return_index=True)
    order = first[np.lexsort((near[first], -score[first], node[first]))]
    start = np.flatnonzero(np.diff(node[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return order[rank < k]


def _starting(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Random links of one shard."""
        rows = rows.sort_values("node")
        vectors, nodes, n = _matrix(rows["vector"]), rows["node"].to_numpy(), len(rows)
        draw = np.random.default_rng(n).integers(1, max(n, 2), (n, k)) if n > 1 else np.zeros((0, k), int)
        a, b = np.repeat(np.arange(len(draw)), k), ((np.arange(len(draw))[:, None] + draw) % n).ravel()
        score = np.einsum("ij,ij->i", vectors[a], vectors[b])
        keep = _best(a, b, score, a, k)
        return pd.DataFrame({"shard": rows["shard"].iloc[0], "node": nodes[a[keep]], "near": nodes[b[keep]], "score": score[keep], "fresh": True})
    return run


def _improve(k: int):
    def run(links: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        """Keep the best of the present links and the candidates of some nodes of one shard."""
        if links.empty or vectors.empty:
            return pd.DataFrame({"shard": [], "node": [], "near": [], "score": [], "fresh": []})
        vectors = vectors.sort_values("node")
        nodes, matrix = vectors["node"].to_numpy(), _matrix(vectors["vector"])
        a, b = np.searchsorted(nodes, links["node"].to_numpy()), np.searchsorted(nodes, links["near"].to_numpy())
        old = links["score"].notna().to_numpy()
        pairs = np.unique(a[~old] * np.int64(1 << 32) + b[~old])
        a, b = np.concatenate([a[old], pairs >> 32]), np.concatenate([b[old], pairs & 0xFFFFFFFF])
        score = np.concatenate([np.einsum("ij,ij->i", matrix[a[i:i + 65536]], matrix[b[i:i + 65536]]) for i in range(0, len(a), 65536)])
        fresh = np.arange(len(a)) >= old.sum()
        keep = _best(a, b, score, fresh, k)
        return pd.DataFrame({"shard": vectors["shard"].iloc[0], "node": nodes[a[keep]], "near": nodes[b[keep]], "score": score[keep], "fresh": fresh[keep]})
    return run


def neighbour_graph(vectors: DataFrame, k: int = 12, steps: int = 6, settled: float = 0.05) -> DataFrame:
    """Links ``node`` to ``near`` with their ``score``, up to ``k`` per node, by NN-descent.

    ``vectors`` has ``shard``, ``node`` and ``vector``.  Steps end when less
    than a share ``settled`` of the links changes.
    """
    spark = vectors.sparkSession
    schema = "shard int, node long, near long, score double, fresh boolean"
    graph = stage(vectors.groupBy("shard").applyInPandas(_starting(k), schema), spark, "neighbours")
    # a node's best links do not depend on other nodes, so each task takes some nodes and all vectors of its shard
    part = F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int")
    ends = vectors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).groupBy("shard", "part")
    for _ in range(steps):
        to = graph.select("shard", "node", F.col("near").alias("via"), "fresh")
        back = graph.select("shard", F.col("near").alias("node"), F.col("node").alias("via"), "fresh")
        onward = graph.select("shard", F.col("node").alias("via"), F.col("near").alias("far"), F.col("fresh").alias("fresh_too"))
        found = (to.union(back).join(onward, ["shard", "via"]).where("(fresh or fresh_too) and node <> far")
                 .select("shard", "node", F.col("far").alias("near"), F.lit(None).cast("double").alias("score")))
        merged = graph.select("shard", "node", "near", "score").union(found)
        graph = stage(merged.groupBy("shard", part.alias("part")).cogroup(ends).applyInPandas(_improve(k), schema), spark, "neighbours")
        changed = graph.agg(F.avg(F.col("fresh").cast("double"))).first()[0]
        if changed is None or changed < settled:
            break
    return graph


def greedy_search(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray, k: int, beam: int, expand: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best vectors that a greedy walk finds for each query (-1 where there are fewer).

    ``near`` lists the linked places of each vector, padded with -1.  The walk
    ends when the best ``beam`` vectors seen have all been expanded.
    """
    n, q = len(vectors), len(queries)
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True
    start = np.unique(np.linspace(0, n - 1, min(n, beam)).astype(int))
    places = np.tile(start, (q, 1))
    scores, done = queries @ vectors[start].T, np.zeros((q, len(start)), bool)
    seen[:, start] = True
    row = np.arange(q)[:, None]
    while True:
        open_ = np.where(done, -np.inf, scores)
        pick = np.argpartition(-open_, min(expand, open_.shape[1]) - 1, axis=1)[:, :expand]
        live = np.isfinite(np.take_along_axis(open_, pick, 1))
        if not live.any():
            break
        done[row, pick] = True
        new = np.where(live[:, :, None], near[np.take_along_axis(places, pick, 1)], n).reshape(q, -1)
        new[new < 0] = n
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        new[seen[row, new]] = n
        seen[row, new] = True
        who, at = np.nonzero(new < n)
        found = np.full(new.shape, -np.inf, np.float32)
        found[who, at] = np.einsum("ij,ij->i", vectors[new[who, at]], queries[who])
        places, scores = np.hstack([places, np.minimum(new, n - 1)]), np.hstack([scores, found])
        done = np.hstack([done, new >= n])
        if scores.shape[1] > beam:
            best = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            places, scores, done = (np.take_along_axis(x, best, 1) for x in (places, scores, done))
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    scores = np.take_along_axis(scores, best, 1)
    return np.where(np.isfinite(scores), np.take_along_axis(places, best, 1), -1), scores


def _pack(width: int):
    def run(links: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        """One shard as arrays: its nodes, their vectors, and links both ways, the best ``width`` of each node."""
        vectors = vectors.sort_values("node")
        nodes, n = vectors["node"].to_numpy(), len(vectors)
        a, b = np.searchsorted(nodes, links["node"].to_numpy()), np.searchsorted(nodes, links["near"].to_numpy())
        node, other, score = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(links["score"].to_numpy(float), 2)
        near = np.full((n, width), -1, np.int32)
        if len(node):
            keep = _best(node, other, score, node, width)
            node, other = node[keep], other[keep]
            start = np.flatnonzero(np.diff(node, prepend=-1))
            near[node, np.arange(len(node)) - np.repeat(start, np.diff(np.append(start, len(node))))] = other
        return pd.DataFrame({"shard": [vectors["shard"].iloc[0]], "nodes": [nodes.tobytes()], "near": [near.tobytes()], "vectors": [_matrix(vectors["vector"]).tobytes()]})
    return run


def _answer(k: int, beam: int, width: int):
    def run(batches):
        for batch in batches:
            for r in batch.itertuples():
                nodes, ids = np.frombuffer(r.nodes, np.int64), np.frombuffer(r.ids, np.int64)
                vectors, queries = np.frombuffer(r.vectors, np.float32).reshape(len(nodes), -1), np.frombuffer(r.queries, np.float32).reshape(len(ids), -1)
                near = np.frombuffer(r.near, np.int32).reshape(-1, width)
                if vectors.shape[1] != queries.shape[1]:
                    continue
                for i in range(0, len(ids), 256):
                    # one more than asked for: the query itself may be among them
                    places, scores = greedy_search(vectors, near, queries[i:i + 256], k + 1, beam)
                    who, at = np.nonzero(places >= 0)
                    exact = np.einsum("ij,ij->i", vectors[places[who, at]].astype(np.float64), queries[i + who].astype(np.float64))
                    yield pd.DataFrame({"query_id": ids[i + who], "node": nodes[places[who, at]], "score": exact})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_: str = "vec_id", vector: str = "embedding",
                       links: int = 12, beam: int = 200) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, itself left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (double);
    ties go to the smaller id.  Null and zero vectors and those with a null or
    non-finite component take no part, on either side, nor do rows without an
    id; vectors of another length than the query's never match; of rows with one
    id, one is used.  A wider ``beam`` finds more of the true neighbours.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid = vectors.select(F.col(id_).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    valid = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    first = valid.groupBy("vector").agg(F.min("id").alias("node"))
    known = stage(valid.join(first, "vector"), spark, "vectors")
    total = known.where("id = node").count()
    shards = max(1, -(-total // SHARD_SIZE))
    # vectors of different lengths never share a shard
    shard = (F.pmod(F.xxhash64("node"), F.lit(shards)) + F.size("vector") * shards).cast("int")
    nodes = stage(known.where("id = node").select(shard.alias("shard"), "node", "vector"), spark, "nodes")
    width = 2 * links
    packed = neighbour_graph(nodes, links).groupBy("shard").cogroup(nodes.groupBy("shard")).applyInPandas(_pack(width), "shard int, nodes binary, near binary, vectors binary")

    asked = queries.select(F.col(id_).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = (F.pmod(F.xxhash64("id"), F.lit(blocks)) + F.size("vector") * blocks).cast("int")

    def bundle(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "ids": [rows["id"].to_numpy(np.int64).tobytes()], "queries": [_matrix(rows["vector"]).tobytes()]})

    bundles = asked.select(block.alias("block"), "id", "vector").groupBy("block").applyInPandas(bundle, "block int, ids binary, queries binary")
    dealt = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)) )).withColumn("block", (F.col("block") + F.floor(F.col("shard") / shards) * blocks).cast("int"))
    found = (dealt.join(bundles, "block").repartition(shards * blocks, "shard", "block").select("nodes", "near", "vectors", "ids", "queries")
             .mapInPandas(_answer(k, beam, width), "query_id long, node long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    found = stage(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1), spark, "found-nodes")
    # the ids of a vector, as many as a result can hold
    member = Window.partitionBy("node").orderBy("id")
    members = known.select("node", "id").withColumn("place", F.row_number().over(member)).where(F.col("place") <= k + 1).select("node", F.col("id").alias(id_))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_)
    return (found.select("query_id", "node", "score").join(members, "node").where(F.col("query_id") != F.col(id_))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_, "score"))
