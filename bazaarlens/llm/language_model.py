"""Probabilistic suffix tree over words, and scores of texts under it.

The tree's root is the smoothed word distribution of the training texts.  A
node is a context of one or two words.  It is retained if some next word is
clearly more or less likely after it than after its shorter suffix; only such
words get a probability of their own there, discounted, and all others share
the rest in proportion to the shorter context.  A text's score uses the longest
retained context before each word.

Sequences need a few occurrences, whatever the size of the corpus, so the tree
grows with it and stays a table.  Each sequence has one value there, by which it
changes the score of a text that holds it.  Only the words and values of
sequences that make up ``min_share`` of the corpus are sent to every task.  All
others are exchanged: each task packs its rare words and sequences by hash
bucket, the buckets look them up for the whole corpus, and send back sums per
text.  Bit maps of fixed size keep most sequences without a value out of that
exchange; a full map costs time, not results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bazaarlens.llm.hashing import NON_SPACE, Texts, chunks, mix
from bazaarlens.session import ship_package, stage

END = np.uint64(0x2545F4914F6CDD1D)
ORDERS = (1, 2, 3)
_GROUP_TOKENS = 500_000
_TEXTS_AT_ONCE = 500  # copied out of a batch
_COUNTED_BYTES = 1 << 19
_SLICE_ROWS = 1 << 16  # sent to the JVM at a time
_MAP_PARTS = 8  # in which a bit map is collected
_LEAST = 4  # occurrences below which no divergence is evident
_MAP_BITS = 27
_PACKED_BYTES = 2 << 20  # of text whose sums travel together
_BUCKET_TOKENS = 1_000_000  # of the corpus per hash bucket
_UNIT = 2.0**32


def tokens_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text closed by ``END``, and the text number of each."""
    held = Texts(texts)
    start, end, doc = held.words(NON_SPACE)
    tokens = np.full(len(start) + len(texts), END)
    tokens[np.arange(len(start)) + doc] = held.spans(start, end)
    return tokens, np.repeat(np.arange(len(texts)), np.bincount(doc, minlength=len(texts)) + 1)


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, _TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), _TEXTS_AT_ONCE))


def _joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash of the sequence that starts with ``context`` and ends with ``suffix``, each one word shorter."""
    return mix(context * np.uint64(0x9FB21C651E98DF25) + suffix)


def _with_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        context, suffix = (rows.column(c).to_numpy().view(np.uint64) for c in ("context", "suffix"))
        yield pa.RecordBatch.from_arrays([pa.array(_joined(context, suffix).view(np.int64)), *rows.columns], ["gram", *rows.schema.names])


def _grams(tokens: np.ndarray, doc: np.ndarray, longest: int = ORDERS[-1]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per order up to ``longest``, the hash of the words up to each place and whether they lie in one text."""
    out = {1: (tokens, np.ones(len(tokens), bool))}
    for order in range(2, longest + 1):
        before, inside = out[order - 1]
        joined, whole = np.zeros_like(tokens), np.zeros(len(tokens), bool)
        joined[1:] = _joined(before[:-1], before[1:])
        whole[1:] = inside[:-1] & (doc[1:] == doc[:-1])
        out[order] = joined, whole
    return out


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _bit_map(grams: DataFrame) -> np.ndarray:
    """Bits at the leading ``_MAP_BITS`` of all hashes in ``gram``."""
    cell = F.shiftrightunsigned("gram", 64 - _MAP_BITS)
    rows = stage(grams.select(F.shiftright(cell, 6).cast("int").alias("at"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - _MAP_BITS}) & 63 as int))").alias("bit"))
                 .groupBy("at").agg(F.bit_or("bit").alias("bits")), grams.sparkSession, "bit-map")
    out = np.zeros(1 << (_MAP_BITS - 6), "<i8")
    for part in range(_MAP_PARTS):
        some = rows.where(F.col("at") % _MAP_PARTS == part).toPandas()
        out[some["at"].to_numpy(np.int64)] = some["bits"].to_numpy(np.int64)
    return out.view(np.uint8)


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = hashes >> np.uint64(64 - _MAP_BITS)
    return (bits[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _count(texts: DataFrame, order: int, shorter: DataFrame | None) -> DataFrame:
    """Sequences of ``order`` words with their context, suffix and count ``n``.

    Those whose parts are not in ``shorter`` are as rare as these and may be left out.
    Longer ones are exchanged by their parts alone, which tell their hash.
    """
    spark = texts.sparkSession
    bits = None if shorter is None else spark.sparkContext.broadcast(_bit_map(shorter))

    def report(held: list) -> Iterator[pa.RecordBatch]:
        tokens = np.concatenate([t for t, _ in held])
        doc = np.concatenate([d + i * (1 << 32) for i, (_, d) in enumerate(held)])
        grams = _grams(tokens, doc, order)
        hashes, whole = grams[order]
        at = np.flatnonzero(whole)
        if bits is not None:
            parts = _marked(bits.value, grams[order - 1][0])
            at = at[parts[at] & parts[at - 1]]
        found, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
        columns = [found] if bits is None else [grams[order - 1][0][at[first] - 1], grams[order - 1][0][at[first]]]
        for at in range(0, len(n), _SLICE_ROWS):
            some = slice(at, at + _SLICE_ROWS)
            yield pa.RecordBatch.from_arrays([*[pa.array(c[some].view(np.int64)) for c in columns], pa.array(n[some])], [*names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, part in chunks(_few(batches), limit=_COUNTED_BYTES):
            held.append(tokens_of(part))
            size += len(held[-1][0])
            if size >= _GROUP_TOKENS:
                yield from report(held)
                held, size = [], 0
        if held:
            yield from report(held)

    names = ["gram"] if shorter is None else ["context", "suffix"]
    counts = texts.mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("n"))
    if shorter is not None:
        counts = counts.where(F.col("n") >= _LEAST).mapInArrow(_with_hash, "gram long, context long, suffix long, n long")
    return stage(counts, spark, "sequences")


def _retain(grams: DataFrame, shorter: DataFrame, ratio: float, evidence: float) -> tuple[DataFrame, DataFrame]:
    """Retain contexts by divergence: the probabilities ``p`` of all sequences, and the values of the tree.

    A next word counts if its probability differs from that after the shorter
    context by ``ratio`` and the training texts gain ``evidence`` nats by it.
    """
    spark = grams.sparkSession
    own, apart = F.greatest(F.col("n") - 0.5, F.lit(0.1)) / F.col("whole"), F.abs(F.log(F.col("own") / F.col("expected")))
    tested = (grams.join(shorter.select(F.col("gram").alias("context"), F.col("n").alias("whole")), "context")
              .join(shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("expected")), "suffix")
              .withColumn("own", own).withColumn("keep", (apart >= float(np.log(ratio))) & (F.col("n") * apart >= evidence)))
    tested = stage(tested.drop("suffix"), spark, "tested-sequences")
    rest = lambda c: F.greatest(1 - F.sum(c), F.lit(1e-6))
    nodes = stage(tested.where("keep").groupBy("context").agg((rest("own") / rest("expected")).alias("left"), F.max("whole").alias("whole")), spark, "contexts")
    spread = F.col("expected") * F.coalesce("left", F.lit(1.0))
    judged = tested.drop("whole").join(nodes.select("context", "left"), "context", "left")
    known = stage(judged.select("gram", "n", "keep", F.when(F.col("keep"), F.col("own")).otherwise(spread).alias("p"), F.log10(F.col("own") / spread).alias("value")), spark, "probabilities")
    values = known.where("keep").select("gram", "n", "value").unionByName(nodes.select(F.col("context").alias("gram"), F.col("whole").alias("n"), F.log10("left").alias("value")))
    return known.select("gram", "n", "p"), values


def grow_tree(texts: DataFrame, ratio: float = 1.5, evidence: float = 12.0) -> tuple[DataFrame, DataFrame, int, int]:
    """Words with their counts, the tree's sequences with their values, and the numbers of all and of different tokens."""
    words = _count(texts, 1, None)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shorter = words.where(F.col("n") >= _LEAST).withColumn("p", (F.col("n") + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    values = []
    for order in ORDERS[1:]:
        shorter, found = _retain(_count(texts, order, shorter), shorter, ratio, evidence)
        values.append(found)
    tree = values[0].unionByName(values[1]).groupBy("gram").agg(F.max("n").alias("n"), F.sum("value").alias("value"))
    return words, stage(tree, texts.sparkSession, "suffix-tree"), total, distinct


@dataclass
class Frequent:
    """Sorted hashes of frequent words and sequences with their counts and values, and a bit map of all others that have a value."""

    words: np.ndarray
    counts: np.ndarray
    grams: np.ndarray
    values: np.ndarray
    others: np.ndarray


def _sorted(rows: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    hashes = rows["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows[column].to_numpy()[order]


_PACKED = "bucket int, part string, ids array<{id}>, trained binary, size binary, known binary, base binary, gain binary, words binary, runs binary, docs binary, times binary"
_SUMS = "part string, ids array<{id}>, size binary, known binary, base binary, gain binary, doc binary"


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers with their lowest bytes first, then the next ones; the high bytes are mostly zero and compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _hashes(steps: bytes) -> np.ndarray:
    """Sorted hashes from the steps between them."""
    return np.cumsum(_numbers(steps).view(np.uint64), dtype=np.uint64)


def _fixed(sums: np.ndarray) -> np.ndarray:
    """Sums as multiples of 2**-32, which add up to the same in any order."""
    return np.rint(sums * _UNIT).astype(np.int64)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so that neighbours differ little."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _runs(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of a sorted array and where it lies."""
    edge = np.flatnonzero(np.diff(bucket, prepend=~bucket[:1]).astype(bool)).tolist()
    return ((int(bucket[a]), slice(a, b)) for a, b in zip(edge, [*edge[1:], len(bucket)], strict=False))


def _deal(hashes: np.ndarray, owner: np.ndarray, buckets: int) -> Iterator[dict[str, object]]:
    """Per bucket, the different hashes, the number of texts that hold each, those texts, and how often they do."""
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
    times = np.diff(np.append(first, len(hashes)))
    hashes, owner = hashes[first], owner[first]
    for b, part in _runs(_bucket(hashes, buckets)):
        word, who, often = hashes[part], owner[part], times[part]
        start = np.flatnonzero(np.diff(word, prepend=~word[:1]).astype(bool))
        yield {"bucket": b, "words": _planes(np.diff(word[start], prepend=np.uint64(0))), "runs": _planes(np.diff(np.append(start, len(word)))),
               "docs": _planes(who), "times": _planes(often)}


def _pack(shared, buckets: int, id_: str, schema: pa.Schema):
    """Per run of texts: sums over what is frequent, and the rest by bucket with the texts that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, task = shared.value, TaskContext.get().partitionId()
        for number, (rows, texts) in enumerate(chunks(_few(batches), limit=_PACKED_BYTES)):
            tokens, doc = tokens_of(texts)
            n, gain, others = len(texts), np.zeros(len(texts)), []
            for order, (hashes, whole) in _grams(tokens, doc).items():
                at = _find(model.grams, hashes)
                hit = whole & (at >= 0)
                gain += np.bincount(doc[hit], model.values[at[hit]], n)
                if order > 1:  # rare words are sent anyway
                    left = np.flatnonzero(whole & (at < 0) & _marked(model.others, hashes))
                    others.append((hashes[left], doc[left]))
            at = _find(model.words, tokens)
            seen = at >= 0
            train = rows.column("train").to_numpy(zero_copy_only=False)
            name = f"{task}-{number}"
            yield _row({"bucket": number % buckets, "part": name, "ids": rows.column(id_), "size": np.bincount(doc, minlength=n),
                        "known": np.bincount(doc[seen], minlength=n), "base": np.bincount(doc[seen], np.log10(model.counts[at[seen]] + 0.5), n), "gain": gain}, schema)
            for packed in _deal(tokens[~seen], doc[~seen], buckets):
                yield _row({"part": name, "trained": train, **packed}, schema)
            for packed in _deal(*map(np.concatenate, zip(*others, strict=True)), buckets):
                yield _row({"part": name, **packed}, schema)

    return run


def _pack_values(buckets: int, schema: pa.Schema):
    """Sequences by bucket with their values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            hashes, values = rows.column("gram").to_numpy().view(np.uint64), rows.column("value").to_numpy()
            bucket = _bucket(hashes, buckets)
            order = np.argsort(bucket, kind="stable")
            for b, part in _runs(bucket[order]):
                yield _row({"bucket": b, "words": hashes[order[part]], "gain": values[order[part]]}, schema)

    return run


def _row(values: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    def cell(f: pa.Field):
        v = values.get(f.name)
        if isinstance(v, pa.Array):
            return pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v).cast(f.type)
        return pa.array([v.tobytes() if isinstance(v, np.ndarray) else v], f.type)
    return pa.RecordBatch.from_arrays([cell(f) for f in schema], schema=schema)


def _look_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Count the words of one bucket over all texts, find the values of its words and sequences, and send each text's sums back."""
    columns = ["part", "ids", "size", "known", "base", "gain", "doc"]
    heads, packed = rows[rows["ids"].notna()], rows[rows["ids"].isna()]
    values, sent = packed[packed["part"].isna()], packed[packed["part"].notna()]
    hashes = np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in values["words"]]])
    value = np.concatenate([np.empty(0), *[np.frombuffer(x) for x in values["gain"]]])
    order = np.argsort(hashes)
    hashes, value = hashes[order], np.append(value[order], 0.0)  # the last one is for what has no value
    words = sent[sent["trained"].notna()]
    held, inside = [_hashes(x) for x in words["words"]], []
    for r in words.itertuples():
        runs = _numbers(r.runs)
        inside.append(np.add.reduceat(_numbers(r.times) * np.frombuffer(r.trained, bool)[_numbers(r.docs)], np.cumsum(runs) - runs))
    known, place = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_inverse=True)
    counts = np.bincount(place, np.concatenate([np.empty(0), *inside]), len(known)).astype(np.int64)
    out = [heads.reindex(columns=columns)]
    for name, part in sent.groupby("part"):
        docs, sums = [], []
        for r in part.itertuples():
            w, runs, times = _hashes(r.words), _numbers(r.runs), _numbers(r.times)
            docs.append(_numbers(r.docs))
            none, gain = np.zeros(len(times)), times * np.repeat(value[_find(hashes, w)], runs)
            c = None if r.trained is None else np.repeat(counts[_find(known, w)], runs)
            sums.append((none, none, gain) if c is None else (times * (c > 0), times * np.log10(c + 0.5), gain))
        who, at = np.unique(np.concatenate(docs), return_inverse=True)
        n_known, base, gain = (np.bincount(at, np.concatenate(s)) for s in zip(*sums, strict=True))
        out.append(pd.DataFrame({"part": [name], "doc": [_planes(who)], "known": [_planes(n_known)], "base": [_planes(_fixed(base))], "gain": [_planes(_fixed(gain))]}))
    return pd.concat(out).reindex(columns=columns).astype(object).where(lambda x: x.notna(), None)


def score_texts(documents: DataFrame, train_column: str, id_: str = "doc_id", text: str = "text", min_share: float = 5e-6,
                buckets: int | None = None) -> DataFrame:
    """Score every text by the suffix tree of the rows where ``train_column`` is true.

    Words lie between ASCII white space, with A to Z in lower case, and each
    text ends in one more token.  Returns, for each row, its id, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by word frequency alone) and ``score``
    (log10 probability under the tree).  Null texts count as empty; repeated
    rows are all scored, and all counted if marked.  ``documents`` should be a stored
    table, so that a task run again reads the same rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_).alias("id"), F.col(text).cast("binary").alias("text"), F.coalesce(train_column, F.lit(False)).alias("train"))
    words, tree, total, distinct = grow_tree(rows.where("train").select("text"))
    frequent, whole = F.col("n") >= min_share * total, float(np.log10(total + 0.5 * (distinct + 1)))
    model = Frequent(*_sorted(words.where(frequent).toPandas(), "n"), *_sorted(tree.where(frequent).toPandas(), "value"), _bit_map(tree.where(~frequent)))
    buckets = buckets or max(8, math.ceil(total / _BUCKET_TOKENS))
    kind = dict(documents.select(F.col(id_).alias("id")).dtypes)["id"]
    fields = StructType.fromDDL(_PACKED.format(id=kind))
    schema = to_arrow_schema(fields)
    packed = (rows.mapInArrow(_pack(spark.sparkContext.broadcast(model), buckets, "id", schema), fields)
              .unionByName(tree.where(~frequent).select("gram", "value").mapInArrow(_pack_values(buckets, schema), fields)))
    sums = packed.groupBy("bucket").applyInPandas(_look_up, _SUMS.format(id=kind))

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        head = part[part["ids"].notna()].iloc[0]
        size, known = (np.frombuffer(head[c], np.int64).copy() for c in ("size", "known"))
        base, gain = (np.frombuffer(head[c]) for c in ("base", "gain"))
        rare = np.zeros((2, len(size)), np.int64)
        for r in part[part["ids"].isna()].itertuples():
            who = _numbers(r.doc)
            known[who] += _numbers(r.known)
            rare[:, who] += _numbers(r.base), _numbers(r.gain)
        base, gain = base + rare[0] / _UNIT, gain + rare[1] / _UNIT
        base -= size * whole
        return pd.DataFrame({id_: head["ids"], "n_tokens": size, "n_known": known, "train_tokens": total, "base_score": base, "score": base + gain})

    return sums.groupBy("part").applyInPandas(
        finish, f"`{id_}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
