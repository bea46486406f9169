"""Passages repeated from earlier documents, byte for byte.

A byte goes if it lies in a string of ``width`` bytes that also starts in a
document with a smaller id.  Suffix arrays find such strings.  To spread them
over tasks, each string is dealt by the smallest hash among its short windows:
equal strings have equal smallest hashes and meet in one shard, and neighbouring
strings with the same smallest hash travel as one piece of text.  A first
exchange of these hashes alone leaves out every piece that can have no match,
and equal pieces enter a shard's suffix array once.

Documents travel in parts of a few megabytes, so a passage that a third of all
documents hold adds one hash per part, not one per document.  The parts are
written once, dealt by their number; what is found out about them comes to them,
and their texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.hashing import Texts, chunks, mix
from bazaarlens.llm.suffix_array import new_starts, suffix_array
from bazaarlens.session import ship_package, stage, stage_by_key

SHORT = 16


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of a few megabytes: ids, lengths and compressed texts."""
    task = TaskContext.get().partitionId()
    for number, (rows, texts) in enumerate(chunks(batches, limit=4 << 20)):
        ids = rows.column("id").to_numpy()
        sizes = np.array([-1 if t is None else len(t) for t in texts], np.int64)
        body = zstandard.ZstdCompressor(level=3).compress(b"".join(t or b"" for t in texts))
        yield pa.RecordBatch.from_pydict({"part": [f"{task}-{number}"], "ids": [ids.tobytes()], "sizes": [sizes.tobytes()], "body": [body]})


def _unpack(ids: bytes, sizes: bytes, body: bytes) -> tuple[np.ndarray, list[bytes]]:
    whole, size = zstandard.ZstdDecompressor().decompress(body), np.maximum(np.frombuffer(sizes, np.int64), 0)
    ends = np.cumsum(size)
    return np.frombuffer(ids, np.int64), [whole[e - s:e] for e, s in zip(ends, size, strict=True)]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` consecutive ones."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def pieces(held: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, first and last start, and text number of each run of strings with one smallest hash."""
    if len(held.data) < width:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    short = min(SHORT, width)
    low = _lowest(held.windows(short), width - short + 1)[:len(held.data) - width + 1]
    owner = np.repeat(np.arange(len(held.lengths)), held.lengths + 1)[:len(low)]
    inside = np.flatnonzero(np.arange(len(low)) + width <= (held.starts + held.lengths)[owner])
    if not len(inside):
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    low, owner = low[inside], owner[inside]
    new = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])))
    last = np.append(new[1:], len(low)) - 1
    return mix(low[new]), inside[new], inside[last], owner[new]


def _keys_by_shard(keys: np.ndarray, owner: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per shard, the distinct keys (lower half) in order and whether several texts hold each."""
    shard, low = (keys >> np.uint64(32)) % np.uint64(shards), keys & np.uint64(0xFFFFFFFF)
    order = np.lexsort((owner, low, shard))
    shard, low, owner = shard[order], low[order], owner[order]
    new = np.append(True, (low[1:] != low[:-1]) | (shard[1:] != shard[:-1])) if len(low) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(low))[:len(first)] - 1
    cut = np.searchsorted(shard[first], np.arange(shards + 1, dtype=np.uint64))
    for s in np.flatnonzero(np.diff(cut)):
        part = slice(cut[s], cut[s + 1])
        yield int(s), low[first[part]].astype(np.uint32), owner[first[part]] != owner[last[part]]


def _send_keys(width: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                keys, _, _, owner = pieces(Texts(_unpack(r["ids"], r["sizes"], r["body"])[1], lower=False), width)
                rows = [(s, r["part"], k.tobytes(), np.packbits(many).tobytes()) for s, k, many in _keys_by_shard(keys, owner, shards)]
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(("shard", "part", "keys", "many"), map(list, zip(*rows, strict=True)), strict=True)))
    return run


def _shared_keys(rows: pd.DataFrame) -> pd.DataFrame:
    """For each part, which of its keys another text holds too."""
    keys = [np.frombuffer(k, np.uint32) for k in rows["keys"]]
    many = [np.unpackbits(np.frombuffer(m, np.uint8), count=len(k)).astype(bool) for m, k in zip(rows["many"], keys, strict=True)]
    whole, shared = np.concatenate(keys), np.concatenate(many)
    order = np.argsort(whole, kind="stable")
    same = np.flatnonzero(whole[order[1:]] == whole[order[:-1]])
    shared[order[same]] = shared[order[same + 1]] = True
    marks = [np.packbits(m).tobytes() for m in np.split(shared, np.cumsum([len(k) for k in keys])[:-1])]
    return pd.DataFrame({"part": rows["part"], "shard": rows["shard"], "marks": marks})


def _send_pieces(width: int, shards: int):
    """Send the pieces whose key is shared, with the ids they come from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                ids, texts = _unpack(r["ids"], r["sizes"], r["body"])
                held = Texts(texts, lower=False)
                keys, first, last, owner = pieces(held, width)
                marks, data = {m["shard"]: m["marks"] for m in r["marks"]}, held.data.tobytes()
                shard, low = (keys >> np.uint64(32)) % np.uint64(shards), (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                order = np.argsort(shard, kind="stable")
                cut = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
                for s in np.flatnonzero(np.diff(cut)):
                    own = order[cut[s]:cut[s + 1]]
                    known = np.unique(low[own])
                    shared = known[np.unpackbits(np.frombuffer(marks[s], np.uint8), count=len(known)).astype(bool)]
                    own = own[np.isin(low[own], shared)]
                    if len(own):
                        text = b"".join([data[a:b] for a, b in zip(first[own], last[own] + width, strict=True)])
                        yield pa.RecordBatch.from_pydict({
                            "shard": pa.array([int(s)], pa.int32()), "part": [r["part"]], "first": [first[own].astype(np.int32).tobytes()],
                            "length": [(last[own] - first[own] + width).astype(np.int32).tobytes()], "owner": [ids[owner[own]].tobytes()],
                            "text": [zstandard.ZstdCompressor(level=3).compress(text)]})
    return run


def earliest_owner(texts: list[bytes], owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``width`` bytes inside a text, the smallest owner of an equal one.

    Returns the values of all texts in a row, and where each text's begin.
    """
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum(size) - size
    number = np.repeat(np.arange(len(texts)), size)
    valid = np.arange(len(text)) + width <= (begin + size)[number]
    order = suffix_array(text, width)
    order = order[valid[order]]
    start = new_starts(text, order, width)
    lowest = np.minimum.reduceat(owner[number[order]], start)
    out = np.zeros(len(text), np.int64)
    out[order] = np.repeat(lowest, np.diff(np.append(start, len(order))))
    return out, begin


def _match(width: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Spans of each part that an earlier document repeats, from the suffix array of one shard."""
        known: dict[bytes, int] = {}
        numbers, owners, lengths = [], [], []
        for body, length, owner in zip(rows["text"], rows["length"], rows["owner"], strict=True):
            whole, length = zstandard.ZstdDecompressor().decompress(body), np.frombuffer(length, np.int32)
            ends = np.cumsum(length)
            numbers.append(np.fromiter((known.setdefault(whole[e - n:e], len(known)) for e, n in zip(ends, length, strict=True)), np.int64, len(ends)))
            owners.append(np.frombuffer(owner, np.int64))
            lengths.append(length)
        first = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(first, np.concatenate(numbers), np.concatenate(owners))
        earliest, begin = earliest_owner(list(known), first, width)
        out = []
        for part, start, number, owner, length in zip(rows["part"], rows["first"], numbers, owners, lengths, strict=True):
            start, strings = np.frombuffer(start, np.int32).astype(np.int64), length - width + 1
            within = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            hit = earliest[np.repeat(begin[number], strings) + within] < np.repeat(owner, strings)
            at = (np.repeat(start, strings) + within)[hit]
            if len(at):
                cut = np.flatnonzero(np.diff(at) != 1)
                a, b = at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)] + width
                out.append((part, a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes()))
        return pd.DataFrame(out, columns=["part", "first", "last"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            r = batch.slice(i, 1).to_pylist()[0]
            ids, texts = _unpack(r["ids"], r["sizes"], r["body"])
            size = np.fromiter(map(len, texts), np.int64, len(texts))
            begin = np.cumsum(size + 1) - size - 1
            steps = np.zeros(int((size + 1).sum()) + 1, np.int32)
            for span in r["spans"] or []:
                np.add.at(steps, np.frombuffer(span["first"], np.int32), 1)
                np.add.at(steps, np.frombuffer(span["last"], np.int32), -1)
            gone = np.cumsum(steps) > 0
            out = {"id": ids, "text": [], "n_bytes": size, "n_removed": [], "n_spans": []}
            for text, null, a, n in zip(texts, np.frombuffer(r["sizes"], np.int64) < 0, begin, size, strict=True):
                cut = gone[a:a + n]
                removed = int(cut.sum())
                out["n_removed"].append(removed)
                out["n_spans"].append(int((np.diff(cut.astype(np.int8), prepend=0) == 1).sum()))
                out["text"].append(None if null else text if not removed else np.frombuffer(text, np.uint8)[~cut].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out["id"]), pa.array(out["text"], pa.binary()), pa.array(size),
                                              pa.array(out["n_removed"], pa.int64()), pa.array(out["n_spans"], pa.int64())], list(out))


def remove_repeats(documents: DataFrame, id_: str = "doc_id", text: str = "text", width: int = 50, shards: int | None = None) -> DataFrame:
    """Every document without the passages of ``width`` or more bytes that a document with a smaller id holds.

    Returns, for each row, its id (a whole number), the remaining ``text`` as bytes (cuts
    may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``.
    Matches are judged on the input and never cross documents.  Null texts stay
    null and have no bytes; rows without an id are left out of the comparison and
    keep their whole text; repeated rows with one id do not remove each other.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shards = shards or max(8, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = documents.select(F.col(id_).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    packed = rows.where("id is not null").mapInArrow(_pack_texts, "part string, ids binary, sizes binary, body binary")
    parts = stage_by_key(packed, spark, "text-parts", "part", shards)
    keys = parts.mapInArrow(_send_keys(width, shards), "shard long, part string, keys binary, many binary")
    shared = keys.groupBy("shard").applyInPandas(_shared_keys, "part string, shard int, marks binary")
    marked = parts.join(shared.groupBy("part").agg(F.collect_list(F.struct("shard", "marks")).alias("marks")), "part")
    sent = marked.mapInArrow(_send_pieces(width, shards), "shard int, part string, first binary, length binary, owner binary, text binary")
    found = sent.groupBy("shard").applyInPandas(_match(width), "part string, first binary, last binary")
    spans = stage(found.groupBy("part").agg(F.collect_list(F.struct("first", "last")).alias("spans")), spark, "repeated-spans")
    out = parts.join(spans, "part", "left").mapInArrow(_remove, "id long, text binary, n_bytes long, n_removed long, n_spans long")
    none = F.lit(0).cast("long")
    out = out.unionByName(rows.where("id is null").select("id", "text", F.coalesce(F.octet_length("text"), none).cast("long").alias("n_bytes"),
                                                          none.alias("n_removed"), none.alias("n_spans")))
    return out.withColumnRenamed("id", id_).withColumnRenamed("text", text)
