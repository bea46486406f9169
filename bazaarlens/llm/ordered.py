"""Ordered work on groups of any size: numbering their rows and hashing their contents.

A group may hold a large share of all rows, so neither is done by gathering a
group in one task.  Rows are sorted over the whole table, which lets a group
span many tasks, and only little is passed on from one task to the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bazaarlens.session import ship_package, stage

PIECE_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20


def in_order(df: DataFrame, by: Sequence[str], ties: Sequence[str] = ()) -> DataFrame:
    """``df`` sorted over all partitions, nulls first; rows equal in ``by`` share a task and are sorted by ``ties``."""
    return df.repartitionByRange(*by).sortWithinPartitions(*by, *ties)


def number_rows(df: DataFrame, group: str, order: Sequence[str], ties: Sequence[str], name: str) -> DataFrame:
    """Number the rows of each group from 1, in order; ``group`` must not be null.

    A group that spans several partitions continues its numbers there.  A
    partition takes up at most one such group, so there are never more of
    those offsets than partitions.
    """
    placed = stage(in_order(df, [group, *order], ties).withColumn("_part", F.spark_partition_id()), df.sparkSession, "ordered")
    continued = placed.groupBy("_part").agg(F.min(group).alias(group)).select(group).distinct()
    counts = placed.join(F.broadcast(continued), group, "left_semi").groupBy(group, "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.sum("_n").over(earlier).alias("_before")).where("_before IS NOT NULL")
    here = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order, *ties))
    return (placed.withColumn(name, here.cast("long")).join(F.broadcast(offsets), [group, "_part"], "left")
            .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop("_part", "_before"))


def arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def arrow_batches(rows: Iterable[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, each given with its size, as batches of a few megabytes."""
    held, size = [], 0
    for weight, row in rows:
        held.append(row)
        size += weight + 64
        if size >= _BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def hash_groups(rows: DataFrame, keys: Sequence[str], contents: Sequence[str], sums: Sequence[str] = (), separator: bytes = b"") -> DataFrame:
    """SHA-256 (hex) of each group's binary columns ``contents``, joined in row order, and its sums of whole numbers.

    ``rows`` are in order over all partitions by ``keys`` first (see
    ``in_order``).  A group inside one partition is hashed where it is.  One at
    a partition's edge, or longer than a megabyte, is joined to pieces, which
    one task then hashes in turn without holding more than a few of them.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(*keys, *contents, *sums)
    k, c = len(keys), len(contents)
    key_fields = [rows.schema[name] for name in keys]
    piece_schema = T.StructType([*key_fields, *[T.StructField(n, T.BinaryType()) for n in contents], *[T.StructField(n, T.LongType()) for n in sums],
                                 T.StructField("_piece", T.LongType()), T.StructField("_done", T.BooleanType())])
    out_schema = T.StructType([*key_fields, *[T.StructField(n, T.StringType()) for n in contents], *[T.StructField(n, T.LongType()) for n in sums]])
    piece_arrow, out_arrow = to_arrow_schema(piece_schema), to_arrow_schema(out_schema)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_piece = TaskContext.get().partitionId() << 32

        def joined() -> Iterator[tuple[tuple, list[bytes], list[int]]]:
            for key, group in groupby(arrow_rows(batches), lambda row: row[:k]):
                parts, totals, size = [[] for _ in range(c)], [0] * len(sums), 0
                for row in group:
                    if size >= PIECE_BYTES:
                        yield key, [separator.join(p) for p in parts], totals
                        parts, totals, size = [[] for _ in range(c)], [0] * len(sums), 0
                    for part, value in zip(parts, row[k:k + c]):
                        part.append(value)
                        size += len(value)
                    totals = [a + b for a, b in zip(totals, row[k + c:])]
                yield key, [separator.join(p) for p in parts], totals

        def marked() -> Iterator[tuple[int, tuple]]:
            before, held = None, None
            for number, piece in enumerate(joined()):
                if held:
                    alone = before is not None and before != held[0] and held[0] != piece[0]
                    yield _piece(held, first_piece + number, alone)
                    before = held[0]
                held = piece
            if held:
                yield _piece(held, first_piece + (1 << 31), False)

        return arrow_batches(marked(), piece_arrow)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed() -> Iterator[tuple[int, tuple]]:
            for key, group in groupby(arrow_rows(batches), lambda row: row[:k]):
                digests, totals = None, [0] * len(sums)
                for row in group:
                    values = row[k:k + c]
                    if row[-1]:
                        digests = [v.hex() for v in values]
                    elif digests is None:
                        digests = [hashlib.sha256(v) for v in values]
                    else:
                        for digest, value in zip(digests, values):
                            digest.update(separator)
                            digest.update(value)
                    totals = [a + b for a, b in zip(totals, row[k + c:-2])]
                yield 64 * c, (*key, *[d if isinstance(d, str) else d.hexdigest() for d in digests], *totals)

        return arrow_batches(hashed(), out_arrow)

    found = rows.mapInArrow(pieces, piece_schema)
    return found.repartition(*keys).sortWithinPartitions(*keys, "_piece").mapInArrow(finish, out_schema)


def _piece(piece: tuple[tuple, list[bytes], list[int]], number: int, done: bool) -> tuple[int, tuple]:
    """A row of joined contents, or of their digests when the group is complete."""
    key, contents, totals = piece
    if done:
        contents = [hashlib.sha256(v).digest() for v in contents]
    return sum(map(len, contents)), (*key, *contents, *totals, number, done)
