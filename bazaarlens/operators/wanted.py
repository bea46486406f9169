"""Filters that let only rows with wanted keys pass, placed below the first shuffle.

Reports for some products must not de-duplicate, count and rank the reviews of
all others.  A join alone doesn't prevent that, because both of its sides are
shuffled unless one is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.session import stage

#: Up to this many keys become a condition on the scan, which skips files without them.
LISTED_KEYS = 500
#: Up to this many keys are broadcast, as hashes of 8 bytes.
BROADCAST_KEYS = 1_000_000
# More keys than that share a table of 2**26 bits, 8 MB.
_BITS = 1 << 26


def keep_wanted(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` whose key ``on`` occurs in ``wanted``, filtered where they are read.

    Every wanted row passes, and so may a few others when there are many keys,
    so an exact join has to follow.  Null keys are never wanted.  What is
    broadcast has a fixed upper size whatever the number of keys.
    """
    keys = wanted.select(*on).where(" AND ".join(f"{c} IS NOT NULL" for c in on)).distinct()
    listed = keys.limit(LISTED_KEYS + 1).collect() if len(on) == 1 else None
    if listed is not None and len(listed) <= LISTED_KEYS:
        return rows.where(F.col(on[0]).isin([row[0] for row in listed]))
    hashes = stage(keys.select(F.xxhash64(*on).alias("_key")), rows.sparkSession, "wanted-keys")
    if hashes.count() <= BROADCAST_KEYS:
        return rows.withColumn("_key", F.xxhash64(*on)).join(F.broadcast(hashes), "_key", "left_semi").drop("_key")
    return _with_set_bit(rows, hashes, on)


def _with_set_bit(rows: DataFrame, hashes: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` whose hash falls on a bit that one of ``hashes`` has set."""
    place = F.pmod("_key", F.lit(_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    words = hashes.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_set"))
    marked = rows.withColumn("_key", F.xxhash64(*on)).withColumn("_word", word).join(F.broadcast(words), "_word")
    return marked.where(F.getbit("_set", bit) == 1).drop("_key", "_word", "_set")
