"""Building blocks shared by the operators: slot de-duplication and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PRODUCT_SLOT = ("product_id", "page", "pos")
STORE_SLOT = ("store_id", "page", "pos")

# Hot groups (one product or store can hold a third of all rows) are cut to k
# rows within this many hash buckets first, so no task ranks a whole group.
DEFAULT_SPREAD = 64

# Rows whose comments one task splits into words.
TASK_SLOTS = 50_000


def distinct_slots(df: DataFrame, key: Sequence[str] = PRODUCT_SLOT,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per feed slot, carrying ``columns`` (default: all but ``fetched_at``).

    Rows equal on the slot key are copies, so a ``distinct`` over the key and
    the carried columns keeps exactly one row per slot.  It is a hash
    aggregate (no sort), combined map-side and shuffled on all its columns,
    which spreads a hot product over every task; and since only the carried
    columns are grouped, the scan below still reads just those columns.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in set(key) | {"fetched_at"}]
    return df.select(*key, *columns).distinct()


def slots_by_page(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Like ``distinct_slots``, with neighbouring pages of a product or store in one task.

    Their comments repeat the same words, so most of the counting is done
    before words are shuffled.  A task gets about ``TASK_SLOTS`` rows however
    large the table is; a hot product or store spans many tasks.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_SLOTS + 1)
    near = df.select(*key, *columns, F.shiftright("page", 6).alias("_pages"))
    return near.repartition(tasks, key[0], "_pages").distinct().drop("_pages")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread_by: Sequence[str] | None = None,
                    spread: int = DEFAULT_SPREAD) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1 in ``rank_col``.

    ``order`` must be a total order within a group so the result is
    deterministic.  The cut runs in two rounds: rows are limited to k within
    (group, hash bucket of ``spread_by``) and then within the group, and each
    round is also limited map-side before its shuffle by the optimizer, if
    ``spark.sql.optimizer.windowGroupLimitThreshold`` is above k (``build_session``
    sets it so).  No task sees more than ``spread * k`` rows of one
    group in the second round, however large the group.
    """
    group = list(group)
    order = list(order)
    out = df
    if spread_by:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(spread))
        out = out.withColumn("_spread", bucket)
        w1 = Window.partitionBy(*group, "_spread").orderBy(*order)
        out = (out.withColumn("_pre_rank", F.row_number().over(w1))
                  .where(F.col("_pre_rank") <= k)
                  .drop("_pre_rank", "_spread"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (out.withColumn(rank_col, F.row_number().over(w2))
               .where(F.col(rank_col) <= k))


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Number every row of each group from 1 in ``order`` (no limit).

    Used on pre-aggregated rows (one per seller, say), so a group holds one
    row per distinct member rather than one per review.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def ranked_list(df: DataFrame, group: Sequence[str], rank_col: str, value_col: str,
                out_col: str) -> DataFrame:
    """Collect a bounded ranked result into one array per group, in rank order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"),
                                                   F.col(value_col).alias("v"))))
    return df.groupBy(*group).agg(F.transform(ordered, lambda x: x["v"]).alias(out_col))
