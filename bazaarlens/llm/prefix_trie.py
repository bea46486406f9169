"""The trie of conversations that begin alike, with the tokens that sharing their beginnings saves.

Every turn gets an id from its role and text.  The ids of a conversation's
turns stand in columns, one per position, and a ROLLUP over these columns
counts all beginnings of all conversations at once.  ``BLOCK`` positions fit
into a row; longer conversations go on in further rows, which are keyed by the
node that their earlier turns lead to.  A second ROLLUP, over the nodes, adds
up each node's subtree.

A node is named by its depth and 128 bits: the exclusive-or of a hash of every
turn with its position.  So the name of a block's first node follows from the
turns before it, and all blocks are counted together, not one after another.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.llm.mixing import word_count
from bazaarlens.llm.ordered import hash_groups, in_order, number_rows
from bazaarlens.session import stage

#: Turns of a conversation in one row.
BLOCK = 8
_TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
# Blocks whose turns are combined in one task; longer conversations pass on one value per chapter.
_CHAPTER = 1024


def _node(depth: Column, turns: Sequence[Column]) -> Column:
    """Name of the node at ``depth`` that ``turns`` lead to; missing turns are skipped."""
    def combined(part: str) -> Column:
        return reduce(lambda a, b: a.bitwiseXOR(b), [F.coalesce(t[part], F.lit(0)) for t in turns])
    return F.struct(depth.cast("long").alias("depth"), combined("a").alias("a"), combined("b").alias("b"))


def _blocks(placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation in rows of up to ``BLOCK`` turns, with ``prior``, the node before the row's first turn."""
    place = F.col("place") - 1
    turns = placed.select(
        "conv_id", F.floor(place / BLOCK).alias("block"), (place % BLOCK).alias("slot"), "words",
        F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "place", "a").alias("b"))
    none = F.lit(None).cast("long")
    turns = turns.union(conversations.select("conv_id", F.lit(0), none, none, F.lit(0), F.lit(0)))
    cells = [F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c}{i}") for i in range(BLOCK) for c in ("a", "b", "words")]
    rows = turns.groupBy("conv_id", "block").agg(F.count("slot").alias("length"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), *cells)

    rows = rows.withColumn("chapter", F.floor(F.col("block") / _CHAPTER))
    earlier = Window.partitionBy("conv_id", "chapter").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    long = placed.where(F.col("place") > BLOCK * _CHAPTER).select("conv_id").distinct()
    chapters = turns.join(long, "conv_id", "left_semi").groupBy("conv_id", F.floor(F.col("block") / _CHAPTER).alias("chapter")).agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = Window.partitionBy("conv_id").orderBy("chapter").rowsBetween(Window.unboundedPreceding, -1)
    chapters = chapters.select("conv_id", "chapter", F.struct(F.bit_xor("a").over(before).alias("a"), F.bit_xor("b").over(before).alias("b")).alias("book"))
    within = F.struct(F.bit_xor("a").over(earlier).alias("a"), F.bit_xor("b").over(earlier).alias("b"))
    rows = rows.withColumn("here", within).join(chapters, ["conv_id", "chapter"], "left")
    ids = [F.when(F.col(f"a{i}").isNotNull(), F.struct(F.col(f"a{i}").alias("a"), F.col(f"b{i}").alias("b"), F.col(f"words{i}").alias("words"))).alias(name)
           for i, name in enumerate(_TURNS)]
    return rows.select("conv_id", "length", _node(F.col("block") * BLOCK, [F.col("here"), F.col("book")]).alias("prior"), *ids)


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every node, with its place in its block and its own figures."""
    counted = blocks.rollup("prior", *_TURNS).agg(
        F.grouping_id().alias("grouped"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("length").alias("length"))
    return _real(counted).select(
        "prior", *_TURNS, "level", "conv_id", "n_convs",
        _node(F.col("prior.depth") + F.col("level"), [F.col("prior"), *map(F.col, _TURNS)]).alias("node"),
        ((F.col("n_convs") - 1) * F.coalesce(*[F.col(t)["words"] for t in reversed(_TURNS)], F.lit(0))).alias("saved"),
        (F.col("length") == F.col("level")).cast("long").alias("leaves"))


def _real(groups: DataFrame) -> DataFrame:
    """Rollup groups that are nodes, and ``level``, their turns within the block.

    Groups of conversations that ended earlier have a null turn.  A later
    block's first node is the last one of the block before, so it is left out.
    """
    filled = reduce(lambda a, b: a + b, [F.col(t).isNotNull().cast("int") for t in _TURNS])
    return (groups.withColumn("level", F.lit(BLOCK) - F.bit_count("grouped"))
            .where((F.col("level") == filled) & F.col("prior").isNotNull() & ((F.col("level") > 0) | (F.col("prior.depth") == 0))))


def _continuations(nodes: DataFrame) -> DataFrame:
    """Per last node of a block that conversations go beyond: the figures of all that follows.

    Sums reach up twice as many blocks in every step, so the steps grow with
    the logarithm of the longest conversation.
    """
    spark = nodes.sparkSession
    later = nodes.where("prior.depth > 0")
    sums = later.groupBy("prior").agg(F.sum("saved").alias("saved"), F.sum(F.when(F.col("level") < BLOCK, F.col("leaves")).otherwise(0)).alias("leaves"),
                                      F.count(F.when(F.col("level") == 1, 1)).alias("children"))
    ends = later.where(F.col("level") == BLOCK).select(F.col("node").alias("last"), F.col("prior").alias("up"))
    sums = stage(sums, spark, "later-blocks")
    ends = stage(ends.join(sums.select(F.col("prior").alias("last"), F.lit(True).alias("goes_on")), "last", "left"), spark, "block-ends")
    leaves = ends.where("goes_on IS NULL").groupBy(F.col("up").alias("prior")).agg(F.count("*").alias("more"))
    above = ends.where("goes_on").select(F.col("last").alias("prior"), "up")
    sums = stage(sums.join(leaves, "prior", "left").join(above, "prior", "left")
                 .select("prior", "up", "children", "saved", (F.col("leaves") + F.coalesce("more", F.lit(0))).alias("leaves")), spark, "later-blocks")
    while sums.where("up IS NOT NULL").limit(1).count():
        below = sums.where("up IS NOT NULL").groupBy(F.col("up").alias("prior")).agg(F.sum("saved").alias("s"), F.sum("leaves").alias("l"))
        higher = sums.select(F.col("prior").alias("up"), F.col("up").alias("next"))
        sums = stage(sums.join(below, "prior", "left").join(higher, "up", "left").select(
            "prior", F.col("next").alias("up"), "children", (F.col("saved") + F.coalesce("s", F.lit(0))).alias("saved"),
            (F.col("leaves") + F.coalesce("l", F.lit(0))).alias("leaves")), spark, "later-blocks")
    return sums.select(F.col("prior").alias("node"), F.col("saved").alias("later_saved"), F.col("leaves").alias("later_leaves"), F.col("children").alias("later_children"))


def _subtrees(nodes: DataFrame, later: DataFrame) -> DataFrame:
    """Every node with its name, its parent's, and the figures of its subtree."""
    ends = nodes.where(F.col("level") == BLOCK).join(later, "node", "left")
    ends = ends.withColumn("saved", F.col("saved") + F.coalesce("later_saved", F.lit(0))).withColumn("leaves", F.coalesce("later_leaves", F.lit(1)))
    columns = ["prior", *_TURNS, F.col("level").alias("own_level"), "conv_id", "n_convs", "saved", "leaves"]
    nodes = nodes.where(F.col("level") < BLOCK).select(*columns, F.lit(0).alias("later_children")).union(ends.select(*columns, "later_children"))
    counts = [F.count(F.when(F.col("own_level") == i, 1)).alias(f"n{i}") for i in range(1, BLOCK + 1)]
    summed = _real(nodes.rollup("prior", *_TURNS).agg(
        F.grouping_id().alias("grouped"), F.min("conv_id").alias("conv_id"), F.max("n_convs").alias("n_convs"), F.sum("saved").alias("saved_tokens"),
        F.sum("leaves").alias("n_leaves"), F.max("later_children").alias("later_children"), *counts))
    turns = [F.col("prior"), *map(F.col, _TURNS)]
    last = F.coalesce(*map(F.col, reversed(_TURNS)))
    depth = F.col("prior.depth") + F.col("level")
    children = F.when(F.col("level") == BLOCK, F.coalesce("later_children", F.lit(0))).otherwise(
        F.element_at(F.array(*[f"n{i}" for i in range(1, BLOCK + 1)], F.lit(0)), F.col("level") + 1))
    return summed.select(_node(depth, turns).alias("node"), F.when(depth > 0, _node(depth - 1, [*turns, last])).alias("parent"),
                         "conv_id", "n_convs", children.alias("n_children"), "n_leaves", "saved_tokens")


def _with_parents(tree: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.

    Parents with at least a thousandth of all nodes as children, so at most a
    thousand, are broadcast; the others' children are few enough for a shuffle.
    """
    many = tree.where(F.col("n_children") * 1000 >= tree.count()).select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    tree = tree.join(F.broadcast(many), "parent", "left")
    # Children whose parent is found already are spread by their own name, at a depth that no node has.
    seek = F.when(F.col("found").isNull() & F.col("parent").isNotNull(), F.col("parent")).otherwise(
        F.struct(F.lit(-1).cast("long").alias("depth"), F.col("node.a").alias("a"), F.col("node.b").alias("b")))
    owners = tree.select(F.col("node").alias("seek"), F.col("conv_id").alias("owner"))
    return tree.withColumn("seek", seek).join(owners, "seek", "left").withColumn("parent_conv_id", F.coalesce("found", "owner"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest conversation that begins so, and with ``depth``
    names the node; the root has depth 0.  ``n_convs`` conversations begin so,
    ``n_children`` different turns follow, ``n_leaves`` nodes of the subtree
    have none, and ``saved_tokens`` are the words that needn't be processed
    again if shared turns of the subtree are processed once.  ``ends_sha256``
    is a digest of the conversations that end here: their ids, ascending,
    joined by commas.

    Turns run by ``turn``, nulls first; equal ones in a fixed order of their
    contents.  A null role or text is empty.  ``conversations`` may list
    ``conv_id`` without turns, which belong to the root.  Rows without
    ``conv_id`` are left out, and other columns ignored.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), word_count(text).alias("words"))
    placed = number_rows(ids, "conv_id", ["turn"], ["a", "b"], "place")
    members = placed.select("conv_id")
    if conversations is not None:
        members = members.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    nodes = stage(_nodes(_blocks(placed, members.distinct())), spark, "trie-nodes")
    tree = stage(_subtrees(nodes, _continuations(nodes)), spark, "trie")

    steps = placed.select("conv_id", F.lit(1).alias("n"), F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "place", "a").alias("b"))
    ends = (steps.union(members.distinct().select("conv_id", F.lit(0), F.lit(0), F.lit(0))).groupBy("conv_id")
            .agg(F.sum("n").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")))
    ends = ends.withColumn("ends_sha256", F.col("conv_id").cast("string").cast("binary"))
    digests = hash_groups(in_order(ends, ["depth", "a", "b", "conv_id"]), ["depth", "a", "b"], ["ends_sha256"], separator=b",")
    digests = digests.select(F.struct("depth", "a", "b").alias("node"), "ends_sha256")
    return (_with_parents(tree).join(digests, "node", "left")
            .select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
