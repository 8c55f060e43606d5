"""The tree of all conversation beginnings, with totals of every subtree.

Conversations that begin alike share work when they are processed or stored as
a tree. A node stands for one distinct beginning; the smallest conversation
through it and its depth name it. Subtree totals come from parallel tree
contraction: each round rakes all leaves into their parents and compresses
chains by taking out every second of their nodes, so that even a tree with
very long conversations is a single node after a few rounds. Going back
through the rounds gives every node that was taken out its own total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martguard.llm.ordered_digests import ordered_digests
from martguard.llm.scratch import Scratch
from martguard.llm.words import words_of
from martguard.session import read_table

#: Conversations of a family share beginnings of up to ``LONGEST_SHARED`` turns with the first one.
FAMILY = 20
LONGEST_SHARED = 3


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, h1, h2, words``: the turns of each conversation in order, from place 1.

    Turns without a number come first; turns with the same number stand by role and text. NULL
    roles and texts are empty. Rows without a conversation are left out.
    """
    read = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return read.select(
        "conv_id",
        F.row_number().over(order).alias("place"),
        F.xxhash64("role", "text").alias("h1"),
        F.xxhash64(F.lit(1), "role", "text").alias("h2"),
        F.size(words_of("text")).alias("words"),
    )


def with_shared_beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, part, place, h1, h2, words``: every conversation, begun like the first one of its family.

    A hash of its id says how many turns a conversation takes from there; as many of its own are left out.
    """
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (LONGEST_SHARED + 1)
    columns = ("place", "h1", "h2", "words")
    own = turns.where(F.col("place") > shared).select("conv_id", F.lit(1).alias("part"), *columns)
    family = F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))
    takers = turns.where("place = 1").select("conv_id", family.alias("family"), shared.alias("shared")).where("shared > 0")
    given = turns.where((F.pmod("conv_id", F.lit(FAMILY)) == 0) & (F.col("place") <= LONGEST_SHARED))
    taken = takers.join(given.select(F.col("conv_id").alias("family"), *columns), "family").where("place <= shared")
    return own.unionByName(taken.select("conv_id", F.lit(0).alias("part"), *columns))


def beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words, is_last`` for every beginning of every conversation.

    A node is two 64-bit hashes: each turn is hashed with its depth, and the
    hashes of a beginning are combined one after another.
    """
    order = Window.partitionBy("conv_id").orderBy("part", "place")
    deep = turns.select("conv_id", "part", "place", "words", "h1", "h2", F.row_number().over(order).alias("depth"))
    node = F.struct(*(F.bit_xor(F.xxhash64("depth", *own)).over(order).alias(c) for c, own in (("a", ("h1", "h2")), ("b", ("h2", "h1")))))
    rows = deep.select("conv_id", "depth", "words", "part", "place", node.alias("node"))
    return rows.select(
        "conv_id",
        "depth",
        "words",
        "node",
        F.coalesce(F.lag("node").over(order), root_node()).alias("parent"),
        F.lead("depth").over(order).isNull().alias("is_last"),
    )


def root_node() -> Column:
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def id_digests(ends: DataFrame) -> DataFrame:
    """``depth, node, ends_sha256``: the digest of the ids that end at each node, ascending, with commas."""
    flat = ends.select("depth", "node.a", "node.b", "conv_id", F.col("conv_id").cast("string").alias("name"))
    digests = ordered_digests(flat, ["depth", "a", "b"], "conv_id", "name", ",", "ends_sha256")
    return digests.select(F.col("depth").cast("int").alias("depth"), F.struct("a", "b").alias("node"), "ends_sha256")


def subtree_totals(scratch: Scratch, nodes: DataFrame, values: list[str]) -> DataFrame:
    """``conv_id, depth`` and the sum of each value over the node and everything below it.

    ``nodes`` has ``conv_id, depth`` (together unique), ``parent_conv_id`` (its
    parent is one less deep), ``n_children`` and ``values``.
    """
    up = {v: f"up_{v}" for v in values}
    key = ("conv_id", "depth")
    # up_*: sums of the nodes taken out between a node and the parent it now has.
    live = scratch.keep(nodes.select(
        *key, F.col("parent_conv_id").alias("to_conv"), (F.col("depth") - 1).alias("to_depth"), F.col("n_children").alias("kids"),
        *values, *(F.lit(0).cast("bigint").alias(u) for u in up.values()),
    ))
    bits = max(1, int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length())
    rounds = []
    while live.count() > 1:
        bit = len(rounds) % bits
        raked = live.where("kids = 0 AND depth > 0")
        folded = raked.groupBy(F.col("to_conv").alias("conv_id"), F.col("to_depth").alias("depth")).agg(
            F.count("*").alias("gone"), *(F.sum(F.col(v) + F.col(up[v])).alias(f"add_{v}") for v in values)
        )
        rest = scratch.keep(live.where("kids > 0 OR depth = 0").join(folded, list(key), "left").select(
            *key, "to_conv", "to_depth", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            *((F.col(v) + F.coalesce(f"add_{v}", F.lit(0))).alias(v) for v in values), *up.values(),
        ))
        # In a chain, nodes whose depth has this bit set go and those between them stay.
        taken = (F.col("kids") == 1) & (F.col("depth") > 0) & (F.getbit("depth", F.lit(bit)) == 1) & (F.getbit("to_depth", F.lit(bit)) == 0)
        out = rest.where(taken).select(*(F.col(c).alias(f"_{c}") for c in rest.columns))
        joined = rest.where(~taken).join(out, (F.col("to_conv") == F.col("_conv_id")) & (F.col("to_depth") == F.col("_depth")), "left")
        through = F.col("_conv_id").isNotNull()
        after = scratch.keep(joined.select(
            *key,
            F.when(through, F.col("_to_conv")).otherwise(F.col("to_conv")).alias("to_conv"),
            F.when(through, F.col("_to_depth")).otherwise(F.col("to_depth")).alias("to_depth"),
            "kids",
            *values,
            *(F.when(through, F.col(up[v]) + F.col(f"_{v}") + F.col(f"_{up[v]}")).otherwise(F.col(up[v])).alias(up[v]) for v in values),
            "_conv_id",
            "_depth",
            *(F.when(through, F.col(up[v]) + F.col(f"_{v}")).alias(f"_more_{v}") for v in values),
        ))
        rounds.append((raked, after))
        live = after.select(live.columns)
    # Back through the rounds: a node taken out of a chain has the total of the one below it and its own share.
    known = [live.select(*key, *values)]
    for raked, after in reversed(rounds):
        links = after.where("_conv_id IS NOT NULL")
        later = reduce(DataFrame.unionByName, known)
        known.append(raked.select(*key, *values))
        if not links.isEmpty():
            below = links.select(*key, "_conv_id", "_depth", *(f"_more_{v}" for v in values)).join(later, list(key))
            known.append(scratch.keep(below.select(
                F.col("_conv_id").alias("conv_id"), F.col("_depth").alias("depth"), *((F.col(v) + F.col(f"_more_{v}")).alias(v) for v in values)
            )))
    return reduce(DataFrame.unionByName, known)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (see :func:`with_shared_beginnings`).

    ``conv_id`` (the smallest conversation through the node), ``depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens, ends_sha256``. ``saved_tokens``
    counts the words that need not be repeated in the node's subtree. Conversations
    without turns are named by rows with a NULL ``place``; they end at the root.
    Without conversations there are no nodes.
    """
    scratch = Scratch(turns.sparkSession, "prefix_trie")
    rows = scratch.keep(beginnings(turns.where("place IS NOT NULL")))
    every = scratch.keep(turns.select("conv_id").distinct())
    bare = every.join(rows.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    root = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).alias("depth"), root_node().alias("node"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"),
        "conv_id", "n_convs", F.lit(0).alias("words"),
    )
    grouped = rows.groupBy("depth", "node", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words")
    )
    nodes = scratch.keep(root.unionByName(grouped))
    ends = rows.where("is_last").select("depth", "node", "conv_id").unionByName(
        bare.select(F.lit(0).alias("depth"), root_node().alias("node"), "conv_id")
    )
    children = nodes.where("depth > 0").groupBy(F.col("depth") - 1, "parent").agg(F.count("*").alias("n_children")).toDF("depth", "node", "n_children")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = nodes.join(children, ["depth", "node"], "left").join(id_digests(ends), ["depth", "node"], "left").join(parents, ["depth", "parent"], "left")
    n_children = F.coalesce("n_children", F.lit(0)).cast("bigint")
    placed = scratch.keep(linked.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", n_children.alias("n_children"),
        (n_children == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    ))
    totals = subtree_totals(scratch, placed, ["n_leaves", "saved_tokens"])
    return placed.drop("n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"]).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tree of all conversation beginnings, families sharing theirs."""
    turns = Scratch(spark, "ordered_turns").keep(ordered_turns(read_table(spark, sf_dir, "conversations")))
    nothing = (F.lit(None).cast(kind).alias(c) for c, kind in (("part", "int"), ("place", "int"), ("h1", "long"), ("h2", "long"), ("words", "int")))
    names = turns.where("place = 1").select("conv_id", *nothing)
    return prefix_trie(with_shared_beginnings(turns).unionByName(names))
