"""Shared beginnings of conversations as a prefix trie, built block by block.

Conversations are first grouped by digests of whole blocks of turns: those that share a
block and everything before it count as one from there on.  Turn boundaries are looked at
only inside blocks where siblings diverge; a block without siblings gives its nodes
directly.  Large groups of copies thus shrink to one row per block before any single turn
is compared.

Nothing walks up the trie.  Every node belongs to the smallest conversation that starts
with it, so what a subtree holds is the sum, over its conversations, of what each owns.

Texts don't leave the task that reads them; two 64-bit hashes stand for each turn and for
each beginning.  The turns of one conversation are put in order by one task, which spills
to disk if they are many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tresorium.session import checkpointed

TURNS_PER_BLOCK = 4

NODE = ["a", "b"]
#: Parents with more than this share of all nodes below them are few enough to be broadcast.
HOT_PARENT = 1 / 200


def _beginnings(turns: DataFrame) -> DataFrame:
    """Per turn: depth, digest of the conversation up to it (``a``, ``b``) and up to the one before, words, and words up to it."""
    words = F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = plain.select("conv_id", "turn", F.xxhash64(F.lit(1), "role", "text").alias("x"), F.xxhash64(F.lit(2), "text", "role").alias("y"), words.alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    mixed = [F.xxhash64("depth", "x", "y"), F.xxhash64("y", "x", "depth")]
    return placed.select(
        "conv_id", "depth", "words", F.sum("words").over(so_far).alias("words_to"),
        *(F.bit_xor(m).over(so_far).alias(n) for m, n in zip(mixed, NODE)),
    ).select("*", *(F.coalesce(F.lag(n).over(Window.partitionBy("conv_id").orderBy("depth")), F.lit(0)).alias(f"parent_{n}") for n in NODE))


def _blocks(turns: DataFrame) -> DataFrame:
    """Per conversation and block: digests before and after it, and the depth where it ends."""
    block = F.expr(f"(depth - 1) div {TURNS_PER_BLOCK}").alias("block")
    return turns.groupBy("conv_id", block).agg(
        F.min_by(F.struct("parent_a", "parent_b"), "depth").alias("start"), F.max_by(F.struct("a", "b"), "depth").alias("end"))


def _by_node(distinct: DataFrame, turns: DataFrame, sums: list[str]) -> DataFrame:
    """Nodes of the trie with ``sums`` over their conversations, from one conversation for each distinct block.

    ``distinct`` has a row per start and end of a block, with the smallest conversation
    ``conv_id`` that has it and the sums over all that have it.
    """
    alone = distinct.groupBy("start").agg(F.count(F.lit(1)).alias("siblings"), F.first("end").alias("end")).where("siblings = 1").select("start", "end", F.lit(True).alias("alone"))
    marked = distinct.join(alone, ["start", "end"], "left").select("conv_id", "block", F.coalesce("alone", F.lit(False)).alias("alone"), *sums)
    block = F.expr(f"(depth - 1) div {TURNS_PER_BLOCK}")
    rows = turns.withColumn("block", block).join(marked, ["conv_id", "block"])
    facts = ["depth", "words", "words_to", "parent_a", "parent_b"]
    split = rows.where("not alone").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), *(F.first(c).alias(c) for c in facts), *(F.sum(c).alias(c) for c in sums))
    return rows.where("alone").select(*split.columns).unionByName(split)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    The ids of a node are read in order as a stream, so that no list of them is ever held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == node:
                    digest.update(b",%d" % conv)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256(b"%d" % conv)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=[*NODE, "ends_sha256"])

    return ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").select(*NODE, "conv_id").mapInArrow(run, "a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, and equal numbers by their content; null
    roles and texts count as empty.  ``conversations`` names further ones in ``conv_id``,
    which may have no turns; repeated ids count once.  Columns:

    * ``conv_id``: the smallest conversation that starts so; ``depth``: its number of turns.
    * ``parent_conv_id``: the same of the beginning without its last turn; null for the root.
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that start so, beginnings one
      turn longer, and childless ones among all that start so.
    * ``saved_tokens``: words that needn't be processed again if every beginning from here
      on is processed once.
    * ``ends_sha256``: a digest of the conversations that end here.

    Without any conversation there are no rows.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    turns = checkpointed(_beginnings(turns))
    blocks = _blocks(turns)

    distinct = blocks.groupBy("start", "end").agg(F.min("conv_id").alias("conv_id"), F.first("block").alias("block"), F.count(F.lit(1)).alias("n_convs"))
    nodes = checkpointed(_by_node(distinct, turns, ["n_convs"]))
    children = nodes.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = checkpointed(nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    owned = nodes.groupBy("conv_id").agg(F.sum("words").alias("own_words"), F.max((F.col("n_children") == 0).cast("long")).alias("own_leaves"))
    lengths = turns.groupBy("conv_id").agg(F.max("words_to").alias("all_words"), F.max_by(F.struct(*NODE), "depth").alias("end"))
    per_conversation = lengths.join(owned, "conv_id", "left").na.fill(0, ["own_words", "own_leaves"])
    sums = ["all_words", "own_words", "own_leaves"]
    held = blocks.join(per_conversation.select("conv_id", *sums), "conv_id").groupBy("start", "end").agg(
        F.min("conv_id").alias("conv_id"), F.first("block").alias("block"), *(F.sum(c).alias(c) for c in sums))
    below = _by_node(held, turns, sums).select(*NODE, *sums)

    # The smallest conversation owns all of a subtree's nodes on its path, not only those it owns elsewhere: add the words before them.
    before = F.col("words_to") - F.col("words")
    top = nodes.join(below, NODE).join(
        per_conversation.select("conv_id", F.col("own_words").alias("first_own"), F.col("all_words").alias("first_all")), "conv_id")
    once = F.col("own_words") - F.col("first_own") + F.col("first_all") - before
    inner = top.select(*NODE, "parent_a", "parent_b", "conv_id", "depth", "n_convs", "n_children", F.col("own_leaves").alias("n_leaves"),
                       (F.col("all_words") - F.col("n_convs") * before - once).alias("saved_tokens"))

    ended = lengths.select("conv_id", "end.*")
    turnless = ids.distinct().join(lengths.select("conv_id"), "conv_id", "left_anti")
    ends = _digests_of_ends(ended.unionByName(turnless.select("conv_id", *(F.lit(0).cast("long").alias(n) for n in NODE))))

    first = ids.agg(F.min("conv_id").alias("conv_id"), F.count_distinct("conv_id").alias("n_convs"))
    under_root = inner.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    root = first.where("n_convs > 0").crossJoin(under_root).select(
        *(F.lit(0).cast("long").alias(n) for n in NODE), F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b"), "conv_id",
        F.lit(0).cast("long").alias("depth"), "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    return _with_parents(checkpointed(inner.unionByName(root))).join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds the smallest conversation of each node's parent.

    The few parents that hold much of the trie are looked up apart from the rest, so that
    no task gets all of their children.
    """
    total = nodes.count()
    parents = nodes.where("n_children > 0").select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("found"), "n_children")
    hot = F.col("n_children") > total * HOT_PARENT
    key = ["parent_a", "parent_b"]
    near = nodes.join(F.broadcast(parents.where(hot).select(*key, F.col("found").alias("hot"))), key, "left")
    rest = near.where("hot is null").join(parents.where(~hot).select(*key, "found"), key, "left")
    return near.where("hot is not null").withColumn("found", F.col("hot")).unionByName(rest).withColumnRenamed("found", "parent_conv_id")
