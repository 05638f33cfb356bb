"""A trie of the turns with which conversations begin.

Conversations that start alike share a path of nodes, one for each turn; what is computed once
for a node need not be computed again for each of its members. Every conversation is laid out in
blocks of ``WIDTH`` turn columns, and one ROLLUP over these columns aggregates all prefixes
together. A conversation with more turns goes on in further rows, keyed by the node that its last
block ended at, so that one ROLLUP serves conversations of any length.

Turns and nodes are known by 128-bit digests. Everything runs in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.session import materialize

#: Turn columns in a block.
WIDTH = 8
TURNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]


def root_node() -> Column:
    return F.unhex(F.lit("00" * 16))


def digest(value: Column) -> Column:
    return F.unhex(F.md5(value))


def turn_code(turn: Column) -> Column:
    """A turn as 20 bytes: the digest of role and text, and the text's size in bytes."""
    text = F.coalesce(turn["text"], F.lit(""))
    role = F.coalesce(turn["role"], F.lit(""))
    size = F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0")
    return F.concat(digest(F.concat(F.md5(role), F.md5(text))), F.unhex(size))


def text_size(code: Column) -> Column:
    """The text's size that a turn code holds."""
    return F.conv(F.hex(F.substring(code, 17, 4)), 16, 10).cast("long")


def node_after(start: Column, codes: Column) -> Column:
    """The node that an array of turn codes leads to from the node ``start``."""
    return digest(F.concat(start, F.unhex(F.array_join(F.transform(codes, F.hex), ""))))


def in_blocks(conversations: DataFrame) -> DataFrame:
    """One row for each block of each conversation: ``conv_id``, its number of turns (``n_turns``),
    ``block`` from 0, the node before the block (``start``) and the block's turns."""
    part = lambda block: F.slice("codes", block * WIDTH + 1, WIDTH)
    blocks = F.greatest(F.ceil(F.col("n_turns") / WIDTH), F.lit(1)).cast("int")
    starts = F.aggregate(
        F.sequence(F.lit(0), F.col("blocks") - 1), F.array(root_node()),
        lambda had, block: F.concat(had, F.array(node_after(F.element_at(had, -1), part(block)))))
    return (conversations.select("conv_id", F.transform("turns", turn_code).alias("codes"))
            .withColumn("n_turns", F.size("codes")).withColumn("blocks", blocks)
            .select("conv_id", "n_turns", "codes", F.posexplode(F.slice(starts, 1, F.col("blocks")))
                    .alias("block", "start"))
            .select("conv_id", "n_turns", "block", "start", *[
                F.get("codes", F.col("block") * WIDTH + i).alias(name)
                for i, name in enumerate(TURNS)]))


def prefixes(rows: DataFrame, *sums: Column) -> DataFrame:
    """Aggregate ``rows`` over every prefix of their turn columns. Adds ``level``, the number of
    turns in the prefix, and drops prefixes longer than the turns they hold."""
    level = WIDTH - F.bit_count(F.grouping_id())
    last = F.get(F.array(F.lit(b""), *TURNS), F.col("level"))
    return (rows.rollup("start", *TURNS).agg(level.alias("level"), *sums)
            .where("level >= 0").where(last.isNotNull()))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (``conv_id`` and ``turns``, an array of role
    and text; null ones count as empty).

    A node is named by its smallest member (``conv_id``) and ``depth``; the root has depth 0 and
    holds all conversations, also those without turns. ``n_convs`` counts members, ``n_children``
    the nodes one turn deeper, ``n_leaves`` the childless nodes of the subtree. ``saved_tokens``
    adds up, over the subtree, the bytes of each node's last text for every member but one.
    ``ends_sha256`` is the digest of the IDs of the conversations that end at the node, in order
    with commas between; this list alone is gathered whole, at 8 bytes a conversation.

    No conversations give no nodes. Each ``conv_id`` must stand in one row.
    """
    rows = materialize(in_blocks(conversations))
    # Each block's first node is the last one of the block before, except for the root.
    nodes = materialize(prefixes(
        rows, F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("n_turns").alias("longest"), F.min("block").alias("block"))
        .where("level > 0 or block = 0")
        .withColumn("depth", F.col("block") * WIDTH + F.col("level"))
        .withColumn("saved", F.coalesce((F.col("n_convs") - 1) * text_size(
            F.get(F.array(*TURNS), F.col("level") - 1)), F.lit(0)))
        .withColumn("leaf", (F.col("longest") == F.col("depth")).cast("long")))
    own = nodes.select("start", *TURNS, "saved", "leaf", F.struct(
        "depth", "conv_id", "n_convs", "block").alias("node"))
    # What lies in later blocks counts for all nodes on the way there, too. Any member of a
    # block's first node took that way.
    later = (nodes.where("block > 0").groupBy("start", "block").agg(
        F.min("conv_id").alias("conv_id"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")))
    passed = (later.withColumnRenamed("block", "upto").drop("start").join(rows, "conv_id")
              .where("block < upto").select("start", *TURNS, "saved", "leaf",
                                            F.lit(None).cast(own.schema["node"].dataType).alias("node")))
    codes = F.array_compact(F.array(*TURNS))
    trie = materialize(prefixes(
        own.union(passed), F.min("node").alias("node"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
        .where("level > 0 or node.depth = 0")
        .select("node.*", "n_leaves", "saved_tokens",
                F.when(F.col("level") > 0, node_after(F.col("start"), codes)).otherwise(root_node())
                .alias("key"),
                F.when(F.col("level") > 1, node_after(F.col("start"), F.slice(
                    codes, 1, F.greatest(F.col("level") - 1, F.lit(0))))).otherwise(F.col("start"))
                .alias("parent")))
    children = trie.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(
        F.count(F.lit(1)).alias("n_children"))
    ends = (rows.where(F.col("n_turns") <= (F.col("block") + 1) * WIDTH)
            .select("conv_id", F.when(F.col("n_turns") > 0, node_after(F.col("start"), codes))
                    .otherwise(root_node()).alias("key"))
            .groupBy("key").agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")),
                                                         lambda c: c.cast("string")), ",").alias("ends")))
    # Nearly every conversation may hang on the root: its children need no join to find its name.
    root = trie.where("depth = 0").select("conv_id").scalar()
    named = trie.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (trie.join(children, "key", "left").join(ends, "key", "left")
            .withColumn("above", F.when(F.col("depth") > 1, F.col("parent")).otherwise(F.col("key")))
            .join(named, "above", "left")
            .select("conv_id", F.col("depth").cast("long"),
                    F.when(F.col("depth") == 1, root).when(F.col("depth") > 1, F.col("parent_conv_id"))
                    .alias("parent_conv_id"), "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                    "saved_tokens",
                    F.sha2(F.coalesce("ends", F.lit("")).cast("binary"), 256).alias("ends_sha256")))
