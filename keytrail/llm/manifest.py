"""A Merkle tree over a dataset: one digest for all documents, and a proof for each.

Leaves are digests of documents. Within a source they stand in the order of doc_id, and
every `FANOUT` neighbours are hashed into a parent until one digest is left. The digests of
the sources form a tree in the same way, whose top is the root of the dataset.

A tree is built by blocks of neighbouring leaves. Each block hashes its own leaves. Then, round
by round, aligned groups of `FANOUT` subtrees swap their tops, block by block, and each
block hashes the parent itself. So every block ends with the top of the tree and with all
digests beside its path to it, and nothing has to be sent back down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytrail.llm.sizes import broadcast_if_small
from keytrail.sources.storage import materialize

FANOUT = 16
#: Levels of the tree that a block of leaves hashes on its own.
BLOCK_LEVELS = 2
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*fields: str | Column) -> Column:
    """Digest of a document's fields: each with its length in bytes in front, `-` for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields or FIELDS]
    named = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*named), 256)


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's level up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, digest, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def _step(digests: Column, place: Column) -> Column:
    """Digests on either side of the one at `place` (from 0)."""
    joined = lambda start, length: F.array_join(F.slice(digests, start, length), "")
    return F.struct(joined(F.lit(1), place).alias("before"), joined(place + 2, F.lit(FANOUT)).alias("after"))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add `number` (from 0, within `tree`, by `order`) and `total`, the tree's number of leaves.

    Leaves are sorted over all tasks; the numbers at which a task's leaves start come from the counts of the tasks before.
    """
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order]
    place = F.monotonically_increasing_id()
    placed = materialize(
        leaves.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("place", place), "sorted_leaves"
    ).withColumn("task", F.shiftright("place", 33))
    # One row for each tree and task that hold leaves in common.
    counts = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("tree").alias("of"), "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("total"))
    starts = broadcast_if_small(materialize(starts, "starts"))
    same = placed["tree"].eqNullSafe(starts["of"]) & (placed["task"] == starts["task"])
    return placed.join(starts, same).select(*leaves.columns, (F.col("place") + F.col("shift")).alias("number"), "total")


def _parents(digests: str, unfinished: Column) -> Column:
    """The level above a list of digests; a tree with one node left is finished and keeps it."""
    last = F.ceil(F.size(digests) / FANOUT).cast("int") - 1
    run = lambda k: F.array_join(F.slice(digests, k * FANOUT + 1, FANOUT), "")
    return F.when(unfinished, F.transform(F.sequence(F.lit(0), last), lambda k: F.sha2(run(k), 256))).otherwise(F.col(digests))


def _hashed_blocks(numbered: DataFrame, carried: list[str], levels: int) -> DataFrame:
    """One row for each block of leaves: its leaves in order, and a list of digests for each level up to the one on top."""
    blocks = numbered.groupBy("tree", "total", F.expr(f"number div {FANOUT**levels}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("number", "leaf", *carried))).alias("leaves"))
    blocks = blocks.withColumn("level0", F.col("leaves.leaf"))
    for level in range(levels):
        blocks = blocks.withColumn(f"level{level + 1}", _parents(f"level{level}", F.col("total") > FANOUT**level))
    return blocks


def _proven(carried: list[str], levels: int) -> Column:
    """The leaves of a hashed block, each with its proof up to the top of the block."""

    def proof(at: Column) -> Column:
        steps = []
        for level in range(levels):
            group = F.slice(f"level{level}", F.floor(at / FANOUT ** (level + 1)).cast("int") * FANOUT + 1, FANOUT)
            step = _step(group, (F.floor(at / FANOUT**level) % FANOUT).cast("int"))
            steps.append(F.when(F.col("total") > FANOUT**level, step))
        return F.filter(F.array(*steps), lambda s: s.isNotNull())

    return F.transform("leaves", lambda x, at: F.struct(x["leaf"].alias("leaf"), *[x[c].alias(c) for c in carried], proof(at).alias("proof")))


def _exchanged(blocks: DataFrame, levels: int) -> DataFrame:
    """(tree, block, top, path): the top of each block's tree and the steps that lead there from the block.

    In a round, subtrees of `size` blocks are joined by `FANOUT`. The k-th blocks of the
    subtrees swap their tops; where the last subtree has fewer blocks, each of them stands for several.
    """
    nodes = blocks.select(
        "tree", F.ceil(F.col("total") / FANOUT**levels).alias("blocks"), "block", "top",
        F.array().cast("array<struct<before string, after string>>").alias("path"))
    most, size = nodes.agg(F.max("blocks")).first()[0] or 0, 1
    while size < most:
        subtree = F.expr(f"block div {size}")
        held = F.least(F.lit(size).cast("long"), F.col("blocks") - subtree * size)
        place = F.col("block") % size
        sent = nodes.withColumn("seat", F.explode(F.sequence(place, F.lit(size - 1).cast("long"), held)))
        own = F.when(F.col("seat") == place, F.struct("block", "path"))
        groups = sent.groupBy("tree", "blocks", F.expr(f"block div {size * FANOUT}").alias("group"), "seat").agg(
            F.sort_array(F.collect_list(F.struct(subtree.alias("subtree"), "top"))).alias("tops"), F.collect_list(own).alias("members"))
        at = (F.expr(f"member.block div {size}") % FANOUT).cast("int")
        joined = F.col("blocks") > size
        nodes = materialize(
            groups.withColumn("member", F.explode("members")).select(
                "tree", "blocks", F.col("member.block").alias("block"),
                F.when(joined, F.sha2(F.array_join("tops.top", ""), 256)).otherwise(F.col("tops.top")[0]).alias("top"),
                F.when(joined, F.concat("member.path", F.array(_step(F.col("tops.top"), at)))).otherwise(F.col("member.path")).alias("path")),
            "exchanged_tops",
        )
        size *= FANOUT
    return nodes.drop("blocks")


def _trees(leaves: DataFrame, order: list[str], carried: list[str], levels: int) -> tuple[DataFrame, DataFrame]:
    """Every leaf with the top of its tree and its proof, and the tops alone as (tree, top).

    `leaves` has tree, leaf, the columns of `order` and `carried`. Proofs are far larger than leaves.
    They are made block by block as they are read, and never stored.
    """
    numbered = _numbered(leaves, order)
    hashed = _hashed_blocks(numbered, [], levels).select("tree", "total", "block", F.col(f"level{levels}")[0].alias("top"))
    tops = _exchanged(materialize(hashed, "blocks"), levels).select(F.col("tree").alias("of"), "block", F.col("top").alias("tree_top"), "path")
    tops = materialize(tops, "tops")
    blocks, beside = _hashed_blocks(numbered, carried, levels), broadcast_if_small(tops, most=FANOUT**3)
    same = blocks["tree"].eqNullSafe(beside["of"]) & (blocks["block"] == beside["block"])
    proven = blocks.join(beside, same).select("tree", F.col("tree_top").alias("top"), "path", F.inline(_proven(carried, levels))).select(
        "tree", "top", "leaf", *carried, F.concat("proof", "path").alias("proof"))
    return proven, tops.select(F.col("of").alias("tree"), F.col("tree_top").alias("top")).distinct()


def manifest(docs: DataFrame, carried: tuple[str, ...] = (), levels: int = BLOCK_LEVELS) -> DataFrame:
    """The digest of every document, its source and the dataset, with a proof for each document.

    `docs` has doc_id, source, lang, n_chars and text. Every row is a leaf, so repeated rows count
    each; rows with equal or null doc_id stand in the order of their digests, null first.
    Documents without source form a source of their own, which comes first. Columns named in
    `carried` are handed on (not `tree`, `number`, `leaf` or `proof`); others are not read.

    Returns doc_id, source, leaf, subroot (the source's digest), root (the same on all rows),
    proof (for each level, the digests before and after the own one) and the carried columns. `folded(leaf, proof)`
    gives the root again, and another one if the document has changed. No documents give no rows.
    """
    leaves = materialize(docs.select(F.col("source").alias("tree"), leaf().alias("leaf"), "doc_id", *carried), "leaves")
    by_source, tops = _trees(leaves, ["doc_id", "leaf"], ["doc_id", *carried], levels)
    sources, _ = _trees(
        tops.select(F.lit(0).alias("tree"), F.col("top").alias("leaf"), F.col("tree").alias("source")), ["source"], ["source"], levels
    )
    sources = sources.select("source", F.col("top").alias("root"), F.col("proof").alias("above"))
    sources = broadcast_if_small(materialize(sources, "sources"), most=FANOUT**3)
    return by_source.join(sources, by_source["tree"].eqNullSafe(sources["source"])).select(
        "doc_id", "source", "leaf", F.col("top").alias("subroot"), "root", F.concat("proof", "above").alias("proof"), *carried)
