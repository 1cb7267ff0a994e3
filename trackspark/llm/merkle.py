"""A Merkle manifest of a dataset: one digest for all rows, and for every row the proof that it belongs there.

Leaves are ordered by group and key. Each group (such as a source) is a tree of its own, whose root is a leaf of the
tree over all groups. Trees are cut into blocks of ``fanout ** block_levels`` leaves, which one task hashes.

The levels above the blocks come from a butterfly exchange. In round r, every block swaps the root of its own subtree
of ``fanout ** r`` blocks with one block of each sibling subtree, namely that with the same place inside. All of them
then hash the same parent. This repeats hashes of ancestors, but each block collects the upper part of its proofs on
the way up, in messages of at most ``fanout`` digests, and nothing has to travel down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackspark.llm.sized import broadcast_if_small
from trackspark.session import work_dir

DIGEST = 64  # characters of a hexadecimal SHA-256 digest


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the values: ``-`` for null, otherwise the UTF-8 size, a colon and the value."""
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    proof = F.col(proof) if isinstance(proof, str) else proof

    def step(node: Column, level: Column) -> Column:
        return F.sha2(F.concat(proof[2 * level], node, proof[2 * level + 1]), 256)

    levels = F.when(F.size(proof) > 0, F.sequence(F.lit(0), (F.size(proof) / 2).cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(levels, F.col(leaf) if isinstance(leaf, str) else leaf, step)


def _rank(table: DataFrame, by: list[str], path: str) -> DataFrame:
    """``table`` with each row's rank (from 0) in the order ``by``, sorted and numbered by many tasks."""
    spark = table.sparkSession
    table.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    sizes = rows.groupBy("part").count()  # one row for each partition of the sort
    starts = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("start"))
    return rows.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "start", "at")


def _levels(nodes: list[str], fanout: int, count: int) -> list[str]:
    """The digests of each of ``count`` levels end to end, from the leaves up, and then that of the top."""
    levels = ["".join(nodes)]
    for _ in range(count):
        last, width = levels[-1], fanout * DIGEST
        levels.append("".join(hashlib.sha256(last[i : i + width].encode()).hexdigest() for i in range(0, len(last), width)))
    return levels


def _joined(messages: Column) -> Column:
    return F.array_join(F.transform(messages, lambda x: x["node"]), "")


def _exchange(states: DataFrame, fanout: int, path: str) -> DataFrame:
    """Carry every node of ``states`` (tree, place, total, node, proof) up to the root of its tree.

    A tree has ``total`` nodes, at places from 0. ``proof`` grows by two texts a level: the siblings before and after.
    """
    spark = states.sparkSession
    most = states.agg(F.max("total")).first()[0] or 0
    width, turn = 1, 0
    while width < most:
        subtree, inside = F.floor(F.col("place") / width), F.col("place") % width
        # The last subtree may lack members. Those that it has then answer for the missing ones, too.
        members = F.least(F.lit(width), F.col("total") - subtree * width)
        to = F.explode(F.sequence(inside, F.lit(width - 1).cast("long"), members))
        sent = states.where(F.col("total") > width).select("*", subtree.alias("subtree"), inside.alias("inside"), to.alias("to"))
        message = F.struct((F.col("subtree") % fanout).alias("digit"), "node", (F.col("to") == F.col("inside")).alias("own"), "place", F.when(F.col("to") == F.col("inside"), F.col("proof")).alias("proof"))
        met = sent.groupBy("tree", "total", F.floor(F.col("subtree") / fanout).alias("parent"), "to").agg(F.array_sort(F.collect_list(message)).alias("all"))
        met = met.select("tree", "total", "all", F.sha2(_joined(F.col("all")), 256).alias("node"), F.explode(F.filter("all", lambda x: x["own"])).alias("me"))
        sides = [_joined(F.filter("all", lambda x: x["digit"] < F.col("me.digit"))), _joined(F.filter("all", lambda x: x["digit"] > F.col("me.digit")))]
        risen = met.select("tree", F.col("me.place").alias("place"), "total", "node", F.concat("me.proof", F.array(*sides)).alias("proof"))
        risen.unionByName(states.where(F.col("total") <= width)).write.parquet(f"{path}-{turn}")
        states, width, turn = spark.read.parquet(f"{path}-{turn}"), width * fanout, turn + 1
    return states


def build_manifest(leaves: DataFrame, group: str, key: str, fanout: int = 16, block_levels: int = 3) -> DataFrame:
    """Add subroot (of the row's group), root and proof to ``leaves``, which has ``group``, ``key`` and leaf, a digest.

    Leaves ascend by ``key`` within a group and groups by ``group``, nulls first. While a level has several nodes, each
    run of ``fanout`` of them (the last may be shorter) is hashed into one. ``proof`` has two texts for each level up to
    the root: the digests of the run before the row's own node and those after it. Further columns stay as they are,
    but may not bear the names of the new ones. Rows with equal keys are ordered by leaf. An empty table gives no rows.
    """
    spark, path, block_size = leaves.sparkSession, work_dir(leaves.sparkSession, "merkle"), fanout**block_levels
    names = leaves.columns
    # The operator's own columns must not clash with those of the table.
    row = F.struct(*names).alias("row")
    leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col("leaf").alias("leaf"), row).write.parquet(f"{path}/leaves")
    ranked = _rank(spark.read.parquet(f"{path}/leaves"), ["group", "key", "leaf"], f"{path}/sorted")
    groups = ranked.groupBy("group").agg(F.min("rank").alias("first"), F.count("*").alias("total"))
    groups.write.parquet(f"{path}/groups")
    trees = _rank(spark.read.parquet(f"{path}/groups"), ["first"], f"{path}/trees").withColumnRenamed("rank", "tree")
    placed = ranked.join(broadcast_if_small(trees.withColumnRenamed("group", "own")), F.col("group").eqNullSafe(F.col("own")))
    place = F.col("rank") - F.col("first")
    placed = placed.select("tree", F.floor(place / block_size).alias("block"), place.alias("place"), "total", "leaf", "row")

    def depth(total: int) -> int:
        """Levels that a block hashes: all of a small tree's."""
        levels = 0
        while levels < block_levels and total > fanout**levels:
            levels += 1
        return levels

    def hash_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        total = block["total"][0].as_py()
        root = _levels(block["leaf"].to_pylist(), fanout, depth(total))[-1]
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "total": pa.array([-(-total // block_size)]), "node": [root]})

    blocks = placed.select("tree", "block", "place", "total", "leaf").groupBy("tree", "block").applyInArrow(hash_block, "tree long, place long, total long, node string")
    blocks.withColumn("proof", F.array().cast("array<string>")).write.parquet(f"{path}/blocks")
    blocks = _exchange(spark.read.parquet(f"{path}/blocks"), fanout, f"{path}/blocks")
    tops = blocks.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "node", F.array().cast("array<string>").alias("proof"))
    tops = _exchange(tops.withColumn("total", F.lit(trees.count())), fanout, f"{path}/tops")
    tops = tops.select(F.col("place").alias("tree"), F.col("node").alias("root"), F.col("proof").alias("above"))
    upper = blocks.join(broadcast_if_small(tops, 10_000), "tree").select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "root", F.concat("proof", "above").alias("above"))

    def prove(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = _levels(block["leaf"].to_pylist(), fanout, depth(block["total"][0].as_py()))[:-1]
        above, run = upper["above"][0].as_py(), fanout * DIGEST
        proofs = []
        for at in range(len(block)):
            proof = []
            for nodes in levels:
                own = at * DIGEST
                first = own - own % run
                proof += [nodes[first:own], nodes[own + DIGEST : first + run]]
                at //= fanout
            proofs.append(proof + above)
        same = pa.array([0] * len(block))
        return pa.table({"row": block["row"], "subroot": pc.take(upper["subroot"], same), "root": pc.take(upper["root"], same), "proof": pa.array(proofs, pa.list_(pa.string()))})

    row_type = placed.schema["row"].dataType.simpleString()
    proved = placed.groupBy("tree", "block").cogroup(upper.groupBy("tree", "block")).applyInArrow(prove, f"row {row_type}, subroot string, root string, proof array<string>")
    return proved.select(*(F.col("row").getField(x).alias(x) for x in names), "subroot", "root", "proof")
