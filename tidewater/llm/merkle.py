"""Merkle trees over the rows of a dataset: a digest of each group, one of everything, and a proof for each row.

Rows are ranked within their group; written in base three, a rank says where a row
hangs in the tree.  Blocks of consecutive rows are rolled up by grouping away one digit
after the other, so that each node is a struct that holds its children.  Once a block is
a single struct, it is taken apart again, which emits each row with the siblings on its
way up and needs no join.  The blocks' own nodes are rolled up likewise, until one node is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import saved

#: Children of a node, and digits grouped away within one block, which so holds up to 729 nodes.
FAN, DIGITS = 3, 6
BLOCK = FAN ** DIGITS
#: Rows before a row in its partition take so many bits of Spark's increasing row number; the partition has the others.
ROW_BITS = 33


def digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of the values one after the other: ``-`` for a null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 within ``part_of`` by ``order``, and ``total``, the number of nodes there.

    The nodes are sorted over all tasks, so a group that has most of them is ranked by many
    tasks; only the counts of each group and task are added up in one place.
    """
    wanted = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    by = ["part_of", *order]
    at = F.monotonically_increasing_id()
    placed = saved(nodes.repartitionByRange(wanted, *by).sortWithinPartitions(*by).withColumn("at", at), "sorted-leaves")
    placed = placed.withColumn("task", F.shiftright("at", ROW_BITS))
    every = Window.partitionBy("part_of")
    counts = placed.groupBy("part_of", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    counts = counts.select("part_of", "task", "first", F.sum("n").over(every).alias("total"), (F.sum("n").over(every.orderBy("task")) - F.col("n")).alias("before"))
    return placed.join(counts, ["part_of", "task"]).withColumn("rank", F.col("before") + F.col("at") - F.col("first")).drop("task", "at", "first", "before")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes`` (``part_of``, ``rank``, ``total``, ``hash``, ``leaf``), which holds the nodes below it in ``below``.

    One shuffle brings each block together; grouping away the digits then adds none.
    """
    digits = [f"digit_{i}" for i in range(DIGITS)]
    nodes = nodes.select("part_of", "total", F.expr(f"rank div {BLOCK}").alias("block"), "hash", F.col("leaf").alias("below"),
                         *[F.expr(f"cast(rank div {FAN ** i} % {FAN} as int)").alias(d) for i, d in enumerate(digits)])
    nodes = nodes.repartition("part_of", "block")
    for i, digit in enumerate(digits):
        children = F.array_sort(F.collect_list(F.struct(digit, "hash", "below")))
        nodes = nodes.groupBy("part_of", "total", "block", *digits[i + 1:]).agg(children.alias("below"))
        # A tree ends where one node is left: that node is passed on as it is.
        nodes = nodes.withColumn("hash", F.when(F.col("total") > FAN ** i, F.sha2(F.array_join("below.hash", ""), 256)).otherwise(F.col("below")[0]["hash"]))
    return nodes


def _leaves(blocks: DataFrame) -> DataFrame:
    """The lowest nodes in each of ``blocks``, where ``above`` has the steps from the block to the root.

    Each level down emits the children and puts the hashes ``left`` and ``right`` of a child before those steps.
    """
    def child(node: Column, at: Column) -> Column:
        side = lambda first, n: F.array_join(F.slice("below.hash", first, n), "")
        return F.struct(node["below"].alias("below"), F.struct(side(F.lit(1), at).alias("left"), side(at + 2, F.lit(FAN)).alias("right")).alias("step"))

    for level in reversed(range(DIGITS)):
        blocks = blocks.withColumn("child", F.explode(F.transform("below", child))).withColumn("below", F.col("child.below"))
        # A level above the end of a tree adds no step.
        blocks = blocks.withColumn("above", F.when(F.col("total") > FAN ** level, F.concat(F.array("child.step"), "above")).otherwise(F.col("above")))
    return blocks.select("top", F.col("below").alias("leaf"), F.col("above").alias("path"))


def _tree(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Roll ranked ``nodes`` up to one node for each ``part_of``; also the blocks of each height, lowest first."""
    heights = []
    while True:
        blocks = saved(_rolled_up(nodes), "tree-blocks")
        heights.append(blocks)
        if not blocks.where(F.col("total") > BLOCK).take(1):
            return blocks.select("part_of", "hash"), heights
        nodes = blocks.select("part_of", F.col("block").alias("rank"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"), "hash", F.struct("block").alias("leaf"))


def _paths(heights: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaf`` and ``path`` of every lowest node, where ``tops`` has what is above each tree: ``part_of``, ``above`` and ``top``.

    Going down, each block meets the one row that tells what is above it.
    """
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(heights):
        found = _leaves(blocks.select("part_of", "block", "total", "below").join(above, ["part_of", "block"]).withColumn("top", F.struct("part_of", "top")))
        if blocks is not heights[0]:
            above = found.select("top.part_of", "top.top", F.col("leaf.block").alias("block"), F.col("path").alias("above"))
    return found.select("top.top", "leaf", "path")


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Prove each of ``rows`` by its hash in the column ``leaf``: returns ``row`` (all its columns), ``subroot``, ``root`` and ``path``.

    The leaves of a ``group`` ascend by ``order``; while several nodes remain, each three
    consecutive ones (the last run may be shorter) become the hash of their hashes.  What
    remains is the group's ``subroot``.  Subroots, in bytewise order of their groups, give
    ``root`` in the same way.  ``path`` has the hashes ``left`` and ``right`` of the row's
    node at each level up to the root; :func:`folded` follows it.

    A null group is one of its own and comes first; a null in ``order`` comes first too.
    Rows equal in ``order`` stand by their hash, so repeated rows are leaves side by side.
    Of no rows, nothing is returned.  Columns of any name are fine, for they stay in ``row``;
    leave long texts out of ``rows``, as all columns are shuffled.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("part_of"), F.col(order).alias("by"), F.col(leaf).alias("hash"), F.struct(*rows.columns).alias("leaf"))
    subroots, lower = _tree(_ranked(saved(leaves, "leaves"), ["by", "hash"]))
    groups = subroots.select(F.lit("").alias("part_of"), F.col("part_of").alias("name"), "hash", F.struct(F.col("part_of").alias("name"), "hash").alias("leaf"))
    roots, upper = _tree(_ranked(groups, ["name"]))
    roots = roots.select("part_of", F.array().cast("array<struct<left:string,right:string>>").alias("above"), F.col("hash").alias("top"))
    found = _paths(upper, roots).select(F.col("leaf.name").alias("part_of"), F.col("path").alias("above"), F.struct(F.col("leaf.hash").alias("subroot"), F.col("top").alias("root")).alias("top"))
    return _paths(lower, found).select(F.col("leaf").alias("row"), "top.subroot", "top.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; it equals the dataset's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
