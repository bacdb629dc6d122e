"""What conversations share: a tree of their common beginnings, for rebuilt conversations.

A rebuilt conversation starts with turns of another one and goes on with its own.  Its
text is never put together.  A run of turns has a fingerprint, the sum of each turn's
hash times a power of a fixed base; fingerprints of runs combine to that of the runs one
after the other.  So those of all beginnings of a rebuilt conversation follow from the
running fingerprints of the two conversations it is made of.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved
from tidewater.operators.scan import bucket_of, cut_points, default_buckets, prefix_scan, prepare, running_count, running_sum

#: Fingerprints are numbers modulo this prime, two for each run of turns, with a base for each.
PRIME = (1 << 61) - 1
BASES = {"x": 0x1234567890ABCDEF % PRIME, "y": 0x0FEDCBA987654321 % PRIME}
NODE = ["depth", "x", "y"]


def _times(a: Column, b: Column) -> Column:
    return (a.cast("decimal(19,0)") * b.cast("decimal(19,0)") % F.lit(PRIME).cast("decimal(19,0)")).cast("long")


def _modulo(a: Column) -> Column:
    return F.pmod(a, F.lit(PRIME).cast("decimal(19,0)")).cast("long")


def _table(values: Iterator[int]) -> Column:
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})")


def _power(base: int, exponent: Column, place: int = 0) -> Column:
    """``base`` to the power of ``exponent``, by looking up each of its five bytes; higher ones cost nothing while they are 0."""
    table = _table(pow(base, i << 8 * place, PRIME) for i in range(256))
    found = F.element_at(table, (F.shiftright(exponent, 8 * place).bitwiseAND(255) + 1).cast("int"))
    if place == 4:
        return found
    return F.when(exponent < 1 << 8 * (place + 1), found).otherwise(_times(found, _power(base, exponent, place + 1)))


def _running(conversations: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation, two hashes of it, and the fingerprints ``x`` and ``y`` up to it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.expr("coalesce(turn, -9223372036854775808)").cast("long").alias("turn"),
        F.length(text).alias("chars"), F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256).alias("hash"))
    turns = turns.select("conv_id", "turn", "chars", *[F.conv(F.substring("hash", at, 15), 16, 10).cast("long").alias(f"turn_{k}") for k, at in zip(BASES, (1, 16))])
    staged, by = prepare(turns, ["conv_id"], ["turn", "turn_x", "turn_y"])
    placed = prefix_scan(staged, by, {"place": running_count()})
    placed = placed.withColumns({f"term_{k}": _times(F.col(f"turn_{k}"), _power(base, F.col("place"))) for k, base in BASES.items()})
    summed = prefix_scan(placed, replace(by, order=("place",)), {k: running_sum(F.col(f"term_{k}").cast("decimal(19,0)")) for k in BASES})
    return summed.select("conv_id", "place", "chars", "turn_x", "turn_y", *[_modulo(F.col(k)).alias(k) for k in BASES])


def _beginnings(turns: DataFrame, base: str, head: str, longest: int) -> DataFrame:
    """Every beginning of every rebuilt conversation: ``depth``, fingerprints, its last turn, and whether it is the ``whole``."""
    first = turns.where(F.col("place") <= longest).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "chars", "turn_x", "turn_y", "x", "y"))).alias("turns"))
    own = turns.withColumn("head", F.expr(head)).groupBy("conv_id", "head").agg(
        F.max("place").alias("n"), *[F.coalesce(F.max(F.when(F.col("place") == F.col("head"), F.col(k))), F.lit(0)).alias(f"own_{k}") for k in BASES])
    plans = own.withColumn("base", F.expr(base)).join(first.withColumnRenamed("conv_id", "base"), "base", "left")
    plans = plans.withColumn("turns", F.expr("slice(coalesce(turns, array()), 1, int(head))")).withColumn("taken", F.size("turns"))
    plans = plans.withColumn("size", F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))) \
        .withColumns({f"head_{k}": F.expr(f"if(taken = 0, 0, turns[taken - 1].{k})") for k in BASES})
    # Written, so that a join with a very long conversation can be split.
    plans = saved(plans, "rebuilt-conversations")
    columns = ["conv_id", "depth", "chars", "turn_x", "turn_y", "x", "y", (F.col("depth") == F.col("size")).alias("whole")]
    nothing = [F.lit(0).cast(kind).alias(c) for c, kind in (("depth", "long"), ("chars", "int"), ("turn_x", "long"), ("turn_y", "long"), ("x", "long"), ("y", "long"))]
    roots = plans.select("conv_id", "size", *nothing).select(columns)
    heads = plans.select("conv_id", "size", F.inline("turns")).withColumnRenamed("place", "depth").select(columns)
    moved = {k: F.element_at(_table(pow(b, -i, PRIME) for i in range(longest + 1)), (F.col("head") - F.col("taken") + 1).cast("int")) for k, b in BASES.items()}
    rest = turns.join(plans.drop("turns", "n"), "conv_id").where("place > head").withColumn("depth", F.expr("place - head + taken"))
    rest = rest.withColumns({k: _modulo(F.col(f"head_{k}").cast("decimal(19,0)") + _times(_modulo(F.expr(f"cast({k} as decimal(19,0)) - own_{k}")), moved[k])) for k in BASES})
    return roots.unionByName(heads).unionByName(rest.select(columns))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which arrive as sorted chunks, node after node."""
    node, found = None, None
    for batch in batches:
        done = []
        for row in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])):
            if row[:3] != node:
                if found:
                    done.append((*node, found.hexdigest()))
                node, found = row[:3], hashlib.sha256(row[3].encode())
            else:
                found.update(b"," + row[3].encode())
        yield pa.record_batch([pa.array([d[i] for d in done], pa.string() if i == 3 else pa.int64()) for i in range(4)], [*NODE, "ends_sha256"])
    if found:
        yield pa.record_batch([[v] for v in (*node, found.hexdigest())], [*NODE, "ends_sha256"])


def _ends(beginnings: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node, ascending and joined by commas.

    A node where very many end is sorted in parts, by ranges of ids; one task then hashes the joined parts in a stream.
    """
    ends = beginnings.where("whole").select(*NODE, "conv_id")
    part = bucket_of(F.col("conv_id"), cut_points(ends, "conv_id", default_buckets(ends)))
    chunks = ends.groupBy(*NODE, part.alias("part")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return chunks.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInArrow(_digests, "depth long, x long, y long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, base: str = "conv_id", head: str = "0", longest: int = 0) -> DataFrame:
    """The tree of common beginnings of rebuilt ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``base`` and ``head`` are SQL over ``conv_id``: each conversation is rebuilt as the first
    ``head`` turns (``longest`` at most) of conversation ``base`` - all of them if it has
    fewer, none if it does not exist - and its own turns after its first ``head``.  By
    default conversations stay as they are.

    Returns a row for each distinct beginning, the empty one included.  ``conv_id`` is the
    smallest id of its ``n_convs`` conversations, ``parent_conv_id`` that of the beginning
    one turn shorter.  ``n_children`` counts beginnings one turn longer, ``n_leaves`` the
    last ones under it, itself if it has none.  ``saved_tokens`` is the text, in characters,
    that storing each beginning under it once saves.  ``ends_sha256`` is a digest of the
    conversations that end there.

    Turns stand by ``turn``, null first; those equal in it by a hash of role and text, and a
    repeated row is a further turn.  Null roles and texts count as empty, rows without
    ``conv_id`` are left out, other columns are ignored, and of no rows nothing is returned.
    """
    beginnings = saved(_beginnings(saved(_running(conversations), "turn-fingerprints"), base, head, longest), "beginnings")
    same = F.min(F.struct("turn_x", "turn_y")) == F.max(F.struct("turn_x", "turn_y"))
    # Equal fingerprints with equal last turns leave equal fingerprints of what is before, and so on up to the root.
    nodes = saved(beginnings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"), F.bool_and("whole").alias("is_leaf"), F.max("turn_x").alias("turn_x"), F.max("turn_y").alias("turn_y"),
        F.when(same, True).otherwise(F.raise_error(F.lit("different beginnings have one fingerprint: choose other bases")).cast("boolean")).alias("same")).where("same").drop("same"), "trie-nodes")

    # A node's smallest conversation passes through all nodes above it: give it the node's values there, and sum them over the members of each node.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.col("is_leaf").cast("long").alias("leaves"), F.lit(0).cast("long").alias("children"))
    above = nodes.where("depth > 0").select("conv_id", (F.col("depth") - 1).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("saved", "leaves")], F.lit(1).cast("long").alias("children"))
    given = own.unionByName(above).groupBy("conv_id", "depth").agg(*[F.sum(c).alias(c) for c in ("saved", "leaves", "children")])
    members = beginnings.select("conv_id", *NODE).join(given, ["conv_id", "depth"], "left").fillna(0, ["saved", "leaves", "children"]).withColumn("upwards", -F.col("depth"))
    staged, by = prepare(members, ["conv_id"], ["upwards"])
    summed = prefix_scan(staged, by, {"saved_tokens": running_sum("saved"), "n_leaves": running_sum("leaves")})
    sums = summed.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    before = {k: _modulo(F.col(k).cast("decimal(19,0)") - _times(F.col(f"turn_{k}"), _power(b, F.col("depth")))).alias(f"up_{k}") for k, b in BASES.items()}
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    parents = nodes.where("depth > 0").select(*NODE, *before.values()).join(parents, ["depth", "up_x", "up_y"]).select(*NODE, "parent_conv_id")
    found = sums.join(parents, NODE, "left").join(_ends(beginnings), NODE, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
