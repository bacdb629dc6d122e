import hashlib
import random

from pyspark.sql import functions as F

from tidewater.llm.merkle import digest, folded, manifest


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _root(nodes):
    """Root and, for each leaf, the (left, right) hashes beside it at each level."""
    paths, level = [[] for _ in nodes], [(h, [i]) for i, h in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 3):
            run = level[at:at + 3]
            for j, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(h for h, _ in run[:j]), "".join(h for h, _ in run[j + 1:])))
            above.append((_hash(*[h for h, _ in run]), [i for _, below in run for i in below]))
        level = above
    return level[0][0], paths


def _expected(rows):
    names = sorted({r[1] for r in rows}, key=lambda n: b"" if n is None else b"=" + n.encode())
    groups = {n: sorted((r for r in rows if r[1] == n), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for n in names}
    trees = {n: _root([r[2] for r in group]) for n, group in groups.items()}
    root, tops = _root([trees[n][0] for n in names])
    return sorted((str(r[0]), str(n), r[2], trees[n][0], root, path + top) for n, top in zip(names, tops) for r, path in zip(groups[n], trees[n][1]))


def _check(spark, rows):
    df = spark.createDataFrame(rows, "id long, path string, leaf string")
    got = manifest(df, "leaf", "path", "id").withColumn("again", folded(F.col("row.leaf"), F.col("path"))).collect()
    assert sorted((str(r.row.id), str(r.row.path), r.row.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == _expected(rows)
    assert all(r.again == r.root for r in got)


def test_one_large_group_and_many_small_ones(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice(["a", "a", "a", None, "ä", "", "B"]), _hash(str(i))) for i in range(-5, 3500)]
    _check(spark, rows + [(7, f"only {i}", _hash("x")) for i in range(760)])


def test_odd_rows(spark):
    _check(spark, [(5, "a", "h")])
    _check(spark, [(None, None, "h"), (None, None, "h"), (2, None, "k"), (2, None, "k"), (2, None, "j")])
    assert manifest(spark.createDataFrame([], "id long, path string, leaf string"), "leaf", "path", "id").count() == 0


def test_digest_tells_nulls_and_borders_apart(spark):
    df = spark.createDataFrame([("a", None, "é" * 3), ("", "-", "b"), ("1:a", "", None)], "x string, y string, z string")
    got = [r[0] for r in df.select(digest(F.col("x"), F.col("y"), F.lit(-12), F.col("z"))).collect()]
    assert got == [_hash("1:a-3:-126:ééé"), _hash("0:1:--".replace("--", "-") + "3:-121:b"), _hash("3:1:a0:3:-12-")]


def test_a_changed_row_leads_to_another_root(spark):
    df = spark.createDataFrame([(i, "a", _hash(str(i))) for i in range(10)], "id long, path string, leaf string")
    changed = F.when(F.col("row.id") == 3, F.sha2(F.lit("other"), 256)).otherwise(F.col("row.leaf"))
    got = manifest(df, "leaf", "path", "id").select("row.id", (folded(changed, F.col("path")) == F.col("root")).alias("same")).collect()
    assert sorted(r.id for r in got if not r.same) == [3]
