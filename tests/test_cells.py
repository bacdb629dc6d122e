"""Cell store jobs against a plain Python replay of the mutations."""

from collections import defaultdict

from tests.oracle import assert_same, duck_rows, norm, spark_rows
from tidewater.plans import cells


def replay(folder):
    ops = duck_rows(folder, "SELECT rowkey, family, qualifier, version, value, op, seq FROM cell_ops ORDER BY seq")
    live = defaultdict(dict)
    for rk, fam, q, ver, val, op, _ in ops:
        cell = live[(rk, fam, q)]
        if op == "Put":
            cell[ver] = val
        elif op == "Delete" and cell:
            del cell[max(cell)]
    return live


def test_mutations_apply(spark, folder):
    want = [(*k, v, val) for k, c in replay(folder).items() for v, val in c.items()]
    assert_same(spark_rows(cells.cell_mutations_apply(spark, folder)), want)


def test_versions_top3(spark, folder):
    want = []
    for k, c in replay(folder).items():
        for rank, v in enumerate(sorted(c, reverse=True)[:3], 1):
            want.append((*k, v, c[v], rank))
    assert_same(spark_rows(cells.cell_versions_top3(spark, folder)), want)


def newest(folder):
    out = defaultdict(dict)
    for (rk, fam, q), c in replay(folder).items():
        if c:
            out[rk][(fam, q)] = c[max(c)]
    return out


def test_wide_row_scan(spark, folder):
    want = []
    for rk, cellmap in newest(folder).items():
        row = [rk]
        for fam, quals in cells.FAMILIES.items():
            if any(f == fam for f, _ in cellmap):
                row.append(tuple(cellmap.get((fam, q)) for q in quals))
            else:
                row.append(None)
        want.append(tuple(row))
    assert_same(spark_rows(cells.wide_row_scan(spark, folder)), want)


def test_multi_get(spark, folder):
    keys = {r[0].strip() for r in duck_rows(folder, """
        SELECT user_id FROM profile_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM profile_snapshots)""")}
    keys.discard("")
    nw = newest(folder)
    want = [(k, norm({f"{f}:{q}": v for (f, q), v in nw.get(k, {}).items()})) for k in keys]
    assert_same(spark_rows(cells.cell_multi_get(spark, folder)), want)


def test_delete_removes_newest_live_version(spark):
    from tidewater.operators.cells import apply_cell_mutations

    ops = spark.createDataFrame([
        ("r", "f", "q", 5, "a", "Put", 1), ("r", "f", "q", 9, "b", "Put", 2), ("r", "f", "q", 3, "c", "Put", 3),
        ("r", "f", "q", 1, None, "Delete", 4), ("r", "f", "q", 5, "d", "Put", 5),
        ("s", "f", "q", 1, None, "Delete", 1), ("s", "f", "q", 2, "", "Put", 2),
    ], "rowkey string, family string, qualifier string, version long, value string, op string, seq long")
    got = sorted(tuple(r) for r in apply_cell_mutations(ops).collect())
    assert got == [("r", "f", "q", 3, "c"), ("r", "f", "q", 5, "d"), ("s", "f", "q", 2, "")]
