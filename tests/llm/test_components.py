import random

from tidewater.llm.components import components


def expected(edges):
    root = {n: n for e in edges for n in e}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in edges:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in root}


def test_random_graphs_and_a_path(spark):
    rng = random.Random(3)
    path = [(i, i + 1) for i in range(1000, 1040)]
    edges = path + [(a, b) for a, b in ((rng.randrange(90), rng.randrange(90)) for _ in range(60)) if a != b]
    found = components(spark.createDataFrame(edges + edges[:5] + [(7, 7)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected(edges)
    assert len(found) == len(expected(edges))


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
