import hashlib
import random
import zlib
from collections import defaultdict

from tidewater.llm.prefix_trie import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(rows, base, head):
    """The tree, built from whole texts of whole conversations."""
    turns = defaultdict(list)
    for r in rows:
        if r[0] is not None:
            turns[r[0]].append(r)
    turns = {c: [(r[2] or "", r[3] or "") for r in sorted(v, key=lambda r: (r[1] is not None, r[1] or 0))] for c, v in turns.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in turns:
        whole = (*turns.get(base(c), [])[:head(c)], *turns[c][head(c):])
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
            if d:
                children[whole[:d - 1]].add(whole[:d])
        ends[whole].append(c)

    def below(node):
        return [node, *(x for child in children[node] for x in below(child))]

    return sorted((
        min(v), len(node), min(members[node[:-1]]) if node else -1, len(v), len(children[node]), sum(not children[x] for x in below(node)),
        sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, v in list(members.items()))


def _got(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


def _turns(draw, conversations):
    # Chat turns made up for this test, from few words so that beginnings repeat.
    for c in conversations:
        for t in range(draw.randrange(1, 8)):
            yield (c, draw.choice([t, t, t, None]) if t == 0 else t, draw.choice(["user", "user", None]), draw.choice(["a", "a", "bé", "", None]), "x")


def test_plain_and_rebuilt_conversations(spark):
    draw = random.Random(5)
    rows = list(_turns(draw, [i for i in range(60) if i not in (20, 30)])) + [(None, 1, "user", "lost", "x")]
    rows += [(777, t, "user", f"turn {t}", "x") for t in range(290)] + [(778, t, "user", f"turn {t}", "x") for t in range(280)]
    assert _got(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == _expected(rows, lambda c: c, lambda c: 0)
    rebuilt = prefix_tree(spark.createDataFrame(rows, SCHEMA), "conv_id - conv_id % 10", "crc32(cast(cast(conv_id as string) as binary)) % 6", 5)
    assert _got(rebuilt) == _expected(rows, lambda c: c - c % 10, lambda c: zlib.crc32(str(c).encode()) % 6)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", "a", "x")] * 2 + [(2, 0, "user", "a", "x")]
    got = _got(prefix_tree(spark.createDataFrame(rows, SCHEMA)))
    assert got == _expected(rows, lambda c: c, lambda c: 0)
    assert [r[:4] for r in got] == [(1, 0, -1, 2), (1, 1, 1, 2), (1, 2, 1, 1)]
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
