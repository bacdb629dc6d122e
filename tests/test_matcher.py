"""Patterns given as steps, against a search through all choices of rows."""

import random
from itertools import combinations, product

from pyspark.sql import functions as F

from tidewater.operators.matcher import ANY, FIRST, NEXT, Automaton, Step, match_steps


def _can_take(step: Step, j: int, how: str, rows: list, last: int, at: int) -> bool:
    """Whether step ``j`` can take row ``at`` after row ``last``, by what lies between."""
    between = range(last + 1, at)
    return bool(rows[at][1] >> j & 1) and (how == ANY or how == NEXT and not between or how == FIRST and not any(rows[r][1] >> j & 1 for r in between))


def _is_match(steps: list[Step], rows: list, taken: list[tuple[int, int]], within: int | None) -> bool:
    """``taken``: (step, row) in order; ``rows``: (time, conditions that hold, stops that hold)."""
    counts = [sum(i == j for i, _ in taken) for j in range(len(steps))]
    if any(n < s.least or s.most is not None and n > s.most for n, s in zip(counts, steps)):
        return False
    start = rows[taken[0][1]][0]
    reach = [r for r in range(len(rows)) if within is None or rows[r][0] - start < within]
    if taken[-1][1] not in reach or not rows[taken[0][1]][1] >> taken[0][0] & 1:
        return False
    for k, (i, row) in enumerate(taken):
        count = sum(x == i for x, _ in taken[:k + 1])
        following = taken[k + 1] if k + 1 < len(taken) else None

        def extends(r: int) -> bool:
            return (steps[i].most is None or count < steps[i].most) and not any(rows[x][2] >> i & 1 for x in range(row + 1, r + 1)) and _can_take(steps[i], i, steps[i].repeats, rows, row, r)

        if following:
            j, at = following
            if not (extends(at) if i == j else _can_take(steps[j], j, steps[j].follows, rows, row, at)):
                return False
        if steps[i].greedy:
            end = following[1] if following else max(reach)
            if any(extends(r) and following != (i, r) for r in reach if row < r <= end):
                return False
    return True


def _search(steps: list[Step], rows: list, within: int | None) -> list:
    found = []
    for n in range(1, len(rows) + 1):
        for chosen in combinations(range(len(rows)), n):
            for parts in product(range(len(steps)), repeat=n):
                if list(parts) == sorted(parts) and _is_match(steps, rows, taken := list(zip(parts, chosen)), within):
                    found.append(taken)
    return sorted(found)


def _unlinked(taken: tuple) -> list:
    rows = []
    while taken:
        i, row, _, taken = taken
        rows.append((i, row))
    return rows[::-1]


def test_random_patterns_match_as_a_full_search():
    draw, some = random.Random(11), 0
    for _ in range(1500):
        steps = []
        for i in range(draw.randrange(1, 4)):
            least = draw.randrange(0, 3)
            steps.append(Step(str(i), "", least, draw.choice([None, max(1, least), max(1, least) + 1]), draw.random() < 0.4, *draw.choices([NEXT, FIRST, ANY], k=2), stop="" if draw.random() < 0.3 else None))
        within, time, rows = draw.choice([None, 3, 6]), 0, []
        for _ in range(draw.randrange(1, 7)):
            time += draw.randrange(0, 3)
            stops = sum(1 << i for i, s in enumerate(steps) if s.stop is not None and draw.random() < 0.3)
            rows.append((time, draw.randrange(8) & ~stops, stops))
        automaton = Automaton(steps, within)
        got = [m for i, (t, fits, stops) in enumerate(rows) for m in automaton.read(t, i, fits, stops, True)] + automaton.end()
        want = _search(steps, rows, within)
        assert sorted(_unlinked(m) for m in got) == want, (steps, rows, within)
        some += bool(want)
    assert some > 500


def _names(spark, names: list[str], steps: list[Step], **options) -> list[str]:
    df = spark.createDataFrame([("u", 1588298400, i, n) for i, n in enumerate(names)], "user string, ts long, seq long, name string")
    found = match_steps(df, "user", "ts", "seq", steps, **options).collect()
    return sorted("|".join(",".join(names[r] for r in rows) for rows in m["rows"].values()) for m in found)


def test_a_greedy_loop_keeps_rows_that_also_fit_the_next_step(spark):
    def pattern(greedy):
        return [Step("start", "name like 'a%'", 2, 3, greedy), Step("middle", "length(name) = 3", 1, 2)]

    names = ["a1", "a2", "a12", "b11", "b12", "a3"]
    longer = ["a1,a2,a12|b11", "a1,a2,a12|b11,b12", "a2,a12|b11", "a2,a12|b11,b12"]
    assert _names(spark, names, pattern(True)) == longer
    assert _names(spark, names, pattern(False)) == sorted([*longer, "a1,a2|a12", "a1,a2|a12,b11"])


def test_stretches_of_time_find_what_one_task_finds(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["a", "a", "a", None]), draw.choice([None, *[draw.randrange(-500, 2000)] * 40]), i, draw.choice("xyz")) for i in range(1500)]
    df = spark.createDataFrame(rows, "who string, ts long, seq long, kind string")
    steps = [Step("x", "kind = 'x'", 1, 2, follows=FIRST, repeats=FIRST), Step("y", "kind = 'y'", 0, 1), Step("z", "kind = 'z'", follows=FIRST, stop="seq % 7 = 0")]
    plain = match_steps(df, "who", "ts", "seq", steps).where(F.col("end_ms") - F.col("start_ms") < 20)
    assert sorted(map(str, match_steps(df, "who", "ts", "seq", steps, within=20).collect())) == sorted(map(str, plain.collect()))
    assert match_steps(df.limit(0), "who", "ts", "seq", steps).count() == 0
