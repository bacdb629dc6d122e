"""Lines that repeat across documents, exactly or with small edits.

Lines are compared in lower case, by their letters and digits.  Each line has a MinHash
of its overlapping character grams, cut into keys of a few registers; lines that agree
in a key are candidates.  Candidates are linked if their edit similarity is high enough,
and of each connected group the first occurrence stays.

A SimHash is no help here: one changed word in ten flips an eighth of its bits, so blocks
that such lines surely share would be a few bits wide, and any two lines would share some.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import MARK, blocks, byte_sums, mix, powers, span_hashes, word_spans
from tidewater.llm.components import components
from tidewater.llm.tables import saved

#: Registers that make up a key.
ROWS = 4
#: Bytes of a gram, keys of a line by such grams, and the fewest and most bytes of the lines that have them.  An edit
#: spoils too many long grams of a short line, and long lines share short grams by chance.  Lines in both ranges have
#: both kinds of keys, so similar lines always have a kind in common.
GRAMS = ((3, 32, 1, 48), (6, 16, 32, 1 << 40))
SIMILAR = 0.9
#: Most lines of a group of candidates that one task compares with each other.
GROUP_LINES = 2000
#: Letters from which on two texts are first read side by side.
LONG = 1000
#: Pairs whose letters are counted at a time.
PAIRS = 1 << 15

#: How many letters to pass over in both texts together, and in each, to find where they go on alike.
_SKIPS = sorted((x + y, x, y) for x in range(13) for y in range(13) if x + y)

_MARKS = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPACED = {b: " " for b in range(128) if MARK[b]}

_EMPTY = np.uint32(0xFFFFFFFF)
#: For each register, all registers in an order of its own.
_LENDERS = {n: np.argsort(np.random.default_rng(n).random((n * ROWS, n * ROWS)), axis=1) for _, n, _, _ in GRAMS}


def gram_keys(letters: np.ndarray, lengths: np.ndarray, width: int, count: int) -> np.ndarray:
    """``count`` integers for each line; ``letters`` holds the bytes of all lines, ``lengths`` how many each has.

    Each gram falls into one register, which keeps the smallest hash.  An empty register
    is lent the value of the first filled one in its order.
    """
    size = count * ROWS
    padded = np.concatenate((letters, np.zeros(8, np.uint8)))
    grams = np.ndarray(len(letters), np.uint64, padded, strides=(1,)) & np.uint64((1 << 8 * width) - 1)
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(letters))
    # A line shorter than a gram is one gram, without what follows it.
    short = np.flatnonzero(np.repeat(lengths < width, lengths))
    grams[short] &= (np.uint64(1) << (8 * left[short]).astype(np.uint64)) - np.uint64(1)
    whole = left >= width
    whole[(ends - lengths)[lengths > 0]] = True
    hashes = mix(grams[whole] + np.uint64(width << 56))
    first = np.repeat(np.arange(len(lengths)) * size, np.where(lengths < width, np.minimum(lengths, 1), lengths - width + 1))
    register = ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
    least = np.full(len(lengths) * size, _EMPTY)
    np.minimum.at(least, first + register, hashes.astype(np.uint32))
    least = least.reshape(-1, size)
    filled = least.copy()
    row, column = np.nonzero(least == _EMPTY)
    for k in range(size):
        if not len(row):
            break
        lent = least[row, _LENDERS[count][column, k]]
        filled[row, column] = lent
        row, column = row[lent == _EMPTY], column[lent == _EMPTY]
    keys = np.zeros((len(lengths), count), np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + filled[:, k::ROWS] + np.uint64(1))
    return keys.astype(np.uint32).view(np.int32)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, row, number, key, *_ in _line_hashes(batch.column("text")):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row + at)), pa.array(number.astype(np.int32)), pa.array(key)], ["doc_id", "line_no", "line"])


def _line_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, number and hash of each line with a letter or digit, how many bytes such letters have, and these bytes; by blocks that begin at a row."""
    for at, data, offsets in blocks(pc.utf8_lower(texts.cast(pa.string())), 1 << 20):
        start, end, row = word_spans(data, offsets, MARK[data])
        if not len(start):
            continue
        breaks = np.concatenate(([0], np.cumsum(data == 10)))
        number = breaks[start] - breaks[offsets[row]]
        first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
        counts = np.diff(np.append(first, len(start)))
        words = span_hashes(byte_sums(data), start, end)
        up, down = powers(1 << max(21, len(words).bit_length()))
        key = mix(np.add.reduceat(words * up[:len(words)], first) * down[first] + counts.astype(np.uint64))
        yield at, row[first], number[first], key.view(np.int64), np.add.reduceat(end - start, first), data[~MARK[data]]


def _dealt_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of all lines by the part that they fall into, packed: 32 bits of each key, and the hash of its line."""
    for batch in batches:
        values, lines = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, _, key, lengths, letters in _line_hashes(batch.column("text")):
            # Equal lines have equal keys, so one of them in a block is enough.
            once = np.zeros(len(key), bool)
            once[np.unique(key, return_index=True)[1]] = True
            for kind, (width, count, low, high) in enumerate(GRAMS):
                own = once & (lengths >= low) & (lengths <= high)
                keys = gram_keys(letters[np.repeat(own, lengths)], lengths[own], width, count).view(np.uint32)
                place = np.arange(count, dtype=np.uint64) + np.uint64(kind << 16)
                values.append(mix((place << np.uint64(32)) + keys).ravel())
                lines.append(np.repeat(key[own], count))
        value, line = np.concatenate(values), np.concatenate(lines)
        part = (value >> np.uint64(52)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        parts, first = np.unique(part[order], return_index=True)
        ends = np.append(first, len(order))
        packed = [pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(x[order])]) for x in (value.astype(np.uint32), line)]
        yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *packed], ["part", "values", "lines"])


def _met_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different lines that agree in a key, each with the smallest of them; rows come by ``part``."""
    def met(rows: pa.Table) -> pa.RecordBatch:
        joined = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
        value, line = joined("values", np.uint32), joined("lines", np.int64)
        value = value + (np.repeat(rows["part"].to_numpy(), pc.binary_length(rows["values"]).to_numpy() // 4).astype(np.uint64) << np.uint64(32))
        order = np.argsort(value)
        value, line = value[order], line[order]
        shared = np.zeros(len(value), bool)
        shared[1:] = value[1:] == value[:-1]
        shared[:-1] |= shared[1:]
        value, line = value[shared], line[shared]
        first = np.flatnonzero(np.diff(value, prepend=~value[:1]) != 0)
        least, most = (f.reduceat(line, first) if len(first) else line for f in (np.minimum, np.maximum))
        sizes = np.diff(np.append(first, len(value)))
        found = np.unique(np.stack((np.repeat(least, sizes), line), axis=1)[np.repeat(least < most, sizes)], axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["component", "line"])

    yield from _whole(batches, ["part"], met)


def _whole(batches: Iterator[pa.RecordBatch], by: list[str], result: Callable[[pa.Table], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``result`` of all rows in turn, where rows that are equal in ``by`` follow each other and stay together."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        if len(rows):
            last = int(np.flatnonzero(_changes(rows, by))[-1])
            if last:
                yield result(rows[:last])
            rest = rows[last:]
    if rest is not None:
        yield result(rest)


def _changes(rows: pa.Table, by: list[str]) -> np.ndarray:
    """Whether each row differs from the one before it in ``by``."""
    first = np.arange(len(rows)) == 0
    for name in by:
        value = rows[name].to_numpy()
        first[1:] |= value[1:] != value[:-1]
    return first


def normalised(line: str) -> str:
    """Lower-case letters and digits of ``line``, one space between words."""
    line = line.lower()
    if line.isascii():
        return " ".join(line.translate(_SPACED).split())
    return _MARKS.sub(" ", line).strip()


def _common(a: str, b: str) -> int:
    """The length of the beginning that two texts share, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


def _aligned(a: str, b: str, lost: float) -> bool:
    """Whether reading both texts side by side shows that all but ``lost`` letters of them are a common subsequence; False leaves it open."""
    i = j = 0
    while True:
        # Most stretches between two edits are short, so steps double before they are halved.
        step = 16
        while (part := a[i:i + step]) == b[j:j + step] and part:
            i, j, step = i + step, j + step, 2 * step
        i, j = min(i, len(a)), min(j, len(b))
        same = _common(a[i:i + step], b[j:j + step])
        i, j = i + same, j + same
        if i == len(a) or j == len(b):
            return len(a) - i + len(b) - j <= lost
        for skipped, x, y in _SKIPS:
            if skipped > lost:
                return False
            if a[i + x:i + x + 6] == b[j + y:j + y + 6]:
                break
        else:
            return False
        i, j, lost = i + x, j + y, lost - skipped


def similar(a: str, b: str, least: float = SIMILAR) -> bool:
    """Whether twice the longest common subsequence is at least ``least`` of both lengths together."""
    total = len(a) + len(b)
    if 2 * min(len(a), len(b)) < least * total:
        return False
    i = _common(a, b)
    a, b = a[i:], b[i:]
    j = _common(a[::-1], b[::-1])
    a, b = a[:len(a) - j], b[:len(b) - j]
    # Long texts take much longer letter by letter, so they are read side by side first.
    if len(a) > LONG and _aligned(a, b, (1 - least) * total - 1e-6):
        return True
    return _share(a, b, ceil(least * total / 2) - i - j)


def _places(a: str, b: str) -> dict[str, int]:
    """For each letter of both texts, a number whose bits mark its places in ``a``."""
    both = sorted(set(a) & set(b))
    codes, wanted = (np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in (a, "".join(both)))
    places, step = {}, 1 + (1 << 20) // (len(a) + 1)
    for at in range(0, len(both), step):
        marks = np.packbits(codes == wanted[at:at + step, None], axis=1, bitorder="little")
        places |= {c: int.from_bytes(row.tobytes(), "little") for c, row in zip(both[at:at + step], marks)}
    return places


def _share(a: str, b: str, least: int) -> bool:
    """Whether the longest common subsequence of two texts has at least ``least`` letters."""
    place = _places(a, b).get
    # Each zero bit of the state marks a place where the common subsequence grows by one.
    full = (1 << len(a)) - 1
    state = full
    for at in range(0, len(b), 64):
        part = b[at:at + 64]
        for marks in map(place, part, repeat(0)):
            met = state & marks
            state = state + met | state - met
        state &= full
        # A subsequence that is long enough leaves out few letters of either text, so it has most of what was read of ``b`` in as much of ``a`` and a little more.
        read = at + len(part)
        reach = min(len(a), read + len(a) - least)
        if reach - (state & (1 << reach) - 1).bit_count() < read + least - len(b):
            return False
    return len(a) - state.bit_count() >= least


def links(places: np.ndarray, keys: np.ndarray, lines: list[str], least: float = SIMILAR) -> list[tuple[int, int]]:
    """Pairs of keys whose lines are similar, as many as connect all that similar pairs of one place connect.

    Rows of a place follow each other.  A key that stands in several places has the same line in each.
    """
    keys, first, row = np.unique(keys, return_index=True, return_inverse=True)
    texts = [normalised(lines[i]) for i in first.tolist()]
    letters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32) % 64
    sizes = np.array([len(t) for t in texts])
    counts = np.bincount(np.repeat(np.arange(len(texts)) * 64, sizes) + letters, minlength=64 * len(texts)).reshape(-1, 64).astype(np.int32)
    start = np.maximum.accumulate(np.where(np.diff(places, prepend=places[0] - 1) != 0, np.arange(len(places)), 0))
    before = np.arange(len(places)) - start
    upto = np.concatenate(([0], np.cumsum(before)))
    group = list(range(len(texts)))

    def top(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    found, tried = [], set()
    at = 0
    while at < len(places):
        to = max(at + 1, int(np.searchsorted(upto, upto[at] + PAIRS, "right")) - 1)
        right = np.repeat(np.arange(at, to), before[at:to])
        left = row[start[right] + np.arange(upto[at], upto[to]) - upto[right]]
        right, at = row[right], to
        # Letters that one text has more of than the other are in no common subsequence.
        most = (1 - least) * (sizes[left] + sizes[right]) + 1e-6
        near = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= most)
        apart = np.abs(counts[left[near]] - counts[right[near]]).sum(axis=1)
        # The likeliest pairs come first, for they spare the others of their groups.
        near = near[np.argsort(apart / most[near], kind="stable")[:np.count_nonzero(apart <= most[near])]]
        for pair in zip(left[near].tolist(), right[near].tolist()):
            if pair not in tried and (a := top(pair[0])) != (b := top(pair[1])):
                tried.add(pair)
                if similar(texts[pair[0]], texts[pair[1]], least):
                    found.append((int(keys[pair[0]]), int(keys[pair[1]])))
                    group[a] = b
    return found


def _linked(least: float):
    place = ["component", "i", "j"]

    def linked(rows: pa.Table) -> pa.RecordBatch:
        found = links(np.cumsum(_changes(rows, place)), rows["line"].to_numpy(), rows["text"].to_pylist(), least)
        return pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    return lambda batches: _whole(batches, place, linked)


def repeated_lines(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``(doc_id, dropped)``: for each document with lines that occur earlier, their numbers from 0.

    The first occurrence of a group is that of the smallest ``doc_id`` and line number.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    lines = saved(docs.mapInArrow(_lines, "doc_id long, line_no int, line long"), "lines")
    # Lines that agree in a key are compared with all that have the same smallest partner, so that a pair which meets in several keys is compared once.
    dealt = docs.mapInArrow(_dealt_keys, "part int, values binary, lines binary").repartition("part").sortWithinPartitions("part")
    groups = saved(dealt.mapInArrow(_met_lines, "component long, line long").distinct(), "candidates")

    # One occurrence of each candidate line is read again for its text, and sent to each task that compares it.
    tiles = groups.groupBy("component").agg(F.ceil(F.count("*") / (GROUP_LINES / 2)).alias("tiles"))
    tiles = tiles.withColumn("tiles", F.when(F.col("tiles") <= 2, 1).otherwise(F.col("tiles")))
    places = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at"))
    shown = places.join(groups.join(tiles, "component"), "line")
    wanted = shown.groupBy("at.doc_id").agg(F.collect_list(F.struct("line", "component", "tiles", "at.line_no")).alias("wanted"))
    # The text is split once, as the one value of an array, and only the lines wanted leave it.
    texts = docs.join(wanted, "doc_id").select(F.expr("""inline(transform(array(split(text, '\\n')),
        lines -> transform(wanted, w -> struct(w.line, w.component, w.tiles, get(lines, w.line_no) AS text)))[0])"""))
    own = F.pmod(F.xxhash64("line"), F.col("tiles"))
    placed = texts.select("line", "component", "text", "tiles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")).where("tiles = 1 or own <> other")
    placed = placed.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "line", "text")
    compared = placed.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    same = components(saved(compared.mapInArrow(_linked(least), "a long, b long"), "links")).select(F.col("node").alias("line"), "component")

    # Only lines that occur again, as they are or edited, take part in what follows.
    counted = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at"), F.count("*").alias("times"))
    again = counted.join(same, "line", "left").where("times > 1 or component is not null").select("line", F.coalesce("component", "line").alias("component"), "at")
    first = again.groupBy("component").agg(F.min("at").alias("first"))
    repeats = lines.join(again.join(first, "component").select("line", "first"), "line").where("struct(doc_id, line_no) <> first")
    return repeats.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))


def without_repeated_lines(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """All columns of ``docs`` with repeated lines removed from ``text``, and ``dropped``, the numbers of those lines from 0.

    Every document stays, with an empty text if all its lines were repeats.  Lines
    without a letter or digit stay.  Null texts and rows without a ``doc_id`` pass
    unchanged; rows that repeat a ``doc_id`` count as one document.  An existing column
    named ``dropped`` is replaced.
    """
    docs = docs.drop("dropped")
    joined = docs.join(repeated_lines(docs, least), "doc_id", "left")
    # The text is split once, as the one value of an array.
    kept = F.expr("""transform(array(split(text, '\\n')),
                     lines -> array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> get(lines, i)), '\\n'))[0]""")
    text = F.when(F.col("dropped").isNull() | F.col("text").isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias("text") if c == "text" else c for c in docs.columns], F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))
