"""Secrets in text: keywords first, patterns near their hits, then checksums.

One Aho-Corasick pass finds the keywords that a secret starts with.  A pattern is
tried only where its keyword stands.  Kinds that carry a checksum count only if it
is right, which keeps look-alikes out.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: All kinds, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "age")
BASE_KINDS = KINDS[:3]
SPANS = "array<struct<kind:string,start:int,end:int>>"

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_HEX_DIGITS = 32
#: Every ASCII character but hexadecimal digits becomes a full stop, and those an h.
_HEX_CLASS = bytes(104 if chr(b) in "0123456789abcdef" else 46 if b < 128 else b for b in range(256))


def _crc_is_right(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the thirty before them, in base 62."""
    crc, digits = zlib.crc32(match[1].encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = _BASE62[digit] + digits
    return match[2] == digits


def _bech32_is_right(match: re.Match) -> bool:
    """The remainder of the Bech32 code word is 1."""
    prefix, data = match[0].lower().rsplit("1", 1)
    check = 1
    for value in [*(ord(c) >> 5 for c in prefix), 0, *(ord(c) & 31 for c in prefix), *(_BECH32.index(c) for c in data)]:
        top, check = check >> 25, (check & 0x1FFFFFF) << 5 ^ value
        for i, g in enumerate((0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)):
            check ^= g * (top >> i & 1)
    return check == 1


#: For each kind: its keywords in lower case, its pattern, and what a match must fulfil.
RULES = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 8),
    "access": (("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _crc_is_right),
    "npm": (("npm_",), re.compile("npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _crc_is_right),
    "age": (("age-secret-key-1",), re.compile(f"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}"), _bech32_is_right),
}


@lru_cache(maxsize=1)
def _keywords():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, (words, _, _) in RULES.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, in code points with ``end`` exclusive, by start and then kind.

    Within a kind, spans are leftmost and do not overlap; a match that fails its
    check still uses up its characters.
    """
    if not text:
        return []
    raw, spans, past = text.encode("utf-8", "surrogatepass"), [], dict.fromkeys(RULES, 0)
    folded = raw.lower().decode("utf-8", "surrogatepass")  # bytes fold ASCII letters only, so positions stay
    for last, (kind, length) in _keywords().iter(folded):
        start = last - length + 1
        if start >= past[kind]:
            _, pattern, valid = RULES[kind]
            if match := pattern.match(text, start):
                past[kind] = match.end()
                if valid(match):
                    spans.append((kind, start, match.end()))
    # No keyword starts a hexadecimal run, so runs are searched for in the text's character classes.
    classes, end = raw.translate(_HEX_CLASS), 0
    while (start := classes.find(b"h" * _HEX_DIGITS, end)) >= 0:
        end = start + _HEX_DIGITS
        while classes[end:end + 1] == b"h":
            end += 1
        before = start if text.isascii() else len(raw[:start].decode("utf-8", "surrogatepass"))
        spans.append(("hex", before, before + end - start))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each stretch of secrets replaced by ``[kind]``, named by the first of overlapping spans."""
    if not spans:
        return text
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        texts = batch.column("text").to_pylist()
        found = [secret_spans(t) for t in texts]
        at = batch.schema.get_field_index("text")
        cleaned = pa.array([redact(t, s) for t, s in zip(texts, found)], batch.schema.field(at).type) if any(found) else batch.column(at)
        spans = pa.array([[{"kind": k, "start": i, "end": j} for k, i, j in s] for s in found], kind)
        yield pa.RecordBatch.from_arrays([cleaned if i == at else c for i, c in enumerate(batch.columns)] + [spans], [*batch.schema.names, "secrets"])


def without_secrets(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with secrets in ``text`` replaced by their kind, and ``secrets``, their spans in the text as it was.

    Null and empty texts have no secrets and stay as they are.  An existing column
    named ``secrets`` is replaced; all others pass unchanged.
    """
    docs = docs.drop("secrets")
    return docs.mapInArrow(_scanned, docs.select("*", F.lit(None).cast(SPANS).alias("secrets")).schema)
