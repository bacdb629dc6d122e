"""Secret spans against patterns run over the whole text.  All credentials here are made up for the test."""

import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm.secret_scan import BASE_KINDS, redact, secret_spans, without_secrets

WHOLE = {
    "assign": (re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}


def base(text):
    found = [(k, m.start(), m.end()) for k, (p, ok) in WHOLE.items() for m in p.finditer(text) if ok(m)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


parts = st.sampled_from(["password", "PassWd", "Secret", "toKen", "api_key", "apikey", "=", ":", " ", '"', "'", "abcd1234", "x", "AKIA", "akia", "ABCD2345", "AKIAAKIA",
                         "0a1b2c3d4e5f6789", "é", "İ", "ſecret", "toKen", "\n", "日本"])


@settings(max_examples=600, deadline=None)
@given(st.lists(parts, max_size=24).map("".join))
def test_base_kinds_equal_a_search_of_the_whole_text(text):
    assert [s for s in secret_spans(text) if s[0] in BASE_KINDS] == base(text)


def test_checksums_decide():
    body = "zQWBuTSOoRi4A9spHcVY5ncnsDkxkJ"
    crc, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        crc, d = divmod(crc, 62)
        digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"[d] + digits
    assert secret_spans(f"é ghp_{body}{digits}.") == [("github", 2, 42)]
    assert secret_spans(f"npm_{body}{digits}") == [("npm", 0, 40)]
    assert secret_spans(f"ghp_{body}000000") == []
    age = "AGE-SECRET-KEY-1" + "Q" * 58
    assert secret_spans(age) == []


def test_texts_are_redacted_and_odd_rows_pass(spark):
    rows = [(1, "say token = 'abcdefgh12' now", 5), (2, None, None), (None, "", 0), (3, "AKIA" + "B" * 16, 1), (3, "plain", 1)]
    out = without_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets int"))
    assert sorted(((r.doc_id, r.text, len(r.secrets)) for r in out.collect()), key=str) == sorted(
        [(1, "say [assign]' now", 1), (2, None, 0), (None, "", 0), (3, "[access]", 1), (3, "plain", 0)], key=str)
    assert without_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert redact("abcdef", [("hex", 1, 4), ("access", 2, 5)]) == "a[hex]f"
