"""Licence notices placed at known spots of made-up text."""

import random

from tidewater.llm.licences import TEMPLATES, licences


def test_every_template_is_found_where_it_stands(spark):
    rng = random.Random(5)
    filler = lambda n: " ".join(rng.choice(["río", "the", "license", "under", "work", "stone", "all", "rights"]) for _ in range(n))
    rows, want = [(-1, None, 0), (-2, "", 0), (-3, "nothing here", 0)], {-1: [], -2: [], -3: []}
    for k, (name, text) in enumerate(TEMPLATES.items()):
        before = filler(rng.randrange(40)) + ". "
        rows.append((k, f"{before}{text.upper()}. {filler(30)}", 1))
        want[k] = [(name, len(before), len(before) + len(text.rstrip(".")), 1.0)]
    out = licences(spark.createDataFrame(rows, "doc_id long, text string, licences int").repartition(2)).collect()
    assert {r.doc_id: [tuple(m) for m in r.licences] for r in out} == want


def test_changed_words_lower_the_coverage(spark):
    words = TEMPLATES["MIT text"].split()
    changed = words[:20] + ["kindly"] + words[20:50] + words[53:]
    half = words[: len(words) // 2]
    out = licences(spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(half))], "doc_id long, text string"))
    found = {r.doc_id: r.licences for r in out.collect()}
    assert [m.licence for m in found[1]] == ["MIT text"] and 0.9 < found[1][0].coverage < 1 and found[2] == []


def test_empty_table(spark):
    assert licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_variants_and_versions_get_their_own_name(spark):
    texts = {
        "Licensed under CC BY 4.0": "CC-BY-4.0 short", "licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0 short", "Licensed under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0 short", "Licensed under CC BY 9.0": None,
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0", "This work is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        TEMPLATES["GPL-2.0 notice"]: "GPL-2.0 notice", TEMPLATES["AGPL-3.0 notice"]: "AGPL-3.0 notice",
        TEMPLATES["BSD-2-Clause text"].replace("Redistributions of", "1. Redistributions of"): "BSD-2-Clause text", TEMPLATES["BSD-3-Clause text"]: "BSD-3-Clause text"}
    out = licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [m.licence for m in r.licences] for r in out} == {t: [n] if n else [] for t, n in texts.items()}
