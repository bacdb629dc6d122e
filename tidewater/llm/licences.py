"""Licence texts in documents: shared word runs first, alignment of the candidates after.

Each template is fingerprinted by winnowing: of every few neighbouring word runs, the
one with the smallest hash is kept.  An inverted index maps these fingerprints to
their templates and places.  A document's runs are looked up in it, and where several
agree on the same offset, the template is aligned with the document in a narrow band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import LOWER, MARK, blocks, byte_sums, mix, span_hashes, word_spans

#: Words of a run, and neighbouring runs of which one is kept.
RUN, WINDOW = 3, 2
#: Words that may be inserted or missing on the way through a template.
BAND = 8
#: Least share of a template's words that a match must have.
COVERAGE = 0.8
MATCHES = "array<struct<licence:string,start:int,end:int,coverage:double>>"

#: Words that tell licences of one family apart, besides the numbers of versions.
TELLING = ["nc", "nd", "sa", "noncommercial", "noderivatives", "sharealike", "lesser", "library", "affero"]
DIGITS = list("0123456789")
#: Families whose notices differ in the variant or version only.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}

#: Public licence notices and short licence texts, by name.
TEMPLATES = {
    **{f"CC-{k}-{v} short": f"Licensed under CC {k} {v}" for k in CREATIVE_COMMONS for v in ("3.0", "4.0")},
    **{f"CC-{k}-4.0": f"This work is licensed under a Creative Commons {name} 4.0 International License" for k, name in CREATIVE_COMMONS.items()},
    **{k: f"This work is licensed under the GNU {name} Public License, version {v}" for k, (name, v) in GNU.items()},
    **{f"{k} notice": f"""you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software
        Foundation, either version {v} of the License, or (at your option) any later version.""" for k, (name, v) in GNU.items()},
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause text": (BSD := """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution."""),
    "BSD-3-Clause text": f"""{BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
        above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0 notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
        this file, You can obtain one at https://mozilla.org/MPL/2.0""",
    "MIT": "Released under the MIT License",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "all rights reserved": "All rights reserved",
}


def _runs(words: np.ndarray) -> np.ndarray:
    out = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for k in range(RUN):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(out)]
    return mix(out)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    start, end, row = word_spans(data, offsets, MARK[data])
    return span_hashes(byte_sums(LOWER[data]), start, end), start, end, row


def winnowed(runs: np.ndarray) -> np.ndarray:
    """The places of the runs with the smallest hash of each window; the last of equal ones."""
    if len(runs) <= WINDOW:
        return np.array([len(runs) - 1 - np.argmin(runs[::-1])]) if len(runs) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    return np.unique(np.arange(len(views)) + WINDOW - 1 - np.argmin(views[:, ::-1], axis=1))


def aligned(template: np.ndarray, words: np.ndarray, offset: int) -> tuple[int, int, int]:
    """The most words of ``template`` found in order in ``words``, and the first and last place of them.

    Word ``i`` of the template may match only within BAND places of ``i + offset``.
    """
    best: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template.tolist()):
        low, high = max(0, i + offset - BAND), min(len(words), i + offset + BAND + 1)
        found = [low + int(j) for j in np.flatnonzero(words[low:high] == word)]
        for j in reversed(found):
            # Of the alignments that end before this place, extend the longest, and of those the one that starts last.
            count, first, _ = max((b for at, b in best.items() if at < j), default=(0, j, 0), key=lambda b: (b[0], b[1]))
            if count + 1 > best.get(j, (0,))[0]:
                best[j] = count + 1, first, j
    return max(best.values(), default=(0, 0, 0), key=lambda b: (b[0], -b[2]))


class _Index:
    """The winnowed fingerprints of all templates, sorted, with the template and place of each."""

    def __init__(self, templates: dict[str, str]):
        self.names = sorted(templates)
        data, offsets = next((d, o) for _, d, o in blocks(pa.array([templates[n] for n in self.names]), 1 << 30))
        words, _, _, row = _words(data, offsets)
        self.words = [words[row == i] for i in range(len(self.names))]
        telling, digits = ({int(w) for w in _words(*next((d, o) for _, d, o in blocks(pa.array([" ".join(listed)]))))[0]} for listed in (TELLING, DIGITS))
        #: Of the words that tell licences apart, those to look for and those that must be there; versions only count where a template names one.
        self.telling = [telling | digits if digits & {*w.tolist()} else telling for w in self.words]
        self.needed = [look & {*w.tolist()} for look, w in zip(self.telling, self.words)]
        found = [(run, i, at) for i, w in enumerate(self.words) for runs in [_runs(w)] for at in winnowed(runs).tolist() for run in [int(runs[at])]]
        found.sort()
        self.runs, self.template, self.place = np.array([f[0] for f in found], np.uint64), [f[1] for f in found], [f[2] for f in found]

    def matches(self, words: np.ndarray, hits: np.ndarray, runs: np.ndarray) -> list[tuple[int, int, int, float]]:
        """``(template, first word, last word, coverage)``; of overlapping matches, the one with the most words."""
        offsets: dict[int, set[int]] = {}
        for at in hits.tolist():
            k = int(np.searchsorted(self.runs, runs[at]))
            while k < len(self.runs) and self.runs[k] == runs[at]:
                offsets.setdefault(self.template[k], set()).add(at - self.place[k])
                k += 1
        found = []
        for t, places in offsets.items():
            last = None
            for offset in sorted(places):
                if last is None or offset - last > BAND:
                    count, first, end = aligned(self.words[t], words, offset)
                    if count >= COVERAGE * len(self.words[t]) and self.telling[t] & {*words[first:end + 1].tolist()} == self.needed[t]:
                        found.append((count, t, first, end))
                    last = offset
        kept: list[tuple[int, int, int, int]] = []
        for match in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
            if all(match[3] < k[2] or match[2] > k[3] for k in kept):
                kept.append(match)
        return [(t, first, end, count / len(self.words[t])) for count, t, first, end in sorted(kept, key=lambda m: m[2])]


def _scanned(templates: dict[str, str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(templates)
        kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))
        for batch in batches:
            out: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for at, data, offsets in blocks(batch.column("text")):
                words, start, end, row = _words(data, offsets)
                runs = _runs(words)
                known = index.runs[np.minimum(np.searchsorted(index.runs, runs), len(index.runs) - 1)] == runs
                hits = np.flatnonzero(known & (row[:len(runs)] == row[len(row) - len(runs):]))
                for r in np.unique(row[hits]).tolist():
                    i, j = np.searchsorted(row, [r, r + 1])
                    own = hits[(hits >= i) & (hits < j)] - i
                    raw = data[offsets[r]:offsets[r + 1]].tobytes()
                    for t, first, last, coverage in index.matches(words[i:j], own, runs[i:j]):
                        a, b = (len(raw[:p - offsets[r]].decode()) for p in (start[i + first], end[i + last]))
                        out[at + r].append({"licence": index.names[t], "start": a, "end": b, "coverage": coverage})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)], [*batch.schema.names, "licences"])

    return scan


def licences(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """All columns of ``docs`` and ``licences``: name, span in code points and coverage of each template found in ``text``.

    Coverage is the share of the template's words found in order; words that tell a
    variant or version must all be there, and no others of their kind between them.  Of overlapping
    matches the one with the most words stays, so a full notice hides the short one
    within it.  Null and empty texts have no licences; an existing column named
    ``licences`` is replaced.  A template needs three words at least.
    """
    docs = docs.drop("licences")
    return docs.mapInArrow(_scanned(templates), docs.select("*", F.lit(None).cast(MATCHES).alias("licences")).schema)
