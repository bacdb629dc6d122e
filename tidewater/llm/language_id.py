"""The language of a text, by rank-order profiles of character n-grams.

A profile lists the most frequent runs of one to three characters within words, by
rank.  A text gets the language whose profile is nearest to its own: the distance
adds up how far each of the text's n-grams is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams of a profile.
PROFILE = 400
UNKNOWN = "und"
#: N-grams that a task counts at once, and different ones that it gathers before it passes them on.
_HELD, _GRAMS = 1 << 22, 1 << 20


def _letters() -> np.ndarray:
    table = np.zeros(0x110000, dtype=bool)
    table[[i for i in range(0x110000) if chr(i).isalpha()]] = True
    return table


_is_letter: list[np.ndarray] = []


def grams(text: str) -> np.ndarray:
    """All n-grams of the lower-case words of ``text``, each as one integer of up to three code points.

    A word is a run of letters, with one space before and after it.
    """
    if not _is_letter:
        _is_letter.append(_letters())
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes[~_is_letter[0][codes]] = 32
    codes = codes[(codes != 32) | (np.roll(codes, 1) != 32)] if len(codes) > 2 else codes
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate((codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:])) if (codes != 32).any() else codes[:0]


def ranked(found: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by code."""
    gram, times = np.unique(found, return_counts=True)
    return gram[np.lexsort((gram, -times))[:size]]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[str, list[np.ndarray]] = {}
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str) -> None:
        gram, times = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        if lang in sums:
            gram, place = np.unique(np.concatenate((sums[lang][0], gram)), return_inverse=True)
            times = np.bincount(place, np.concatenate((sums[lang][1], times)))
        sums[lang] = gram, times

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, (gram, times) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(times.astype(np.int64))], ["lang", "gram", "times"])
        sums.clear()

    held = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            found = grams(text)
            waiting.setdefault(lang, []).append(found)
            held += len(found)
            if held > _HELD:
                for full in list(waiting):
                    add(full)
                held = 0
                if sum(len(g) for g, _ in sums.values()) > _GRAMS:
                    yield from passed_on()
    for lang in list(waiting):
        add(lang)
    yield from passed_on()


def profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled``, which has the columns ``lang`` and ``text``.

    All rows count.  Tasks add up n-grams before the shuffle, and only ``size``
    n-grams of each language reach the driver.  Rows without text or language are
    ignored.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    counts = rows.mapInArrow(_counted, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size).toPandas().sort_values(["lang", "rank"])
    return {lang: group["gram"].to_numpy() for lang, group in top.groupby("lang")}


def out_of_place(own: np.ndarray, profile: np.ndarray, size: int = PROFILE) -> float:
    """Mean distance between the ranks of a text's n-grams and those of a profile, from 0 to 1; an n-gram that the profile lacks is ``size`` out of place."""
    order = np.argsort(profile)
    at = np.minimum(np.searchsorted(profile, own, sorter=order), len(profile) - 1)
    ranks = order[at]
    distance = np.where(profile[ranks] == own, np.abs(ranks - np.arange(len(own))), size)
    return float(np.minimum(distance, size).mean() / size)


def predicted(docs: DataFrame, known: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred`` and ``score``, read from ``text`` alone.

    ``score`` is 1 less the distance to the nearest profile, from 0 to 1.  A null text
    or one without a letter is ``und`` with score 0, as is every text if no profile is
    known.  Languages at the same distance are taken in alphabetical order.
    """
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                own = ranked(grams(text), size) if text else np.zeros(0, np.int64)
                distance, lang = min(((out_of_place(own, p, size), lang) for lang, p in known.items()), default=(1.0, UNKNOWN)) if len(own) else (1.0, UNKNOWN)
                rows.append((lang, 1 - distance))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    row = F.struct(*[c for c in docs.columns if c not in ("lang_pred", "score")])
    return docs.select(row.alias("row"), guess("text").alias("guess")).select("row.*", "guess.*")
