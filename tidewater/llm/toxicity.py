"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A linear classifier is fitted by non-negative positive-unlabelled learning.  The
unlabelled texts hold toxic ones too, in the share of the class prior, so their risk
as negatives is corrected by that of the confirmed texts; where the corrected risk
falls below zero, the step undoes the over-fitting instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.arrays import MARK, blocks, byte_sums, span_hashes, word_spans

#: Features are hashed into this many places.
WIDTH = 1 << 18
#: Beginnings of words that count as features, besides whole words.
PREFIXES = (4, 5)
#: Most confirmed and most unlabelled texts that a classifier learns from.
CONFIRMED, UNLABELLED = 4000, 12000
#: A feature counts if it is more frequent in toxic texts by so many standard errors.
LEAST_DIFFERENCE = 4.0
STEPS, DECAY = 300, 1e-5


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted places of its words and their beginnings, in lower case."""
    for _, data, offsets in blocks(pc.utf8_lower(column.cast(pa.string()))):
        start, end, row = word_spans(data, offsets, MARK[data])
        sums = byte_sums(data)
        kinds = [span_hashes(sums, start, end)]
        for n in PREFIXES:
            # A beginning is marked, so it differs from a whole word of that length.
            kinds.append(np.where(end - start > n, span_hashes(sums, start, np.minimum(start + n, end)) + np.uint64(n), kinds[0]))
        places = (np.stack(kinds, axis=1) >> np.uint64(64 - WIDTH.bit_length() + 1)).astype(np.int64)
        bounds = np.searchsorted(row, np.arange(len(offsets)))
        for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(places[i:j])


def _matrix(sets: list[np.ndarray], places: np.ndarray) -> np.ndarray:
    """One row for each set, one column for each of the sorted ``places``, and a last column of ones."""
    out = np.zeros((len(sets), len(places) + 1), np.float32)
    out[:, -1] = 1
    for row, s in zip(out, sets):
        at = np.searchsorted(places, s)
        at = at[at < len(places)] if len(places) else at[:0]
        row[at[np.isin(places[at], s)]] = 1
    return out


def telling(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], least: float = LEAST_DIFFERENCE) -> np.ndarray:
    """The places more frequent in confirmed than in unlabelled texts by ``least`` standard errors."""
    p, u = (np.bincount(np.concatenate(s), minlength=WIDTH) for s in (confirmed, unlabelled))
    share = (p + u) / (len(confirmed) + len(unlabelled))
    error = np.sqrt(share * (1 - share) * (1 / len(confirmed) + 1 / len(unlabelled)))
    return np.flatnonzero(p / len(confirmed) - u / len(unlabelled) > least * np.maximum(error, 1e-9))


def fitted(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = STEPS) -> np.ndarray:
    """Weights for each place and a last one for the bias, by Adagrad on the non-negative risk.

    With the logistic loss, the risk is ``prior`` times the loss of confirmed texts as
    positives, plus the loss of unlabelled texts as negatives less ``prior`` times that
    of confirmed ones, or 0 if that difference is negative.
    """
    places = telling(confirmed, unlabelled)
    p, u = _matrix(confirmed, places), _matrix(unlabelled, places)
    weights, squares = np.zeros(p.shape[1], np.float32), np.full(p.shape[1], 1e-8, np.float32)
    for _ in range(steps):
        z_p, z_u = np.clip(p @ weights, -30, 30), np.clip(u @ weights, -30, 30)
        chance_p, chance_u = 1 / (1 + np.exp(-z_p)), 1 / (1 + np.exp(-z_u))
        negative = np.logaddexp(0, z_u).mean() - prior * np.logaddexp(0, z_p).mean()
        gradient = (chance_u @ u) / len(u) - prior * (chance_p @ p) / len(p)
        gradient = prior * ((chance_p - 1) @ p) / len(p) + gradient if negative >= 0 else -gradient
        gradient[:-1] += DECAY * weights[:-1]
        squares += gradient ** 2
        weights -= 0.3 * gradient / np.sqrt(squares)
    out = np.zeros(WIDTH + 1)
    out[places], out[-1] = weights[:-1], weights[-1]
    return out


def classifier(docs: DataFrame, labels: DataFrame, confirmed: int = CONFIRMED, unlabelled: int = UNLABELLED) -> np.ndarray | None:
    """The weights of a classifier, fitted in one task; None without a toxic text.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``, where
    null is no label.  The class prior is the toxic share of all labels.  The task
    learns from at most ``confirmed`` toxic texts and ``unlabelled`` texts of any kind,
    chosen by a hash of the text's id.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = known.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return None
    prior, rows = min(0.9, max(0.001, toxic / total)), docs.count()

    def sample(ids: DataFrame, most: int, of: int, confirmed: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("doc_id", F.lit(confirmed)), F.lit(1 << 30))
        return ids.where(place < int((1 << 30) * min(1.0, 1.05 * most / max(1, of)))).select("doc_id", F.lit(confirmed).alias("confirmed"))

    chosen = sample(known.where("toxic = 1"), confirmed, toxic, True).union(sample(docs.select("doc_id"), unlabelled, rows, False))

    def fit(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, [("confirmed", "ascending"), ("doc_id", "ascending")])
        table = table.take(order)
        sets, own = list(features(table.column("text").combine_chunks())), table.column("confirmed").to_pylist()
        p, u = [s for s, c in zip(sets, own) if c][:confirmed], [s for s, c in zip(sets, own) if not c][:unlabelled]
        return pa.table({"weights": pa.array([fitted(p, u, prior).tobytes()] if p and u else [], pa.binary())})

    found = docs.select("doc_id", "text").join(chosen, "doc_id").groupBy().applyInArrow(fit, "weights binary").collect()
    return np.frombuffer(found[0].weights) if found else None


def scored(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """All columns of ``docs`` and ``score``, the chance from 0 to 1 that the text is toxic.

    A null text counts as empty; an empty text gets the score of the bias alone.
    Without weights every score is 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if sent.value is None or not len(batch):
                yield pd.Series(np.zeros(len(batch)))
            else:
                sums = np.array([sent.value[s].sum() for s in features(pa.array(batch, pa.string(), from_pandas=True))]) + sent.value[-1]
                yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))
