"""A quality classifier learnt from trusted texts and unlabelled ones.

Positive-unlabelled learning with the non-negative risk estimator: unlabelled
texts count as negative, the share of hidden positives among them is taken off
again by the class prior, and the part of the risk that belongs to negatives is kept
from falling below zero.  No text is ever given as a bad example.

Features describe form, not content: how often each word shape occurs (runs of
capitals, small letters, digits and every sign), how often a word repeats the
one before, and how often pairs of shapes occur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.samples import agreed_labels, sample_texts
from rentlake.llm.text import ASCII_SPACES, Block, SpanHashes, blocks, byte_set, map_texts, mix, words
from rentlake.session import ship_package

#: Hashed features of a text; the last two are repeated words and a constant.
FEATURES = 512

_NOT_SPACE = ~byte_set(ASCII_SPACES)
#: Class of each byte in a word's shape; bytes outside ASCII have none.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[0x41:0x5B], _SHAPE[0x61:0x7B], _SHAPE[0x30:0x3A], _SHAPE[0x80:] = ord("A"), ord("a"), ord("0"), 0


def form_features(block: Block) -> np.ndarray:
    """One row of features for each text of a block; texts without words have zeros."""
    starts, ends, first = words(block, _NOT_SPACE)
    counts = np.diff(first)
    rows = np.zeros((block.size, FEATURES), np.float32)
    if not len(starts):
        return rows
    shape = _SHAPE[block.data]
    before = np.concatenate([[0], shape[:-1]])
    opens = np.zeros(len(shape), bool)
    opens[starts] = True
    kept = (shape > 0) & ((shape != before) | opens)
    place = np.concatenate([[0], np.cumsum(kept)])
    shapes = SpanHashes(shape[kept])(place[starts], place[ends])
    text = SpanHashes(block.data)(starts, ends)
    doc = np.repeat(np.arange(block.size), counts)
    follows = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    pairs = mix(shapes[follows] * np.uint64(3) + shapes[follows - 1])
    repeats = follows[text[follows] == text[follows - 1]]
    width = np.uint64(FEATURES - 2)
    places = np.concatenate([doc * FEATURES + (shapes % width).astype(np.int64),
                             doc[follows] * FEATURES + (pairs % width).astype(np.int64),
                             doc[repeats] * FEATURES + FEATURES - 2])
    sums = np.bincount(places, minlength=rows.size).reshape(rows.shape)
    rows[:] = np.sqrt(sums / np.maximum(counts, 1)[:, None])
    rows[counts > 0, -1] = 1
    return rows


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                            rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative risk, by Adam over all rows."""
    weights = np.zeros(positive.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p, u = positive @ weights, unlabelled @ weights
        chance_p, chance_u = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        negative_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        slope = chance_u @ unlabelled / len(u) - prior * (chance_p @ positive) / len(p)
        if negative_risk < 0:  # overfitted: step back from the negative part alone
            slope = -slope
        else:
            slope = slope + prior * ((chance_p - 1) @ positive) / len(p)
        slope += decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 6000) -> np.ndarray:
    """Learn from trusted texts, labelled 1, and from unlabelled ones.

    The class prior is the share of ones among all labels.  It holds for the texts
    that were picked for labelling, so unlabelled texts are drawn from these,
    without a look at the label.  At most ``sample`` texts of each kind are
    read.  Without a positive label every text scores one half.
    """
    ship_package(docs.sparkSession)
    known = agreed_labels(labels, label)
    ones, total = known.agg(F.sum(F.col(label).cast("long")), F.count(F.lit(1))).first()
    if not ones:
        return np.zeros(FEATURES)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([row for block in blocks(batch.column("text")) for row in form_features(block)],
                         pa.list_(pa.float32()))]

    def rows(chosen: DataFrame) -> np.ndarray:
        found = map_texts(sample_texts(docs, chosen, sample), [T.StructField("x", T.ArrayType(T.FloatType()))],
                          compute, []).toArrow().column("x").combine_chunks()
        return np.asarray(found.flatten(), np.float32).reshape(-1, FEATURES)

    positive = rows(known.where(F.col(label) == 1).select("doc_id"))
    unlabelled = rows(known.select("doc_id"))
    if not len(positive) or not len(unlabelled):
        return np.zeros(FEATURES)
    return fit_positive_unlabelled(positive, unlabelled, min(ones / total, 0.99))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "quality_score",
          keep: list[str] | None = None) -> DataFrame:
    """Add each whole text's chance of good quality, from 0 to 1; texts without words score 0."""
    ship_package(docs.sparkSession)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [np.zeros(0)]
        for block in blocks(batch.column(text)):
            rows = form_features(block)
            found.append(np.where(rows[:, -1] > 0, 1 / (1 + np.exp(-(rows @ weights))), 0.0))
        return [pa.array(np.concatenate(found))]

    return map_texts(docs, [T.StructField(into, T.DoubleType())], compute, keep)
