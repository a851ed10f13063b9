"""A toxicity classifier: FTRL-proximal logistic regression over hashed words.

A text is the set of its words, word beginnings, neighbouring word pairs and
pairs with one word between, all hashed to ``2 ** BITS`` places.  Each place
learns at its own rate, and the L1 penalty leaves few weights that are not zero,
so that the model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.samples import agreed_labels, sample_texts
from rentlake.llm.text import Block, SpanHashes, blocks, byte_set, map_texts, mix, words
from rentlake.session import ship_package

BITS = 22
#: Lengths in bytes of the word beginnings that count as features, for compounds and endings.
BEGINNINGS = (4, 5, 6)

_LETTERS = byte_set(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed place of every feature of a block, repeats included; place 0 is left free."""
    starts, ends, first = words(block, _LETTERS)
    doc = np.repeat(np.arange(block.size), np.diff(first))
    hashes = SpanHashes(_LOWER[block.data])
    whole = hashes(starts, ends)
    docs, found = [doc], [whole]
    for length in BEGINNINGS:
        long = np.flatnonzero(ends - starts > length)
        docs.append(doc[long])
        found.append(mix(hashes(starts[long], starts[long] + length) + np.uint64(length)))
    for gap in (1, 2):
        near = np.flatnonzero(doc[gap:] == doc[:-gap]) if len(doc) > gap else np.zeros(0, np.int64)
        docs.append(doc[near])
        found.append(mix(whole[near] * np.uint64(2 * gap + 1) + whole[near + gap]))
    places = (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.concatenate(docs), np.maximum(places, 1)


class Ftrl:
    """Per-coordinate FTRL-proximal for logistic loss over sets of features; place 0 is the constant."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1):
        self._alpha, self._beta, self._l1, self._l2 = alpha, beta, l1, l2
        self._z, self._n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, places: np.ndarray | slice) -> np.ndarray:
        z, n = self._z[places], self._n[places]
        return np.where(np.abs(z) <= self._l1, 0.0, -(z - np.sign(z) * self._l1)
                        / ((self._beta + np.sqrt(n)) / self._alpha + self._l2))

    def learn(self, places: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        n = self._n[places]
        self._z[places] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self._alpha * weights
        self._n[places] = n + slope * slope


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 3000, rounds: int = 10) -> np.ndarray:
    """Learn from at most ``sample`` labelled texts of each class; returns all ``2 ** BITS`` weights.

    Labels that are null or contradict each other are left out.  One task
    reads the sample and learns, since each step builds on the one before.
    """
    ship_package(docs.sparkSession)
    known = agreed_labels(labels, label)
    texts = [sample_texts(docs, known.where(F.col(label) == value), sample) for value in (0, 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, model = [], Ftrl()
        for batch in batches:
            marks = batch.column(label).to_pylist()
            for block in blocks(batch.column("text")):
                own, places = word_features(block)
                order = np.argsort(own, kind="stable")
                cuts = np.searchsorted(own[order], np.arange(block.size + 1))
                rows += [(np.append(np.unique(places[order[a:b]]), 0).astype(np.int32), marks[block.first + i])
                         for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
        for turn in range(rounds):
            for i in np.random.default_rng(turn).permutation(len(rows)):
                model.learn(*rows[i])
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["place", "weight"])

    found = (texts[0].unionByName(texts[1]).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
             .mapInArrow(learn, "place long, weight double").toArrow())
    weights = np.zeros(1 << BITS, np.float32)
    weights[found.column("place").to_numpy()] = found.column("weight").to_numpy()
    return weights


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", into: str = "toxicity_score",
          keep: list[str] | None = None) -> DataFrame:
    """Add each whole text's chance of being toxic, from 0 to 1; texts without words get that of an average text."""
    ship_package(docs.sparkSession)
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        table = np.zeros(1 << BITS, np.float32)
        table[shared.value[0]] = shared.value[1]
        found = [np.zeros(0)]
        for block in blocks(batch.column(text)):
            doc, places = word_features(block)
            active = np.flatnonzero(table[places])
            features = np.unique(doc[active] << BITS | places[active])
            sums = np.bincount(features >> BITS, table[features & ((1 << BITS) - 1)], block.size)
            found.append(1 / (1 + np.exp(-np.clip(sums + table[0], -30, 30))))
        return [pa.array(np.concatenate(found))]

    return map_texts(docs, [T.StructField(into, T.DoubleType())], compute, keep)
