"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over
letter trigrams tells languages with a one from those with a zero.  A text's
language is the one whose codeword costs the least: each bit adds a logistic
loss that grows with the margin by which its classifier disagrees.  Where the second
best is nearly as good, the text is marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text import Block, blocks, map_texts
from rentlake.session import ship_package

#: Places that trigrams are hashed to.
PLACES = 1 << 15
UNDETERMINED = "und"

#: Letters in lower case, bytes outside ASCII as they are, and spaces for all else.
_PLAIN = np.full(256, 0x20, np.uint32)
_PLAIN[0x41:0x5B] = _PLAIN[0x61:0x7B] = np.arange(0x61, 0x7B)
_PLAIN[0x80:] = np.arange(0x80, 0x100)


@dataclass
class LanguageModel:
    """Language names, their codewords of -1 and 1, and a weight for each trigram place and bit."""

    names: list[str]
    codes: np.ndarray
    weights: np.ndarray


def trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and place of every trigram that has a letter; texts are padded with spaces."""
    sizes = np.diff(block.bounds)
    own = np.repeat(np.arange(block.size), sizes + 2)
    line = np.full(len(own), 0x20, np.uint32)
    line[np.arange(len(block.data)) + 2 * np.repeat(np.arange(block.size), sizes) + 1] = _PLAIN[block.data]
    key = line[:-2] << np.uint32(16) | line[1:-1] << np.uint32(8) | line[2:] if len(line) > 2 else line[:0]
    whole = np.flatnonzero((own[2:] == own[:-2]) & (key != 0x202020)) if len(line) > 2 else np.zeros(0, np.int64)
    return own[whole], (key[whole] * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """Codewords far apart from each other, one row for each language.

    Up to six languages take every way to split them in two.  More take the
    best of several seeded draws.
    """
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return 2 * (splits[None, :] >> np.arange(languages)[:, None] & 1) - 1
    bits, draw = 8 + 4 * int(np.ceil(np.log2(languages))), np.random.default_rng(0)
    tries = [draw.choice([-1, 1], (languages, bits)) for _ in range(100)]
    tries = [t for t in tries if (np.abs(t.sum(axis=0)) < languages).all()]
    return max(tries, key=lambda t: -np.max(t @ t.T - bits * np.eye(languages) * 2))


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from all texts with a language; each text counts the same, however long."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("name").to_pylist()
            for block in blocks(batch.column("text")):
                own, places = trigrams(block)
                share = 1 / np.maximum(np.bincount(own, minlength=block.size), 1)
                here = names[block.first:block.first + block.size]
                for name in set(here):
                    mine = np.array([n == name for n in here])[own]
                    sums[name] = sums.get(name, 0.0) + np.bincount(places[mine], share[own[mine]], PLACES)
        for name, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used),
                                              pa.array(total[used])], names=["name", "place", "share"])

    known = docs.select(F.col(text).alias("text"), F.col(language).alias("name")).where(
        F.col("name").isNotNull() & F.col("text").isNotNull())
    found = (known.mapInArrow(count, "name string, place long, share double")
             .groupBy("name", "place").agg(F.sum("share").alias("share")).toArrow())
    name, place, share = (found.column(c).to_numpy() for c in ("name", "place", "share"))
    names = sorted(set(name))
    table = np.zeros((len(names), PLACES))
    table[[names.index(n) for n in name], place] = share
    table = table / np.maximum(table.sum(axis=1, keepdims=True), 1e-9) + 1e-6
    codes = codewords(len(names))
    weights = np.stack([np.log(table[c > 0].mean(axis=0) / table[c < 0].mean(axis=0)) for c in codes.T],
                       axis=1) if codes.size else np.zeros((PLACES, 0))
    return LanguageModel(names, codes, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", closeness: float = 0.6,
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, its ``lang_score`` from 0 to 1, and ``lang_ambiguous`` for every whole text.

    Null texts and texts without a letter are ``und``, with score 0, and count
    as ambiguous; so do texts whose score is below ``closeness``.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        names, codes, weights = shared.value.names, shared.value.codes, shared.value.weights
        picked, scores = [], [np.zeros(0)]
        for block in blocks(batch.column(text)):
            own, places = trigrams(block)
            total = np.bincount(own, minlength=block.size)
            margins = np.stack([np.bincount(own, weights[places, bit], block.size) for bit in range(codes.shape[1])],
                               axis=1) if codes.size else np.zeros((block.size, 0))
            margins = margins / np.sqrt(np.maximum(total, 1))[:, None]
            cost = np.logaddexp(0, -margins[:, None, :] * codes[None]).sum(axis=2)
            best = np.argmin(cost, axis=1) if names else np.zeros(block.size, np.int64)
            chance = 1 / np.exp(cost.min(axis=1, initial=np.inf, keepdims=True) - cost).sum(axis=1) \
                if names else np.zeros(block.size)
            lettered = np.array([bool(names) and n > 0 and _has_letter(block, i) for i, n in enumerate(total)], bool)
            picked += [names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, chance, 0.0))
        score = np.concatenate(scores)
        return [pa.array(picked, pa.string()), pa.array(score), pa.array(score < closeness)]

    return map_texts(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()),
                            T.StructField("lang_ambiguous", T.BooleanType())], compute, keep)


def _has_letter(block: Block, i: int) -> bool:
    data = block.data[block.bounds[i]:block.bounds[i + 1]]
    if ((data | 0x20) - 0x61 < 26).any():
        return True
    return any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))
