"""Find passages of benchmark questions and answers in documents.

A passage is a window of consecutive words of an item, after lower-casing and
dropping all signs.  Any window of ``2 * k - 1`` words holds one whole block of
``k`` words that starts at a multiple of ``k`` in its item.  So one Aho-Corasick
automaton over those blocks, whose size follows the benchmark's own length,
finds every place where a window may occur; growing the match word by word gives the
exact run.  Each text is scanned once, and hits are mapped to its characters.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text import Block, blocks, byte_set, gather_spans, map_texts, words
from rentlake.session import ship_package

#: Characters of benchmark text in one automaton (some 60 bytes of memory each); a larger
#: benchmark is matched in several passes.
AUTOMATON_CHARS = 3_000_000

#: Digits, letters and everything outside ASCII belong to words.
_WORD_BYTES = byte_set(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _spaced(block: Block) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words of a block with a space after each, and where they start there and in the block."""
    starts, ends, first = words(block, _WORD_BYTES)
    values, bounds = gather_spans(_LOWER[block.data], starts, ends)
    line = np.full(len(values) + len(starts), 0x20, np.uint8)
    line[np.arange(len(values)) + np.repeat(np.arange(len(starts)), ends - starts)] = values
    return line.tobytes(), bounds + np.arange(len(bounds)), starts, ends, first


class Passages:
    """The automaton over word blocks of benchmark items, given as ``(item_id, text)`` pairs."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        self._window = window
        self._ids = [i for i, _ in items]
        self._words = []
        found: dict[bytes, list[tuple[int, int]]] = {}
        step = (window + 1) // 2
        for item, (_, text) in enumerate(items):
            data = np.frombuffer(text.encode(), np.uint8)
            own = _spaced(Block(0, data, np.array([0, len(data)])))[0].split()
            self._words.append(own)
            size = step if len(own) >= window else len(own)
            for at in range(0, len(own) - size + 1, max(size, 1)) if own else ():
                found.setdefault(b" ".join(own[at:at + size]) + b" ", []).append((item, at))
        self._automaton = ahocorasick.Automaton()
        for passage, places in found.items():
            self._automaton.add_word(passage.decode("latin-1"), (len(passage), passage.count(b" "), places))
        if found:
            self._automaton.make_automaton()
        self._empty = not found

    def search(self, block: Block) -> tuple[np.ndarray, list[set[str]], np.ndarray, np.ndarray, np.ndarray]:
        """Which words of a block are hit and the items found in each text; then word places as ``words`` gives them."""
        line, at, starts, ends, first = _spaced(block)
        hit, items = np.zeros(len(starts), bool), [set() for _ in range(block.size)]
        if self._empty or not len(starts):
            return hit, items, starts, ends, first
        seen: dict[tuple[int, int], int] = {}
        for end, (length, count, places) in self._automaton.iter(line.decode("latin-1")):
            word = int(np.searchsorted(at, end + 1 - length))
            doc = int(np.searchsorted(first, word, side="right")) - 1
            if at[word] != end + 1 - length or word + count > first[doc + 1]:
                continue  # it starts inside a word, or reaches into the next text
            for item, offset in places:
                if seen.get((item, word - offset), -1) >= word + count:
                    continue
                own, low, high = self._words[item], 0, count
                while offset + low > 0 and word + low > first[doc] and \
                        line[at[word + low - 1]:at[word + low] - 1] == own[offset + low - 1]:
                    low -= 1
                while offset + high < len(own) and word + high < first[doc + 1] and \
                        line[at[word + high]:at[word + high + 1] - 1] == own[offset + high]:
                    high += 1
                seen[item, word - offset] = word + high
                if high - low >= min(self._window, len(own)):
                    hit[word + low:word + high] = True
                    if self._ids[item] is not None:
                        items[doc].add(self._ids[item])
        return hit, items, starts, ends, first


@lru_cache(maxsize=2)
def _passages(items: tuple[tuple[str | None, str], ...], window: int) -> Passages:
    return Passages(items, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 13, keep: list[str] | None = None) -> DataFrame:
    """Add what each whole text shares with the items of a benchmark.

    An item of fewer than ``window`` words is one window.  New columns:
    ``n_words``; ``n_hit``, the words inside any occurrence of a window;
    ``items``, the sorted ids of the items found, as strings; and ``spans``,
    the hit stretches as character offsets in the text.  Null and empty texts
    have no words, and null items no windows.  Items without an id count as
    hits but are not listed.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where(
        F.col("text").isNotNull())
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_CHARS))
    found = docs
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).distinct().collect()
        found = _scan(found, tuple((r["id"], r["text"]) for r in rows), text, window,
                      keep if part == parts - 1 else None, again=part > 0)
    return found


def _scan(docs: DataFrame, items: tuple[tuple[str | None, str], ...], text: str, window: int,
          keep: list[str] | None, again: bool) -> DataFrame:
    """One pass with one automaton; a further pass adds to the hits of the ones before."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, hits, names, spans = [], [], [], []
        for block in blocks(batch.column(text)):
            hit, items_found, starts, ends, first = _passages(shared.value, window).search(block)
            if again:
                _add_earlier(batch, block, hit, items_found, starts, first)
            total = np.concatenate([[0], np.cumsum(hit)])
            sizes.append(np.diff(first))
            hits.append(total[first[1:]] - total[first[:-1]])
            names += [sorted(s) for s in items_found]
            for doc in range(block.size):
                own = hit[first[doc]:first[doc + 1]]
                if not own.any():
                    spans.append([])
                    continue
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
                chars = np.concatenate([[0], np.cumsum((block.data[block.bounds[doc]:block.bounds[doc + 1]]
                                                        & 0xC0) != 0x80)])
                low, high = starts[first[doc] + edges[::2]], ends[first[doc] + edges[1::2] - 1]
                spans.append([{"start": int(chars[a]), "end": int(chars[b])}
                              for a, b in zip(low - block.bounds[doc], high - block.bounds[doc], strict=True)])
        none = [np.zeros(0, np.int64)]
        return [pa.array(np.concatenate(sizes or none), pa.int64()), pa.array(np.concatenate(hits or none), pa.int64()),
                pa.array(names, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

    return map_texts(docs, [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                            T.StructField("items", T.ArrayType(T.StringType())), T.StructField("spans", _SPAN)],
                     compute, keep)


def _add_earlier(batch: pa.RecordBatch, block: Block, hit: np.ndarray, items: list[set[str]],
                 starts: np.ndarray, first: np.ndarray) -> None:
    rows = slice(block.first, block.first + block.size)
    earlier = zip(batch.column("items")[rows].to_pylist(), batch.column("spans")[rows].to_pylist(), strict=True)
    for doc, (names, spans) in enumerate(earlier):
        items[doc].update(names)
        if spans:
            chars = np.cumsum((block.data[block.bounds[doc]:block.bounds[doc + 1]] & 0xC0) != 0x80) - 1
            own = chars[starts[first[doc]:first[doc + 1]] - block.bounds[doc]]
            for span in spans:
                hit[first[doc] + np.flatnonzero((own >= span["start"]) & (own < span["end"]))] = True


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words", share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` of a text is hit."""
    return (F.col(n_hit) > 0) & (share * F.col(n_hit) >= F.col(n_words))
