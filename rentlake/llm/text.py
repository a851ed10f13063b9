"""Texts of Arrow batches as NumPy bytes, cut into words and hashed without Python loops.

Spark hands a task its rows as Arrow batches.  The functions here view the
texts of a batch as one byte array, in blocks of about ``BLOCK_BYTES`` so that
temporary arrays stay small, and find words and their hashes for a whole block
at a time.  Null texts count as empty.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 21
#: Rows whose results a task holds at a time.
BATCH_ROWS = 1000

#: White space of ASCII: tab, line feed, vertical tab, form feed, carriage return and space.
ASCII_SPACES = b"\t\n\x0b\x0c\r "

_LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B))
_MARKS = b".,;:!?\"#$%&()*"

_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Block:
    """Consecutive documents of a batch: document ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def size(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table over byte values, true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_IS_LETTER, _IS_MARK = byte_set(_LETTERS), byte_set(_MARKS)


def mark_after_letter(data: np.ndarray) -> np.ndarray:
    """Where a punctuation mark follows a letter: no token of the usual split rules spans such a place."""
    found = np.zeros(len(data), bool)
    found[1:] = _IS_LETTER[data[:-1]] & _IS_MARK[data[1:]]
    return found


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts in order, as blocks of whole documents of about ``block_bytes`` each."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, values[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def words(block: Block, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of word bytes, and the first word of each document.

    A run never crosses documents.  Document ``i`` has the words
    ``first[i]`` to ``first[i + 1] - 1``.
    """
    inside = is_word[block.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = block.bounds[:-1][np.diff(block.bounds) > 0]
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.bounds)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier modulo 2**64 and of its inverse, at least ``n`` of each."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHashes:
    """Hashes of any spans of a byte array, each in constant time after one pass."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def gather_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans ``values[start:end]`` one after another, and the bounds of each in the result."""
    sizes = ends - starts
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return values[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def joined_ids(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids one after another, and how many each had."""
    flat, sizes = array("i"), array("q")
    for ids in lists:
        flat.extend(ids)
        sizes.append(len(ids))
    return np.array(flat, np.int32), np.array(sizes, np.int64)


class ChunkIds:
    """Token ids of chunks of text, encoding each distinct chunk once while it stays cached.

    ``encode`` gives the ids of a list of chunks, as :func:`joined_ids` does.  ``fixed`` chunks have given
    ids.  Once the cache holds more than ``limit`` chunks, the half that most blocks used remains.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 fixed: dict[bytes, list[int]] | None = None, limit: int = 500_000):
        self._encode, self._fixed, self._limit = encode, len(fixed or {}), limit
        self._clear()
        self._remember(list(fixed or {}), *joined_ids((fixed or {}).values()))

    def _clear(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._starts, self._flat = array("q", [0]), array("i")
        self._uses = np.zeros(0, np.int64)

    def _remember(self, chunks: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self._slots.update(zip(chunks, range(len(self._slots), len(self._slots) + len(chunks)), strict=True))
        self._starts.frombytes((np.cumsum(sizes, dtype=np.int64) + len(self._flat)).tobytes())
        self._flat.frombytes(ids.astype(np.int32).tobytes())
        self._uses = np.append(self._uses, np.zeros(len(chunks), np.int64))

    def _forget_rare(self) -> None:
        """Keep the fixed chunks and those that most blocks used; older uses then count half."""
        uses, bounds, chunks = self._uses, np.array(self._starts), list(self._slots)
        uses[:self._fixed] = np.iinfo(np.int64).max
        kept = np.sort(np.argsort(-uses, kind="stable")[:max(self._limit // 2, self._fixed)])
        ids, cuts = gather_spans(np.array(self._flat), bounds[kept], bounds[kept + 1])
        self._clear()
        self._remember([chunks[i] for i in kept.tolist()], ids, np.diff(cuts))
        self._uses = uses[kept] // 2

    def __call__(self, block: Block, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block cut at ``starts``, and where the ids of each of its texts start.

        The chunks cover the block; every text starts a chunk.
        """
        cuts = np.append(starts, len(block.data))
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(block.data)]).dictionary_encode()
        if len(self._slots) > self._limit:
            self._forget_rare()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        slots = np.fromiter(map(self._slots.get, chunks, repeat(-1)), np.int64, len(chunks))
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            slots[missing] = np.arange(len(self._slots), len(self._slots) + len(missing))
            new = [chunks[i] for i in missing.tolist()]
            self._remember(new, *self._encode(new))
        self._uses[slots] += 1
        slots = slots[coded.indices.to_numpy()]
        bounds = np.array(self._starts)
        ids, ends = gather_spans(np.array(self._flat), bounds[slots], bounds[slots + 1])
        return ids, ends[np.searchsorted(starts, block.bounds)]


def id_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ids cut at ``bounds`` as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))


def map_texts(df: DataFrame, columns: list[T.StructField],
              compute: Callable[[pa.RecordBatch], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """Add columns that ``compute`` derives from Arrow batches of ``df``.

    ``compute`` returns one array for each of ``columns``.  ``keep`` names the
    columns of ``df`` that remain (all by default); a kept column with the
    name of a new one is replaced.
    """
    new = {c.name.lower() for c in columns}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([*(df.schema[c] for c in kept), *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + compute(batch), names=schema.names)

    return df.mapInArrow(run, schema)
