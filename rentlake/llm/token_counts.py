"""Token counts that follow edits of a text without encoding it anew.

A text is kept as a segment tree.  Its leaves are stretches of about
``LEAF_BYTES`` that start at white space after a visible character, where
no token of the split rule can cross.  Inner nodes hold the tokens and bytes
below them.  An edit finds its leaves from the root down, encodes only them, with
a neighbour where the edit spoils the border between the two, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rentlake.llm.bpe import byte_bpe, read_definition
from rentlake.llm.text import ASCII_SPACES, blocks, byte_set, map_texts
from rentlake.session import ship_package

LEAF_BYTES = 512

_IS_SPACE = byte_set(ASCII_SPACES)
_TREE = T.StructType([T.StructField("bytes", T.ArrayType(T.IntegerType())),
                      T.StructField("tokens", T.ArrayType(T.IntegerType()))])


def leaf_bounds(text: np.ndarray) -> np.ndarray:
    """Where the leaves of a text start, and its end."""
    borders = np.flatnonzero(_IS_SPACE[text[1:]] & ~_IS_SPACE[text[:-1]] & (text[:-1] < 0x80)) + 1
    wanted = np.arange(LEAF_BYTES, len(text), LEAF_BYTES)
    found = np.searchsorted(borders, wanted)
    return np.unique(np.concatenate([[0], borders[found[found < len(borders)]], [len(text)]]))


def build_tree(leaves: np.ndarray) -> np.ndarray:
    """Sums over leaves as a heap: node 1 is the root, and node ``i`` has the children ``2i`` and ``2i + 1``."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width:width + len(leaves)] = leaves
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


class EditedText:
    """A text, cut into the leaves of its two trees, that edits change in place."""

    def __init__(self, text: bytes, sizes: np.ndarray, tokens: np.ndarray,
                 count: Callable[[bytes], int]):
        self._sizes, self._tokens, self._count = sizes, tokens, count
        self._width = len(sizes) // 2
        ends = np.cumsum(sizes[self._width:])
        self._leaves = [text[e - s:e] for s, e in zip(sizes[self._width:].tolist(), ends.tolist(), strict=True)]
        self.encoded_bytes = 0

    @property
    def n_tokens(self) -> int:
        return int(self._tokens[1])

    @property
    def text(self) -> bytes:
        return b"".join(self._leaves)

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a byte, and the place of the byte in it."""
        node = 1
        while node < self._width:
            node *= 2
            if offset >= self._sizes[node] and self._sizes[node + 1]:
                offset -= self._sizes[node]
                node += 1
        return node - self._width, int(offset)

    def _set(self, leaf: int, text: bytes, tokens: int) -> None:
        self._leaves[leaf] = text
        node = leaf + self._width
        change = len(text) - self._sizes[node], tokens - self._tokens[node]
        while node:
            self._sizes[node] += change[0]
            self._tokens[node] += change[1]
            node //= 2

    def replace(self, start: int, end: int, by: bytes) -> None:
        """Put ``by`` in place of the bytes from ``start`` to ``end``."""
        first, cut = self._leaf_at(start)
        last, rest = self._leaf_at(end)
        region = self._leaves[first][:cut] + by + self._leaves[last][rest:]
        # Grow until both borders have white space on the right and a plain character on the left.
        while (before := self._filled(first - 1, -1)) is not None and not _splits(self._leaves[before], region):
            region, first = self._leaves[before] + region, before
        while (after := self._filled(last + 1, 1)) is not None and not _splits(region, self._leaves[after]):
            region, last = region + self._leaves[after], after
        self.encoded_bytes += len(region)
        for leaf in range(first + 1, last + 1):
            self._set(leaf, b"", 0)
        self._set(first, region, self._count(region))

    def _filled(self, leaf: int, step: int) -> int | None:
        """The next leaf from ``leaf`` on that has text."""
        while 0 <= leaf < self._width:
            if self._leaves[leaf]:
                return leaf
            leaf += step
        return None


def _splits(left: bytes, right: bytes) -> bool:
    return bool(left) and bool(right) and left[-1] < 0x80 and not _IS_SPACE[left[-1]] and bool(_IS_SPACE[right[0]])


def with_token_trees(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "token_tree",
                     keep: list[str] | None = None) -> DataFrame:
    """Add every whole text's segment tree, a struct of ``bytes`` and ``tokens`` in heap order.

    The second entry of ``tokens`` is the text's token count.  A null or
    empty text has a tree of one empty leaf.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        trees = []
        for block in blocks(batch.column(text)):
            cuts = [leaf_bounds(block.data[a:b]) + a for a, b in zip(block.bounds[:-1], block.bounds[1:], strict=True)]
            bounds = np.append(np.concatenate([c[:-1] for c in cuts]), len(block.data)).astype(np.int64)
            leaves = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [
                None, pa.py_buffer(bounds), pa.py_buffer(block.data)]).cast(pa.large_string())
            counts, at = np.diff(byte_bpe(definition.value).encode_batch(leaves)[1]), 0
            for cut in cuts:
                own = len(cut) - 1
                trees.append({"bytes": build_tree(np.diff(cut)), "tokens": build_tree(counts[at:at + own])})
                at += own
        kind = pa.list_(pa.int32())
        return [pa.array(trees, pa.struct([("bytes", kind), ("tokens", kind)]))]

    return map_texts(docs, [T.StructField(into, _TREE)], compute, keep)


def apply_edits(docs: DataFrame, tokenizer_path: str, edits: str = "edits", text: str = "text",
                tree: str = "token_tree", keep: list[str] | None = None) -> DataFrame:
    """Edit every text and bring its tree up to date.

    ``edits`` is an array of structs ``start``, ``end`` (byte offsets in the
    text as it stands) and ``text``; edits of one text must not overlap, and null means none.
    ``text`` and ``tree`` are replaced, so that further edits can follow;
    ``encoded_bytes`` tells how much text was encoded again.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(region: bytes) -> int:
        return len(byte_bpe(definition.value).encode_batch(pa.array([region.decode("utf-8", "replace")]))[0])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        lists, trees = batch.column(edits), batch.column(tree)
        texts, found, encoded = batch.column(text).to_pylist(), trees.to_pylist(), [0] * len(batch)
        for i, changes in enumerate(lists.to_pylist()):
            if changes:
                own = EditedText((texts[i] or "").encode(), np.array(found[i]["bytes"]), np.array(found[i]["tokens"]),
                                 count)
                for change in sorted(changes, key=lambda c: c["start"], reverse=True):
                    own.replace(change["start"], change["end"], (change["text"] or "").encode())
                texts[i], encoded[i] = own.text.decode("utf-8", "replace"), own.encoded_bytes
                found[i] = {"bytes": own._sizes, "tokens": own._tokens}
        return [pa.array(texts, pa.string()), pa.array(found, trees.type), pa.array(encoded, pa.int64())]

    return map_texts(docs, [T.StructField(text, T.StringType()), T.StructField(tree, _TREE),
                            T.StructField("encoded_bytes", T.LongType())], compute, keep)


def masking_edits(docs: DataFrame, pattern: str, mask: str, text: str = "text", into: str = "edits") -> DataFrame:
    """Add the edits that put ``mask`` in place of every match of a regular expression."""
    ship_package(docs.sparkSession)
    expression = re.compile(pattern)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = []
        for value in batch.column(text).to_pylist():
            edits, at, size = [], 0, 0
            for match in expression.finditer(value or ""):
                start = size + len(value[at:match.start()].encode())
                at, size = match.end(), start + len(match[0].encode())
                edits.append({"start": start, "end": size, "text": mask})
            found.append(edits)
        return [pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])))]

    kind = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                         T.StructField("text", T.StringType())])
    return map_texts(docs, [T.StructField(into, T.ArrayType(kind))], compute)
