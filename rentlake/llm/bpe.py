"""Byte-level BPE by dynamic programming over prefixes, and its decoding.

Every prefix of a piece of text has exactly one BPE encoding, and the last
token of that encoding is the only vocabulary entry that ends the prefix and
is compatible with the last token of the prefix before it.  One pass of a
suffix-link automaton over the vocabulary lists the entries that end each
prefix; the compatible one is stored, and back-pointers give the ids.  Two
tokens are compatible if encoding their joined bytes gives the two again.

Texts are cut into chunks at white space for a whole block at once.  Every
distinct chunk is encoded once a block at most, and recent chunks stay in a
cache of bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rentlake.llm.text import (ASCII_SPACES, Block, ChunkIds, blocks, byte_set, gather_spans, id_lists, joined_ids,
                                map_texts, mark_after_letter)
from rentlake.session import ship_package

#: Token pairs whose compatibility a task keeps.
CACHED_PAIRS = 1_000_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split rule of byte-level vocabularies: contractions, then words, numbers and signs with
#: one leading space each, then white space.
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                        rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_IS_SPACE = byte_set(ASCII_SPACES)
_WIDE_SPACES = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE vocabulary with its merges, from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()

        def as_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.tokens = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        # The merge that makes each token: its rank and two parts.  Single bytes have rank -1.
        self._rank = [-1] * len(self.tokens)
        self._parts = [(i, i) for i in range(len(self.tokens))]
        self._pair_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            parts = tuple(as_bytes(t) for t in (merge if isinstance(merge, list) else merge.split(" ")))
            left, right = (self.ids[t] for t in parts)
            self._pair_rank[left, right] = rank
            made = self.ids[b"".join(parts)]
            if self._rank[made] < 0:
                self._rank[made], self._parts[made] = rank, (left, right)
        self._endings = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self._endings.add_word(token.decode("latin-1"), (i, len(token)))
        self._endings.make_automaton()
        names = "|".join(regex.escape(s.decode(), literal_spaces=True) for s in self.special)
        self._special_names = regex.compile(f"({names})") if names else None
        #: Texts with wide spaces or special tokens are cut by the full rule, one by one.
        self._unusual = _WIDE_SPACES + "|" * bool(names) + names
        self._fits: dict[int, bool] = {}
        self._token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self._token_bounds = np.cumsum([0, *map(len, self.tokens)])
        self._chunks = ChunkIds(lambda chunks: joined_ids(self._encode_chunks(chunks)), {name: [i] for name, i in self.special.items()})

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves two adjacent tokens as they are.

        Merges are undone from the last to the first.  At each moment the two
        parts that touch must not have a merge due before the one just undone;
        of merges with equal rank the left one comes first.
        """
        due = len(self._pair_rank)
        while True:
            if self._pair_rank.get((left, right), due) < due:
                return False
            if self._rank[left] > self._rank[right]:
                due, left = self._rank[left], self._parts[left][1]
            elif self._rank[right] >= 0:
                due, right = self._rank[right] + 1, self._parts[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of a piece of text that the split rule leaves whole."""
        last, fits, width = [-1] * (len(piece) + 1), self._fits, len(self.tokens)
        for end, (token, length) in self._endings.iter(piece.decode("latin-1")):
            if last[end + 1] >= 0:
                continue
            before = end + 1 - length
            if before:
                pair = last[before] * width + token
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self.compatible(last[before], token)
                if not fit:
                    continue
            last[end + 1] = token
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at -= len(self.tokens[last[at]])
        return ids[::-1]

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[list[int]]:
        if len(self._fits) > CACHED_PAIRS:
            self._fits.clear()
        for chunk in chunks:
            if chunk.lstrip(b" ").isalpha() and not chunk.startswith(b"  "):
                yield self.encode_piece(chunk)
            else:
                pieces = _PIECES.findall(chunk.decode("utf-8", "replace"))
                yield [i for p in pieces for i in self.encode_piece(p.encode())]

    def _cut_by_rule(self, text: bytes) -> list[int]:
        """Where chunks start in a text with special tokens or wide spaces."""
        parts = self._special_names.split(text.decode()) if self._special_names else [text.decode()]
        starts, at = [], 0
        for part in parts:
            for piece in [part] if part.encode() in self.special else _PIECES.findall(part):
                starts.append(at)
                at += len(piece.encode())
        return starts

    def _chunk_starts(self, block: Block, unusual: np.ndarray) -> np.ndarray:
        """Starts of chunks that encode alone as they do in their text.

        A chunk is a word with the space before it, the punctuation after a
        word, or a run of white space without the last one before a word.
        """
        space = _IS_SPACE[block.data]
        opens = mark_after_letter(block.data)
        opens[1:] |= space[1:] & ~space[:-1]
        opens[:-1] |= space[:-1] & ~space[1:]
        opens[1:] |= ~space[1:] & space[:-1] & (block.data[:-1] != 0x20)
        filled = np.diff(block.bounds) > 0
        opens[block.bounds[:-1][filled]] = True
        # The last byte of a text does not look at the text after it.
        ends = block.bounds[1:][filled] - 1
        after_space = np.zeros(len(ends), bool)
        after_space[ends > 0] = space[ends[ends > 0] - 1]
        alone = np.isin(ends, block.bounds[:-1])
        opens[ends] = np.where(space[ends], ~after_space | alone, opens[ends])
        for i in unusual:
            low, high = block.bounds[i], block.bounds[i + 1]
            opens[low:high] = False
            opens[low + np.array(self._cut_by_rule(block.text(i)), np.int64)] = True
        return np.flatnonzero(opens)

    def encode(self, block: Block, unusual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and where each text's ids start (one bound more than texts)."""
        if not len(block.data):
            return np.zeros(0, np.int32), np.zeros(len(block.bounds), np.int64)
        return self._chunks(block, self._chunk_starts(block, unusual))

    def encode_batch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of an Arrow array, and where each text's ids start."""
        plain = texts.fill_null("")
        unusual = np.flatnonzero(pc.match_substring_regex(plain, self._unusual).to_numpy(zero_copy_only=False))
        ids, bounds, total = [], [np.zeros(1, np.int64)], 0
        for block in blocks(plain):
            here = unusual[(unusual >= block.first) & (unusual < block.first + block.size)] - block.first
            values, cuts = self.encode(block, here)
            ids.append(values)
            bounds.append(cuts[1:] + total)
            total += len(values)
        return np.concatenate(ids or [np.zeros(0, np.int32)]).astype(np.int32), np.concatenate(bounds)

    def decode_batch(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Texts of lists of ids; bytes that are no UTF-8 become replacement characters."""
        data, cuts = gather_spans(self._token_bytes, self._token_bounds[ids], self._token_bounds[ids + 1])
        cuts = cuts[bounds]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1,
                                                 [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> ByteBpe:
    """The vocabulary of a tokenizer file's text, built once in a worker process."""
    return ByteBpe(definition)


def read_definition(tokenizer_path: str) -> str:
    with open(tokenizer_path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", into: str = "token_ids",
           keep: list[str] | None = None) -> DataFrame:
    """Add the BPE ids of every whole text as an array of ints.

    Ids equal those of the file's own tokenizer, special tokens in a text
    included.  A null or empty text has no ids.  The columns ``keep`` (all by
    default) pass through; a column named as ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [id_lists(*byte_bpe(definition.value).encode_batch(batch.column(text)))]

    return map_texts(docs, [T.StructField(into, T.ArrayType(T.IntegerType()))], compute, keep)


def decode(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", into: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """Add the text that a column of ids stands for; no or null ids give an empty text.

    Ids outside the vocabulary raise an error, since no text has them.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch.column(ids)
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        return [byte_bpe(definition.value).decode_batch(flat, np.concatenate([[0], np.cumsum(sizes)]))]

    return map_texts(docs, [T.StructField(into, T.StringType())], compute, keep)


def round_trip(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids",
               decoded: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add the ids of every whole text and the text that these ids give back, in one pass over the texts."""
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        vocabulary = byte_bpe(definition.value)
        found = vocabulary.encode_batch(batch.column(text))
        return [id_lists(*found), vocabulary.decode_batch(*found)]

    return map_texts(docs, [T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())],
                     compute, keep)
