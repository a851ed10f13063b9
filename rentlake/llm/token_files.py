"""Token ids in compact binary files that any task can read alone.

Ids are replaced by their frequency rank within the file and written in a
byte-aligned variable length of 0, 1, 2 or 4 bytes.  The lengths stand apart from
the data, four to a control byte, so that a table lookup decodes them.  A file is

- the magic bytes ``TOKRANK1``,
- five 64-bit counts: documents, distinct ids, control bytes, data bytes, and the ids in the file,
- document ids (64 bit; the smallest value stands for null) and their numbers of ids (32 bit),
- the distinct ids, most frequent first (32 bit), the control bytes and the data.

All numbers are little-endian.  Every document starts a new control byte; the
slots left in its last one hold rank 0, which takes no data.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.llm.text import (ASCII_SPACES, Block, ChunkIds, blocks, byte_set, gather_spans, id_lists,
                                joined_ids, map_texts, mark_after_letter)
from rentlake.session import new_work_dir, shared_dir, ship_package

MAGIC = b"TOKRANK1"
NULL_ID = np.iinfo(np.int64).min
#: Bytes of data for each two-bit code, and the codes of the four slots of each control byte.
_WIDTHS = np.array([0, 1, 2, 4], np.int64)
_SLOT_WIDTHS = _WIDTHS[(np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3]
#: Bytes of text encoded at a time: every distinct word is looked up once for each block.
BLOCK_BYTES = 1 << 22
_IS_SPACE = byte_set(ASCII_SPACES)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def pack(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """File content for documents with the given numbers of ids, in order."""
    uses = np.bincount(ids)
    distinct = np.flatnonzero(uses)
    by_rank = distinct[np.argsort(-uses[distinct], kind="stable")]
    rank = np.zeros(len(uses), np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    slots = -(-sizes // 4) * 4
    starts, first = np.cumsum(slots) - slots, np.cumsum(sizes) - sizes
    padded = np.zeros(int(slots.sum()), "<u4")
    padded[np.repeat(starts - first, sizes) + np.arange(len(ids))] = rank[ids]
    codes = (padded > 0).astype(np.uint8) + (padded > 0xFF) + (padded > 0xFFFF)
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = padded.view(np.uint8).reshape(-1, 4)[np.arange(4) < _WIDTHS[codes][:, None]]
    counts = np.array([len(doc_ids), len(distinct), len(control), len(data), len(ids)], "<i8")
    return b"".join([MAGIC, counts.tobytes(), doc_ids.astype("<i8").tobytes(), sizes.astype("<u4").tobytes(),
                     by_rank.astype("<u4").tobytes(), control.tobytes(), data.tobytes()])


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their numbers of ids, and all ids of a file's content."""
    if content[:8] != MAGIC:
        raise ValueError("not a file of ranked token ids")
    documents, distinct, controls, size, _ = np.frombuffer(content, "<i8", 5, 8)
    at = 48
    parts = []
    for kind, count in (("<i8", documents), ("<u4", documents), ("<u4", distinct), ("u1", controls), ("u1", size)):
        parts.append(np.frombuffer(content, kind, count, at))
        at += parts[-1].nbytes
    doc_ids, sizes, by_rank, control, data = parts
    widths = _SLOT_WIDTHS[control].ravel()
    ends = np.cumsum(widths)
    data = np.append(data, np.zeros(4, np.uint8))
    ranks = np.zeros(len(widths), np.int64)
    for k in range(4):
        has = np.flatnonzero(widths > k)
        ranks[has] |= data[ends[has] - widths[has] + k].astype(np.int64) << (8 * k)
    sizes = sizes.astype(np.int64)
    slots = -(-sizes // 4) * 4
    kept, _ = gather_spans(ranks, np.cumsum(slots) - slots, np.cumsum(slots) - slots + sizes)
    return doc_ids, sizes, by_rank[kept] if len(by_rank) else kept.astype(np.uint32)


class WordTokenizer:
    """A tokenizer file whose tokens never hold white space, encoding distinct words once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = self._tokenizer.get_added_tokens_decoder()
        self._names = [token.content.encode() for token in special.values()]
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # Words that differ in case alone then share their ids; special tokens need their own case.
        self._ignores_case = (self._tokenizer.normalizer is not None
                              and self._tokenizer.normalizer.normalize_str("ABCXYZ") == "abcxyz"
                              and all(name.startswith(b"<|") for name in self._names))
        self._chunks = ChunkIds(self._encode_words)
        # The rules for characters and splits take half the time.  Words of a to z skip them, if they change no such word.
        bare = Tokenizer(self._tokenizer.model)
        bare.pre_tokenizer = WhitespaceSplit()
        known = [t.removesuffix(suffix or "") for t in vocabulary]
        line = " ".join(sorted(t for t in known if t.isascii() and t.isalpha() and t.islower())[::10])
        with_rules, without = (t.encode(line, add_special_tokens=False).ids for t in (self._tokenizer, bare))
        self._for_letters = bare if self._ignores_case and with_rules == without else self._tokenizer

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks.  Plain words go together, since their last tokens tell them apart."""
        letters, plain, rest = [], [], []
        for i, word in enumerate(words):
            if word.isalpha() and word.islower():
                letters.append(i)
            else:
                (plain if word.decode("utf-8", "replace").lower().isalpha() else rest).append(i)
        done, ids, sizes = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for tokenizer, group in ((self._for_letters, letters), (self._tokenizer, plain)):
            for at in range(0, len(group), 1000):
                some = group[at:at + 1000]
                line = b" ".join([words[i] for i in some]).decode("utf-8", "replace")
                found = np.array(tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.int32)
                ends = np.flatnonzero(self._ends_word[found]) + 1
                if len(ends) == len(some):
                    done += some
                    ids.append(found)
                    sizes.append(np.diff(ends, prepend=0))
                else:
                    rest += some
        alone = self._tokenizer.encode_batch_fast([words[i].decode("utf-8", "replace") for i in rest],
                                                  add_special_tokens=False)
        for part, new in zip((ids, sizes), joined_ids(one.ids for one in alone), strict=True):
            part.append(new)
        flat, counts = np.concatenate(ids), np.concatenate(sizes)
        order = np.argsort(np.array(done + rest, np.int64))
        ends = np.cumsum(counts)[order]
        return gather_spans(flat, ends - counts[order], ends)[0], counts[order]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and where the ids of each text start."""
        # White space only parts words: without it, a word is the same chunk wherever it stands.
        space = _IS_SPACE[block.data]
        solid = np.flatnonzero(~space)
        if not len(solid):
            return np.zeros(0, np.int32), np.zeros(len(block.bounds), np.int64)
        opens = mark_after_letter(block.data)
        opens[1:] |= space[:-1]
        opens, bounds = opens[solid], np.searchsorted(solid, block.bounds)
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        block = Block(block.first, block.data[solid], bounds)
        if self._ignores_case and b"<|" not in block.data.tobytes():
            block = Block(block.first, _LOWER[block.data], bounds)
        return self._chunks(block, np.flatnonzero(opens))


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a file's text, built once in a worker process."""
    return WordTokenizer(definition)


def write(docs: DataFrame, tokenizer_path: str, end_id: int, text: str = "text", key: str = "doc_id",
          folder: str | None = None, file_ids: int = 1_000_000) -> DataFrame:
    """Encode every whole text and write the ids to files in ascending order of ``key``.

    ``end_id`` follows every document; a null or empty text has only that.  A
    null key comes first.  Documents with equal keys stay side by side in any
    order.  Returns the list of files, with ``path``, ``place`` (their order),
    ``documents``, ``ids`` and ``start`` (ids in all files before).  Only files
    on that list count: a task that ran twice leaves a file that is not on it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared_dir(spark)
    folder = folder or new_work_dir(spark, "token-files")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    kind = "<u2" if max(end_id, word_tokenizer(definition.value).largest_id) < 1 << 16 else "<u4"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(F.col(key).cast("long"), [i / parts for i in range(1, parts)] or [0.5],
                                        100 * parts)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        keys = batch.column("key").fill_null(int(NULL_ID)).to_numpy(zero_copy_only=False)
        payload = []
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            ids, bounds = word_tokenizer(definition.value).encode(block)
            small = ids.astype(kind)
            payload += [small[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return [pa.array(keys), pa.array(np.searchsorted(cuts, keys, side="right"), pa.int32()),
                pa.array(payload, pa.binary())]

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))
        files.create_dir(root, recursive=True)
        held, size, place = [], 0, None

        def flush() -> pa.RecordBatch:
            sizes = np.array([len(ids) for _, ids in held], np.int64)
            path = f"{root}/{uuid.uuid4().hex}.ids"
            with files.open_output_stream(path) as out:
                out.write(pack(np.array([k for k, _ in held], np.int64), sizes, np.concatenate([i for _, i in held])))
            return pa.RecordBatch.from_pydict({"path": [path], "place": [[place, held[0][0], part]],
                                               "documents": [len(held)], "ids": [int(sizes.sum())]}, schema=listing)

        part = 0
        for batch in batches:
            for k, p, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "part", "ids")), strict=True):
                if held and (p != place or size >= file_ids):
                    yield flush()
                    held, size, part = [], 0, part + 1
                place = p
                held.append((k, np.append(np.frombuffer(ids, kind), np.array(end_id, kind))))
                size += len(held[-1][1])
        if held:
            yield flush()

    listing = pa.schema([("path", pa.string()), ("place", pa.list_(pa.int64())),
                         ("documents", pa.int64()), ("ids", pa.int64())])
    coded = map_texts(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")),
                      [T.StructField("key", T.LongType()), T.StructField("part", T.IntegerType()),
                       T.StructField("ids", T.BinaryType())], encode, keep=[])
    files = (coded.repartition(parts, "part").sortWithinPartitions("part", "key")
             .mapInArrow(save, "path string, place array<long>, documents long, ids long").checkpoint())
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read(files: DataFrame, folder_uri: str | None = None, columns: list[T.StructField] | None = None,
         compute: Callable[[pa.RecordBatch], list[pa.Array]] | None = None) -> DataFrame:
    """The documents of listed files: ``doc_id``, ``start`` (ids of all documents before) and ``token_ids``.

    With ``compute``, the ``columns`` that it derives from each batch stand in place of ``token_ids``, which then
    never leave the task that reads them.
    """
    spark = files.sparkSession
    root = folder_uri or shared_dir(spark)
    ids = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                           *((columns or []) if compute else [ids])])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(root if "://" in root else "file://" + root.removeprefix("file:"))
        for listed in batches:
            for path, start in zip(listed.column("path").to_pylist(), listed.column("start").to_pylist(), strict=True):
                with system.open_input_stream(path) as file:
                    doc_ids, sizes, ids = unpack(file.read())
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                for at in range(0, len(sizes), 1000):
                    cut = bounds[at:at + 1001]
                    keys = doc_ids[at:at + 1000]
                    batch = pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64(), mask=keys == NULL_ID), pa.array(start + cut[:-1]),
                         id_lists(ids[cut[0]:cut[-1]].astype(np.int32), cut - cut[0])],
                        names=["doc_id", "start", "token_ids"])
                    yield batch if compute is None else pa.RecordBatch.from_arrays(
                        [*batch.columns[:2], *compute(batch)], names=schema.names)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(parts, "path").mapInArrow(load, schema)
