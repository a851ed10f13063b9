"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentlake.llm import (bpe, contamination, language, neighbours, quality, queries, scoring, simhash, token_counts,
                          token_files, toxicity)
from rentlake.llm.text import Block, ChunkIds, blocks, joined_ids

# Invented texts with the cases that go wrong first: nulls, spaces, special tokens, wide spaces, long and repeated rows.
TEXTS = [None, "", " ", "\n\n a  b\t", "It's a test, isn't it?", "x<|endoftext|> y", "a b　 c", "é ñandú 42 ½ 😀",
         "the same line", "the same line", "word " * 5000, "A.b,c;d:e!f?g", "f(x)*2 \"say\" a&&b#c$ 5%", "<|ENDOFTEXT|> Straße İ ΑΣ"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(3)


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizer_and_round_trips(docs):
    path = _path("byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        assert row.token_ids == exact.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_token_files_return_what_was_written(docs):
    path = _path("word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    rows = sorted(token_files.read(token_files.write(docs, path, end_id=1, file_ids=50)).collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        assert row.start == start
        assert row.token_ids == [*exact.encode(text or "", add_special_tokens=False).ids, 1]
        start += len(row.token_ids)


def test_a_word_is_encoded_once_wherever_it_stands(monkeypatch):
    seen, encode = [], token_files.WordTokenizer._encode_words
    monkeypatch.setattr(token_files.WordTokenizer, "_encode_words",
                        lambda self, words: seen.extend(words) or encode(self, words))
    with open(_path("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    for block in blocks(pa.array(["Word word\nword, word", " word  word"])):
        tokenizer.encode(block)
    assert sorted(seen) == [b",", b"word"]


def test_common_chunks_stay_cached_when_rare_ones_go():
    seen = []

    def encode(chunks):
        seen.extend(chunks)
        return joined_ids([len(c), ord(c[:1])] for c in chunks)

    cache = ChunkIds(encode, {b"<s>": [7]}, limit=6)
    for k in range(20):
        words = [b"<s>", b"common", *(b"%c%d" % (97 + k, i) for i in range(3))]
        data = np.frombuffer(b"".join(words), np.uint8)
        starts = np.cumsum([0, *map(len, words)])
        ids, bounds = cache(Block(0, data, np.array([0, len(data)])), starts[:-1])
        assert ids.tolist() == [7, *(n for w in words[1:] for n in (len(w), w[0]))] and bounds.tolist() == [0, 9]
    assert seen.count(b"common") == 1 and b"<s>" not in seen and len(seen) == 61


def test_token_file_widths():
    ids = np.repeat(np.arange(70_000), 2)
    keys, sizes, back = token_files.unpack(token_files.pack(np.array([1, 2, 3]), np.array([0, 5, len(ids) - 5]), ids))
    assert keys.tolist() == [1, 2, 3] and sizes.tolist() == [0, 5, len(ids) - 5] and (back == ids).all()


@pytest.mark.parametrize("chars", [10 ** 6, 200])  # one automaton, and several passes
def test_passages_equal_a_window_search(spark, monkeypatch, chars):
    monkeypatch.setattr(contamination, "AUTOMATON_CHARS", chars)
    draw = np.random.default_rng(1)

    def words(n):
        return draw.choice(list("abcd"), n).tolist()

    items = [("1", " ".join(words(30))), ("2", "a b c"), ("3", None), ("4", " ".join(words(14))), (None, "")]
    texts = [" ".join(words(60)) + ". " + items[k % 4][1].upper() if items[k % 4][1] else None for k in range(12)]
    found = contamination.find_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string")).collect()
    for row in found:
        own, hit, names = re.findall(r"[a-z]+", (row.text or "").lower()), set(), set()
        for name, text in items:
            target = (text or "").split()
            size = min(13, len(target))
            for a in range(len(target) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b:b + size] == target[a:a + size]:
                        hit.update(range(b, b + size))
                        names.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))
        assert sum(len(row.text[s.start:s.end].replace(".", "").split()) for s in row.spans) == len(hit)


def test_fingerprint_is_the_majority_of_shingle_hashes(docs):
    for row in simhash.fingerprints(docs).collect():
        own = (row.text or "").encode().lower().split()
        grams = [b" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint % (1 << 64) == expected


@pytest.mark.parametrize("limit", [2, 32])  # nearly all postings meet at neighbours, or in pairs
def test_links_join_exactly_the_close_fingerprints(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIR_LIMIT", limit)
    draw = np.random.default_rng(2)
    values = {int(v) for v in draw.integers(-2 ** 62, 2 ** 62, 5)}
    for _ in range(3):
        values |= {v ^ (1 << int(draw.integers(62))) for v in list(values) for _ in range(3)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")

    def groups(pairs):
        parent = {v: v for v in values}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[root(a)] = root(b)
        return {frozenset(v for v in values if root(v) == r) for r in map(root, values)}

    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    found = [tuple(r) for r in simhash.links(frame).collect()]
    assert {tuple(sorted(p)) for p in found} <= set(close)
    assert groups(found) == groups(close)


def test_one_of_each_group_stays(docs):
    kept = {r.doc_id for r in simhash.keep_one(docs).collect()}
    assert 8 in kept and 9 not in kept and len(kept & {0, 1, 2}) == 1


def test_edited_counts_equal_a_full_count(docs):
    path = _path("byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    edited = token_counts.masking_edits(docs, r"word w|[bt]\b|\s+$", "\n z")
    for row in token_counts.apply_edits(token_counts.with_token_trees(edited, path), path).collect():
        assert row.text == re.sub(r"word w|[bt]\b|\s+$", "\n z", TEXTS[row.doc_id] or "") or row.text is None
        assert row.token_tree.tokens[1] == len(exact.encode(row.text or "", add_special_tokens=False).ids)


def test_addresses_are_found_in_long_runs_at_once():
    # Addresses made up for the test.
    text = "Ask ana.b+c@mail.example.org, x@y.z_w@v.u or 10.0.0.255; not a@b or 1.2.3"
    assert re.findall(queries.PERSONAL_ADDRESSES, text) == ["ana.b+c@mail.example.org", "x@y.z_w@v.u", "10.0.0.255"]
    start = time.process_time()
    for run in ("a", "a@", "1.", "1.1.1.1", "a@b", "a.-"):
        list(re.finditer(queries.PERSONAL_ADDRESSES, run * (1_000_000 // len(run))))
    assert time.process_time() - start < 20


def test_small_vector_sets_are_searched_whole(spark):
    draw = np.random.default_rng(3)
    data = draw.integers(-3, 4, (120, 4)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 4), (902, [float("nan")] * 4),
                                                            (903, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                               F.col("vec_id") % 20 == 0, k=5).collect()
    valid = [i for i in range(120) if data[i].any()]
    for query in (i for i in valid if i % 20 == 0):
        best = sorted((-float(data[i] @ data[query]), i) for i in valid if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_nine_in_ten_neighbours_are_found_without_a_whole_search(spark):
    data = np.random.default_rng(5).normal(size=(1000, 64))  # no clusters, which is the hardest case
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect()}
    best = {(q, int(i)) for q in range(0, 1000, 20) for i in np.argsort(-(data @ data[q]))[1:21]}
    assert len(found & best) >= 0.9 * len(best)


def test_classifiers_on_held_out_texts(spark):
    draw = np.random.default_rng(4)
    rows = []
    for i in range(400):  # made up: junk in capitals, insults, and two languages
        lang = ("aa", "bb")[i % 2]
        own = draw.choice(["lamo", "tiru", "neko", "posa"] if lang == "aa" else ["wush", "kreg", "zolt", "brim"], 30)
        good, toxic = int(i % 5 > 0), int(i % 3 == 0)
        text = " ".join(own if good else [w.upper() + "!!" for w in own]) + " blockhead" * toxic
        rows.append((i, text, lang, good, toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    train, test = frame.where("doc_id < 300"), frame.where("doc_id >= 300")
    by_quality = quality.score(test, quality.fit(train, train)).collect()
    assert all((r.quality_score >= 0.5) == (r.quality == 1) for r in by_quality)
    by_toxicity = toxicity.score(test, toxicity.fit(train, train)).collect()
    assert all((r.toxicity_score >= 0.5) == (r.toxic == 1) for r in by_toxicity)
    assert all(r.lang_pred == r.lang for r in language.identify(test, language.fit(train)).collect())


def test_scores_of_odd_rows_are_defined(spark, docs):
    model = language.fit(docs.withColumn("lang", F.lit("xx")))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 4)] == ["und", "und", "und", "xx"]
    assert quality.score(docs, np.zeros(quality.FEATURES)).where("quality_score = 0").count() == 3
    assert toxicity.score(docs.limit(0), np.zeros(1 << toxicity.BITS, np.float32)).count() == 0


def test_rare_ngrams_give_the_same_scores_through_the_join(docs, monkeypatch):
    marked = docs.withColumn("good", F.col("doc_id") % 2 == 0)
    sent = {r.doc_id: r for r in scoring.cross_entropy_difference(marked, "good").collect()}
    monkeypatch.setattr(scoring, "FREQUENT", 1)
    joined = {r.doc_id: r for r in scoring.cross_entropy_difference(marked, "good").collect()}
    assert sent.keys() == joined.keys() and sent[0].score is None
    assert all(sent[i].score == pytest.approx(joined[i].score) for i in sent if sent[i].score is not None)


def test_losses_equal_those_of_a_plain_count_of_five_bytes(spark):
    texts = ["1abcd", "1abcd 2abce", "2abce", "2abcd 1abce"]  # made up: the digit four bytes back tells d from e
    grams = [[(b"\0" * 4 + t.encode())[i:i + 5] for i in range(len(t))] for t in texts]

    def losses(docs):
        counts = Counter(g for d in docs for g in grams[d])
        histories, singles = Counter(), Counter()
        for gram, n in counts.items():
            histories[gram[:4]] += n
            singles[gram[4]] += n
        single = {b: (singles[b] + 1) / (counts.total() + 256) for b in range(256)}
        return [np.mean([-np.log((counts[g] + 4 * single[g[4]]) / (histories[g[:4]] + 4)) for g in own]) for own in grams]

    frame = spark.createDataFrame([(i, t, i < 2) for i, t in enumerate(texts)], "doc_id long, text string, good boolean")
    found = sorted(scoring.cross_entropy_difference(frame, "good").collect())
    assert [r.target_loss for r in found] == pytest.approx(losses([0, 1]))
    assert [r.all_loss for r in found] == pytest.approx(losses(range(4)))
