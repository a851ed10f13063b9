"""Near-duplicates by shingles, hard negatives and conversation repair against brute force on made-up rows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlake.llm import conversations, minhash, negatives


def _groups(rows):
    """Smallest key that each text reaches through similar texts, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            group = [group[i] if g == group[j] else g for g in group]
    return sorted((key or -1, len(s), min((k for (k, _), h in zip(rows, group, strict=True) if h == g and k is not None),
                                          default=-1)) for (key, _), s, g in zip(rows, sets, group, strict=True))


def test_minhash_finds_the_groups_of_all_pairs(spark):
    draw = random.Random(5)

    def edited(words, edits):
        words = list(words)
        for _ in range(edits):
            words[draw.randrange(len(words))] = f"w{draw.randrange(10 ** 6)}"
        return words

    base = [f"b{i}" for i in range(150)]
    far = edited(base, 12)  # copies of a copy are a group of their own, apart from the first
    texts = [edited(base, draw.randrange(5)) for _ in range(60)] + [edited(far, draw.randrange(4)) for _ in range(40)]
    rows = list(enumerate(" ".join(t) for t in texts))
    rows += [(200, None), (201, ""), (202, " \t"), (203, "One two"), (204, "one  TWO\n"), (205, "Ünder two"), (None, "null key here"),
             (3, "repeated key"), (206, " ".join(f"long{i}" for i in range(100_000))), (207, rows[0][1]), (207, rows[0][1])]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, digest int").repartition(5)
    found = minhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, -1 if r.component_id is None else r.component_id) for r in found) == _groups(rows)
    assert minhash.near_duplicates(docs.limit(0)).isEmpty()


def test_hard_negatives_equal_a_full_search(spark):
    draw = np.random.default_rng(2)
    rows = [(i, int(draw.integers(3)), (draw.integers(-60, 60, 20) + 25).astype(float).tolist()) for i in range(400)]
    odd = [(500, None, rows[0][2]), (501, 1, None), (502, 1, [None, *rows[0][2][1:]]), (503, 1, [float("nan"), *rows[0][2][1:]]),
           (504, 2, [0.0] * 20), (None, 1, rows[0][2]), (7, *rows[7][1:])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, anchor string")
    found = negatives.hard_negatives(table, F.col("vec_id") % 40 == 0)
    rows.append(odd[4])
    expected = []
    for anchor, label, vector in rows:
        if anchor % 40:
            continue
        order = sorted((-int(np.dot(vector, v)), i, lab) for i, lab, v in rows if i != anchor)
        for score, positive, _ in [r for r in order if r[2] == label][:5]:
            near = [r for r in order if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:3]
            expected += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).isEmpty()


def test_hard_negatives_do_not_depend_on_partitions(spark, monkeypatch):
    draw = np.random.default_rng(4)
    rows = [(i, int(draw.integers(3)), (draw.integers(-60, 60, 20) + 25).astype(float).tolist()) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    setting, found = "spark.sql.adaptive.coalescePartitions.enabled", []
    for together, size in (("true", 1000), ("false", 1000), ("false", 70)):
        monkeypatch.setattr(negatives, "BLOCK_ROWS", size)
        spark.conf.set(setting, together)
        try:
            found.append(sorted(map(tuple, negatives.hard_negatives(table, F.col("vec_id") % 20 == 0).collect())))
        finally:
            spark.conf.unset(setting)
    assert found[0] and found[0] == found[1] == found[2]


def test_scores_of_large_integers_are_exact(spark):
    draw = np.random.default_rng(3)
    for largest in (10 ** 8, 10 ** 12):
        rows = [(i, i % 2, [int(x) for x in draw.integers(largest // 3, largest, 9)]) for i in range(60)]
        # Scores that differ in their last digits only.
        rows += [(60 + i, i % 2, [rows[1][2][0] + i % 5, *rows[1][2][1:]]) for i in range(20)]
        table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<long>")
        expected = []
        for anchor, label, vector in rows[::20]:
            order = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), i, lab) for i, lab, v in rows if i != anchor)
            for score, positive, _ in [r for r in order if r[2] == label][:5]:
                near = [r for r in order if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:3]
                expected += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)]
        found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
        assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def _cheapest(turns):
    """Cost and audit of the cheapest repair, by trying all edits."""
    best = (10 ** 6, "")
    waiting = [(0, 0, "", "")]
    while waiting:
        at, cost, audit, roles = waiting.pop()
        if cost > best[0] or not re.match(r"(s?(ua)*u?)?\Z", roles):
            continue
        if at == len(turns) and re.match(r"(s?(ua)+)?\Z", roles):
            best = min(best, (cost, audit))
        waiting += [(at, cost + 3, audit + "I", roles + r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            waiting.append((at + 1, cost + 4, audit + "D", roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                waiting.append((at + 1, cost + extra, audit + "K", roles + (initial or "-")))
                waiting += [(at + 1, cost + 3 + extra, audit + "R", roles + r) for r in "ua"]
    return best


def test_parse_finds_the_cheapest_edits():
    draw = random.Random(1)
    for _ in range(150):
        turns = [(draw.choice(["s", "u", "a", "u", "a", "x", ""]), draw.choice([None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(draw.randrange(5))]
        parse = conversations.Parse()
        for turn in turns:
            parse.add(*turn)
        assert parse.edits() == _cheapest(turns)


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up turns: a sound conversation, one without its first question, one with faults of all kinds, a long one.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (2, 4, "assistant", "Yes."),
            (3, None, "user", "Hm?"), (3, 1, "user", "Hm?"), (3, 2, "assistant", " \t"), (3, 5, None, "cut of"), (None, 0, "user", None)]
    rows += [(4, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(3001)]
    return spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int").repartition(4)


def test_conversations_are_repaired(turns):
    found = {r.conv_id: r for r in conversations.summarise(conversations.repair(turns)).collect()}
    assert (found[1].cost, found[1].audit, found[1].illegal) == (0, "KKK", 0)
    assert (found[2].cost, found[2].audit, found[2].gaps) == (3, "IK", 0)
    assert (found[3].gaps, found[3].blank, found[3].duplicate, found[3].truncated, found[3].illegal) == (2, 1, 1, 1, 2)
    assert (found[3].cost, found[3].audit) == (14, "KDDR") and (found[None].cost, found[None].audit) == (4, "D")
    assert found[4].cost == 3 and found[4].audit == "K" * 3001 + "I"
    rows = conversations.repair(turns).where("conv_id = 3 AND edit != 'D'").orderBy("place").collect()
    assert [(r.role, r.text) for r in rows] == [("user", "Hm?"), ("assistant", "cut of")]
    assert conversations.summarise(conversations.repair(turns.limit(0))).isEmpty()
