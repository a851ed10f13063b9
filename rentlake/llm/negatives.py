"""Hard negatives: for an anchor and its positives, other-label rows that score just below each positive.

Scores are inner products.  Rows are dealt in blocks by id, and every block
meets every block of anchors.  Inside a block the search is a threshold join
in the manner of L2AP, "L2AP: Fast Cosine Similarity Search With Prefix L-2
Norm Bounds" (ICDE 2014), over groups of dimensions:

* a row is listed under a group of dimensions unless the norm of its values
  from there on is too small for any anchor to reach the threshold with them;
* scores accumulate over the lists, and a pair drops out once its sum and the
  norms of what remains cannot reach the threshold;
* thresholds start high and fall until the windows of all anchors are filled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlake.session import ship_package

#: Rows and anchors that meet in one call.
BLOCK_ROWS, BLOCK_ANCHORS = 20_000, 2_000
#: Anchors whose sums are held at a time, and dimensions in one list.
_SLICE, _GROUP = 128, 8
#: Thresholds as shares of the largest score that norms allow.
_LEVELS = (0.8, 0.6, 0.45, 0.3, 0.15, 0.0, -np.inf)


def _rest_norms(values: np.ndarray) -> np.ndarray:
    """Norms of each row from each group of dimensions on; the last are zero."""
    squares = np.add.reduceat(values ** 2, range(0, values.shape[1], _GROUP), axis=1) if values.shape[1] else values
    return np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (0, 1)))[:, ::-1], axis=1)[:, ::-1])


class ThresholdIndex:
    """Vectors listed by groups of dimensions, those with the largest values first."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(-(values ** 2).sum(axis=0), kind="stable")
        self.values = values[:, self.order]
        self.rest = _rest_norms(self.values)

    def search(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a query and a row whose score is at least the query's ``least``, by query.

        ``queries`` have their dimensions in ``order``.  Returns the places of
        the queries and of the rows, and their scores.
        """
        own = _rest_norms(queries)
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.where(least > 0, least / own[:, 0], 0.0).min(initial=np.inf)
        # Norms are rounded, so that bounds need a little room.
        listed = (self.rest[:, :-1] >= reach * (1 - 1e-9)).sum(axis=1) if reach > 0 else np.full(
            len(self.values), self.rest.shape[1] - 1)
        rows = np.argsort(-listed, kind="stable")
        rows = rows[:np.count_nonzero(listed)] if reach > 0 else rows
        sums = np.zeros((len(queries), len(rows)))
        alive = np.ones(len(rows), bool)
        for group in range(self.rest.shape[1] - 1):
            dims = slice(group * _GROUP, (group + 1) * _GROUP)
            here = np.flatnonzero(alive & (listed[rows] > group))
            if not len(here):
                break
            sums[:, here] += queries[:, dims] @ self.values[rows[here], dims].T
            if reach > 0 and group % 2:
                bound = sums[:, here] + own[:, group + 1, None] * self.rest[rows[here], group + 1]
                alive[here] = (bound * (1 + 1e-9) >= least[:, None]).any(axis=0)
        rows, listed, sums = rows[alive], listed[rows[alive]], sums[:, alive]
        bound = sums + own[:, listed] * self.rest[rows, listed]
        query, at = np.nonzero(bound + 1e-9 * np.abs(bound) >= least[:, None])
        scores = sums[query, at]
        for group in np.unique(listed[at]):
            if group * _GROUP < self.values.shape[1]:  # what the lists left out
                part = np.flatnonzero(listed[at] == group)
                scores[part] += np.einsum("ij,ij->i", queries[query[part], group * _GROUP:],
                                          self.values[rows[at[part]], group * _GROUP:])
        enough = scores >= least[query]
        return query[enough], rows[at[enough]], scores[enough]


def _contenders(scores: np.ndarray, low: float, high: float, need: int, slack: float) -> np.ndarray:
    """Places of all scores that may be among the first ``need`` from ``low`` to ``high``, if each is off by ``slack``."""
    inside = scores[(scores >= low + 2 * slack) & (scores <= high - 2 * slack)]
    if len(inside) >= need:
        low = max(low, np.partition(inside, -need)[-need])
    return np.flatnonzero((scores >= low - 2 * slack) & (scores <= high + 2 * slack))


def _integer_scores(rows: np.ndarray, query: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products, as Python integers; ``largest`` bounds their size."""
    kind = np.int64 if largest < 2.0 ** 62 else object
    return (rows.astype(kind) @ query.astype(kind)).astype(object)


def fill_windows(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own_ids: np.ndarray, lows: list[np.ndarray],
                 highs: list[np.ndarray], need: int, barred: np.ndarray | None = None,
                 own_bars: np.ndarray | None = None) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each query and each of its windows, the first ``need`` rows by score within it.

    Bounds are in hundredths of a score.  Rows with the query's own id are left out, and so are those
    whose ``barred`` value is the query's.  Returns query, window, ids and scores; ties go to smaller ids.

    The search is in floats.  Where they may round the scores of integers, it looks a little further, and
    what may be among the first is scored again in integers.
    """
    index, result = ThresholdIndex(rows.astype(np.float64)), []
    given, queries = queries, queries.astype(np.float64)[:, index.order]
    norms = np.sqrt((queries ** 2).sum(axis=1))
    top = index.rest[:, 0].max(initial=0.0)
    rounded = (rows.dtype.kind == "i") & (100 * norms * top >= 2.0 ** 52)
    slack = np.where(rounded, norms * top * (rows.shape[1] + 8) * 2.0 ** -52, 0.0)
    for first in range(0, len(queries), _SLICE):
        waiting = {q: list(range(len(lows[q]))) for q in range(first, min(first + _SLICE, len(queries)))}
        for level in _LEVELS:
            left = np.array([q for q, windows in waiting.items() if windows], np.int64)
            if not len(left):
                break
            floor = np.array([lows[q][waiting[q]].min() for q in left], np.float64) / 100 - 2 * slack[left]
            least = np.maximum(level * norms[left] * top if level > -np.inf else level, floor)
            query, row, score = index.search(queries[left], least)
            cuts = np.searchsorted(query, np.arange(len(left) + 1))
            for i, q in enumerate(left):
                near, scores = row[cuts[i]:cuts[i + 1]], score[cuts[i]:cuts[i + 1]]
                fits = ids[near] != own_ids[q]
                if barred is not None:
                    fits &= barred[near] != own_bars[q]
                near, scores = near[fits], scores[fits]
                open_windows = []
                for w in waiting[q]:
                    low, high = lows[q][w], highs[q][w]
                    if rounded[q]:
                        at = _contenders(scores, float(low) / 100, float(high) / 100, need, slack[q])
                        found, exact = near[at], _integer_scores(rows[near[at]], given[q], norms[q] * top)
                    else:
                        found, exact = near, scores
                    inside = np.flatnonzero((100 * exact >= low) & (100 * exact <= high))
                    best = inside[np.lexsort((ids[found[inside]], -exact[inside]))[:need]]
                    # All rows down to this score are known.
                    known = least[i] + slack[q]
                    if level > -np.inf and 100 * known > low and (len(best) < need or exact[best[-1]] < known):
                        open_windows.append(w)
                        continue
                    result.append((int(q), w, ids[found[best]], exact[best]))
                waiting[q] = open_windows
    return result


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten()).reshape(len(values), -1)


def _without_repeats(rows: pa.Table) -> pa.Table:
    """Rows without exact repeats; those of one id are always in one block."""
    ids = rows.column("id").to_numpy()
    if len(np.unique(ids)) == len(ids):
        return rows
    marks = [(i, label, v.tobytes()) for i, label, v in zip(ids.tolist(), rows.column("label").to_pylist(),
                                                            _matrix(rows.column("v")), strict=True)]
    return rows.take(pa.array(sorted({mark: at for at, mark in enumerate(marks)}.values())))


def _codes(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Numbers that are equal where the values are, over all columns."""
    whole = pa.chunked_array([c for column in columns for c in column.chunks], columns[0].type).combine_chunks()
    codes = whole.dictionary_encode().indices.to_numpy()
    return np.split(codes, np.cumsum([len(c) for c in columns])[:-1])


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For every anchor and each of its positives, the negatives that score nearest below.

    An anchor's positives are its best ``positives`` other rows with its label,
    and the negatives of a positive its best ``negatives`` rows with another label whose score
    is within ``window`` percent of the positive's.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to smaller ids.  All rows are searched.  Vectors of
    integers have exact scores, as ``decimal(38,0)``; those of other numbers are doubles.

    Rows with a null id or label, or a vector that is null or holds null or
    non-finite values, take no part.  Only vectors of equal length meet.  A row never
    meets rows with its own id; exact repeats of a row count once.  Other columns are
    ignored.  An empty table gives an empty one.
    """
    ship_package(vectors.sparkSession)
    value = F.col("v")
    exact = isinstance(vectors.select(vector).schema[0].dataType.elementType, T.IntegralType)
    number, score, score_type = (("bigint", "decimal(38,0)", pa.decimal128(38, 0)) if exact
                                 else ("double", "double", pa.float64()))

    def scores_of(parts: list) -> pa.Array:
        return pa.array([int(s) if exact else s for part in parts for s in part], score_type)

    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                           F.col(vector).cast(f"array<{number}>").alias("v"), is_anchor.alias("is_anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()
                   & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    total, chosen = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = -(-total // BLOCK_ROWS) or 1, -(-chosen // BLOCK_ANCHORS) or 1

    def spread(side: DataFrame, mine: str, blocks: int, other: str, other_blocks: int) -> DataFrame:
        # Both sides need block numbers of one type: equal numbers of two types go to different partitions.
        return (side.withColumn("width", F.size("v")).withColumn(mine, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                .groupBy("width", "row_block", "anchor_block"))

    dealt = rows.select("id", "label", "v")
    anchors = dealt.where(rows["is_anchor"]).distinct().withColumn("anchor", F.xxhash64("id", "label", "v"))

    def meet(side: DataFrame, compare, schema: str) -> DataFrame:
        return (spread(dealt, "row_block", row_blocks, "anchor_block", anchor_blocks)
                .cogroup(spread(side, "anchor_block", anchor_blocks, "row_block", row_blocks))
                .applyInArrow(compare, schema))

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            left = _without_repeats(left)
            labels, own = _codes(left.column("label"), right.column("label"))
            data, queries = _matrix(left.column("v")), _matrix(right.column("v"))
            ids, own_ids = left.column("id").to_numpy(), right.column("id").to_numpy()
            everything = np.array([-np.inf]), np.array([np.inf])
            for code in np.intersect1d(labels, own):
                of, to = np.flatnonzero(labels == code), np.flatnonzero(own == code)
                found += [(to[q], near, scores) for q, _, near, scores in fill_windows(
                    data[of], ids[of], queries[to], own_ids[to], [everything[0]] * len(to), [everything[1]] * len(to),
                    positives)]
        at = pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64))
        return pa.table([right.column("anchor").take(at), right.column("id").take(at), right.column("label").take(at),
                         right.column("v").take(at), np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)]),
                         scores_of([f[2] for f in found])],
                        names=["anchor", "id", "label", "v", "positive_id", "positive_score"])

    near = meet(anchors, same_label, f"anchor long, id long, label string, v array<{number}>, positive_id long, "
                                     f"positive_score {score}")
    best = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    goals = (near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
             .groupBy("anchor", "id", "label").agg(F.first("v").alias("v"), F.sort_array(F.collect_list(
                 F.struct("place", "positive_id", "positive_score"))).alias("goals")))

    def other_label(left: pa.Table, right: pa.Table) -> pa.Table:
        found, wanted = [], []
        if left.num_rows and right.num_rows:
            left = _without_repeats(left)
            labels, own = _codes(left.column("label"), right.column("label"))
            wanted = right.column("goals").to_pylist()
            scores = [np.array([int(g["positive_score"]) if exact else g["positive_score"] for g in goals],
                               object if exact else np.float64) for goals in wanted]
            found = fill_windows(_matrix(left.column("v")), left.column("id").to_numpy(), _matrix(right.column("v")),
                                 right.column("id").to_numpy(), [window[0] * s for s in scores],
                                 [window[1] * s for s in scores], negatives, labels, own)
        sizes = [len(near) for _, _, near, _ in found]
        at = pa.array(np.repeat([q for q, *_ in found], sizes).astype(np.int64))

        def repeated(name: str, kind: type) -> np.ndarray:
            return np.repeat(np.array([wanted[q][w][name] for q, w, *_ in found], kind), sizes)

        return pa.table([right.column("anchor").take(at), right.column("id").take(at), repeated("place", np.int64),
                         repeated("positive_id", np.int64),
                         scores_of([[wanted[q][w]["positive_score"]] * len(near) for q, w, near, _ in found]),
                         np.concatenate([np.zeros(0, np.int64), *(near for _, _, near, _ in found)]),
                         scores_of([near_scores for *_, near_scores in found])],
                        names=["anchor", "anchor_id", "place", "positive_id", "positive_score", "negative_id",
                               "negative_score"])

    hard = meet(goals, other_label, "anchor long, anchor_id long, place long, positive_id long, "
                                    f"positive_score {score}, negative_id long, negative_score {score}")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
