"""Hard negatives: rows of another label that score nearly as high as a positive.

For an anchor, its best rows of the same label are positives. The negatives of a
positive are the best rows of other labels in a window just below its score.

Both are threshold joins on inner products. The vectors of a block are indexed
by norm, longest first, so for a given threshold only the start of the list is
read. A score is first bounded by the part from the leading dimensions plus the
product of the norms that are left; only pairs whose bound reaches the threshold
are scored in full. The threshold of an anchor rises as its best rows are found.

Positives have the anchor's label, so an anchor only meets rows of its own label
in the first join. Products of whole numbers are exact in floating point as long
as the norms bound them, and are taken as 64-bit integers beyond.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinlake.llm.blocks import against_blocks, matrix
from pinlake.llm.columns import named
from pinlake.llm.nearest import quantize
from pinlake.session import work_dir

ROWS_PER_BLOCK = 65_536
_ANCHORS_AT_ONCE = 256
_FIRST_ROWS, _MOST_ROWS = 512, 8_192
#: Share of pairs from which scoring all of them is cheaper than picking some.
_MANY = 0.02
_LOWEST, _HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors.astype(np.float64)).sum(1))


def _exact_type(most: float) -> type:
    """A type in which inner products of whole numbers up to ``most`` have no rounding."""
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64


class ThresholdIndex:
    """The vectors of one block, for finding all that reach a score."""

    def __init__(self, vectors: np.ndarray):
        # Dimensions with large components come first, so that little is left after half of them.
        self.dimensions = np.argsort(-np.square(vectors.astype(np.float64)).sum(0), kind="stable")
        length = norms(vectors)
        self.rows = np.argsort(-length, kind="stable")
        self.lengths = length[self.rows]
        self.longest = self.lengths.max(initial=0)
        self.vectors = vectors[self.rows][:, self.dimensions]
        self.leading = (vectors.shape[1] + 1) // 2
        self.bounding = self._bounding(self.vectors)
        self._typed: dict[type, np.ndarray] = {}

    def _bounding(self, vectors: np.ndarray) -> np.ndarray:
        """Leading components and the norm of the others: their inner products are bounds on scores."""
        return np.column_stack([vectors[:, : self.leading], norms(vectors[:, self.leading :])]).astype(np.float32)

    def _as(self, kind: type) -> np.ndarray:
        if kind not in self._typed:
            self._typed[kind] = self.vectors.astype(kind)
        return self._typed[kind]

    def parts(self) -> list[tuple[int, int]]:
        """Stretches of the list, short ones first, so that thresholds rise early."""
        cuts = [0]
        while cuts[-1] < len(self.rows):
            cuts.append(min(len(self.rows), cuts[-1] + min(max(cuts[-1], _FIRST_ROWS), _MOST_ROWS)))
        return list(zip(cuts, cuts[1:]))

    def asking(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries as ``pairs`` takes them."""
        length, queries = norms(queries), queries[:, self.dimensions]
        return queries.astype(_exact_type(length.max(initial=0) * self.longest)), self._bounding(queries), length

    def pairs(self, asked: tuple[np.ndarray, np.ndarray, np.ndarray], thresholds: np.ndarray,
              part: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of query and row, and score, of all pairs in a part that reach the query's threshold."""
        queries, bounding, length = asked
        first, last = part
        # Bounds are rounded; the slack is above what that can add up to.
        slack = (self.leading + 4) * 2.0**-22 * length * self.longest
        reachable = thresholds - slack <= length * self.lengths[first:last].max(initial=0)
        if not reachable.any():
            return (np.zeros(0, np.int64),) * 3
        least = (thresholds - slack).astype(np.float32)
        vectors = self._as(queries.dtype.type)[first:last]
        at = np.flatnonzero(~(bounding @ self.bounding[first:last].T < least[:, None]))
        if len(at) > _MANY * len(queries) * len(vectors):
            scores = queries @ vectors.T
            at = np.flatnonzero(scores >= thresholds.astype(scores.dtype)[:, None])
            scores, (query, row) = scores.ravel()[at], np.divmod(at, len(vectors))
        else:
            query, row = np.divmod(at, len(vectors))
            scores = (queries[query] * vectors[row]).sum(1, dtype=queries.dtype)
        scores = scores.astype(np.int64)
        reached = scores >= thresholds[query]
        return query[reached], self.rows[first:last][row[reached]], scores[reached]

    def reaching(self, query: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows with an inner product of at least ``threshold``, in order, and their scores."""
        _, rows, scores = self.pairs(self.asking(query[None]), np.array([threshold]), (0, len(self.rows)))
        order = np.argsort(rows)
        return rows[order], scores[order]

    def best(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
             fits: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Query, window, row and score of the k best rows in each window of scores of each query.

        ``low`` and ``high`` have a row per query and a column per window, ends
        included. ``fits(query, row)`` tells which pairs count. Of equal scores the
        first rows are taken.
        """
        low, asked, kept = low.copy(), self.asking(queries), np.zeros((4, 0), np.int64)
        for part in self.parts() if low.size else []:
            query, row, score = self.pairs(asked, low.min(1), part)
            right = fits(query, row)
            query, row, score = query[right], row[right], score[right]
            pair, window = np.nonzero((low[query] <= score[:, None]) & (score[:, None] <= high[query]))
            if not len(pair):
                continue
            kept = np.concatenate([kept, [query[pair], window, row[pair], score[pair]]], 1)
            kept = kept[:, np.lexsort((kept[2], -kept[3], kept[1], kept[0]))]
            group = kept[0] * low.shape[1] + kept[1]
            place = np.arange(len(group)) - np.searchsorted(group, group)
            last = kept[:, place == k - 1]
            low[last[0], last[1]] = last[3]
            kept = kept[:, place < k]
        return kept


def _batch(names: str, columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names.split())


def _ranked(found: DataFrame, group: list[str], score: str, row: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)


def _indexed(block: pa.Table) -> tuple[np.ndarray, np.ndarray, ThresholdIndex]:
    column = block.column("weights").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return block.column("id").to_numpy(), block.column("class").to_numpy(), ThresholdIndex(matrix(column))


def _some(asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (asked.slice(at, _ANCHORS_AT_ONCE) for at in range(0, len(asked), _ANCHORS_AT_ONCE))


def positives(anchors: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``anchor_id``, ``positive_id`` and ``positive_score`` of the k best other rows of an anchor's class."""
    names = "anchor_id positive_id positive_score"

    def work(block: pa.Table):
        ids, classes, index = _indexed(block)

        def answer(asked: pa.RecordBatch) -> pa.RecordBatch:
            out = [np.zeros((3, 0), np.int64)]
            for some in _some(asked):
                anchor, own = some.column("id").to_numpy(), some.column("class").to_numpy()
                query, _, row, score = index.best(
                    matrix(some.column("weights"), index.vectors.shape[1]),
                    np.full((len(some), 1), _LOWEST), np.full((len(some), 1), _HIGHEST), k,
                    lambda q, r: (classes[r] == own[q]) & (ids[r] != anchor[q]))
                out.append(np.stack([anchor[query], ids[row], score]))
            return _batch(names, np.concatenate(out, 1))

        return answer

    found = against_blocks(
        anchors, vectors, "anchor_id long, positive_id long, positive_score long", work, ROWS_PER_BLOCK, "class")
    return _ranked(found, ["anchor_id"], "positive_score", "positive_id", k).drop("rank")


def negatives(anchors: DataFrame, vectors: DataFrame, k: int, least: int, most: int) -> DataFrame:
    """The k best rows of other classes in the window of each of an anchor's ``positives``."""
    names = "anchor_id positive_id positive_score negative_id negative_score"

    def work(block: pa.Table):
        ids, classes, index = _indexed(block)

        def answer(asked: pa.RecordBatch) -> pa.RecordBatch:
            out = [np.zeros((5, 0), np.int64)]
            for some in _some(asked):
                anchor, own = some.column("id").to_numpy(), some.column("class").to_numpy()
                found = some.column("positives")
                sizes, found = found.value_lengths().to_numpy(), found.flatten()
                at = np.arange(sizes.max(initial=0)) < sizes[:, None]
                positive, scores = np.zeros(at.shape, np.int64), np.zeros(at.shape, np.int64)
                positive[at], scores[at] = (found.field(c).to_numpy() for c in ("positive_id", "positive_score"))
                # The whole numbers that are at least ``least`` and at most ``most`` percent of the score.
                low, high = np.where(at, -(-least * scores // 100), _HIGHEST), np.where(at, most * scores // 100, _LOWEST)
                low[low > high] = _HIGHEST
                query, window, row, score = index.best(
                    matrix(some.column("weights"), index.vectors.shape[1]), low, high, k,
                    lambda q, r: classes[r] != own[q])
                out.append(np.stack([anchor[query], positive[query, window], scores[query, window], ids[row], score]))
            return _batch(names, np.concatenate(out, 1))

        return answer

    found = against_blocks(anchors, vectors, ", ".join(f"{c} long" for c in names.split()), work, ROWS_PER_BLOCK)
    return _ranked(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    n_positives: int = 5, n_negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchors`` has the keys of the rows to mine for. Scores are inner products of
    ``floor(scale * x)``; a negative scores ``least`` to ``most`` percent of the
    positive. Higher scores come first, ties by smaller key. Rows without a key or
    a label, and vectors that are null or hold a null, infinite or undefined
    component, take no part. Missing components of a shorter vector count as 0. Of
    rows that share a key one takes part: the least by label, then vector.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        named(vectors, key).cast("long").alias("id"), named(vectors, label).cast("string").alias("label"),
        quantize(named(vectors, vector), scale).alias("weights")).dropna()
    path = work_dir(spark, "vectors")
    usable.groupBy("id").agg(F.min(F.struct("label", "weights")).alias("row")).select(
        "id", F.xxhash64("row.label").alias("class"), "row.weights").write.parquet(path)
    rows = spark.read.parquet(path)
    asked = rows.join(anchors.select(named(anchors, key).cast("long").alias("id")).distinct(), "id", "left_semi")
    found = positives(asked, rows, n_positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    return negatives(asked.join(found, "id"), rows, n_negatives, least, most).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
