"""Exact top-k search by inner product, a term at a time.

Each vector component is a term. A block of candidates is turned into postings
per term (rows and weights that are not zero); a query walks over its own
terms only and adds weight times posting to one dense array of scores. The k
best of a block are selected by partition, and the blocks' lists are merged.

Every query meets every candidate, so the work grows with queries times
candidates. Candidates are shuffled once, into blocks, and the queries are sent
to each block; no task holds more than one block and one batch of queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinlake.llm.blocks import against_blocks, matrix
from pinlake.llm.columns import named
from pinlake.session import work_dir

_OUT = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if one is null, infinite or not a number."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def best_of_block(block: pa.Table, k: int) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function that finds the k best rows of one block of candidates for each of some queries."""
    ids, column = block.column("id").to_numpy(), block.column("weights").combine_chunks()
    postings = []
    for weight in np.ascontiguousarray(matrix(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column).T):
        rows = np.flatnonzero(weight)
        postings.append((slice(None), weight) if len(rows) == len(ids) else (rows, weight[rows]))
    nothing = np.iinfo(np.int64).min

    def answer(queries: pa.RecordBatch) -> pa.RecordBatch:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 3]
        for query, query_weight in zip(queries.column("id").to_numpy(), matrix(queries.column("weights"), len(postings))):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(query_weight):
                rows, weight = postings[term]
                scores[rows] += query_weight[term] * weight
            scores[ids == query] = nothing
            if len(ids) > k:
                least = np.partition(scores, len(ids) - k)[len(ids) - k]
                above = np.flatnonzero(scores > least)
                # Rows are in order of id, so the first of equal scores have the smallest ids.
                best = np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))
            else:
                best = np.arange(len(ids))
            best = best[scores[best] != nothing]
            found.append((np.full(len(best), query), ids[best], scores[best]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return answer


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, scale: int = 1024,
    key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's k best candidates.

    Scores are inner products of quantized vectors, as 64-bit integers; missing
    components of a shorter vector count as 0. Ties go to the smaller id. A
    candidate with the query's own id is left out. Vectors with unusable
    components take no part; a query without candidates has no rows. Of rows that
    share an id, among queries or candidates, the one with the least vector counts.
    """
    spark = candidates.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(named(df, key).cast("long").alias("id"), quantize(named(df, vector), scale).alias("weights"))
        return rows.dropna().groupBy("id").agg(F.min("weights").alias("weights"))

    path = work_dir(spark, "vectors")
    usable(candidates).write.parquet(path)
    found = against_blocks(usable(queries), spark.read.parquet(path), _OUT, lambda block: best_of_block(block, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def nearest_report(vectors: DataFrame, every: int = 100) -> DataFrame:
    """The ten best matches of each vector whose number is divisible by ``every``, among all others."""
    return top_k(vectors.filter(F.col("vec_id") % every == 0), vectors)
