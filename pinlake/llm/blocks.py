"""A set of queries against all rows, in blocks.

Candidates are dealt to blocks that fit in a task. Every query is sent to every
block, or to every block of its own group, and a task works through the queries
of its block as they come, so that it holds one block and one batch of queries at
a time. Queries are the smaller side; candidates are shuffled once, however many
queries there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinlake.operators.joins import small_side
from pinlake.session import cut_lineage

ROWS_PER_BLOCK = 16_384


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix; what a shorter list lacks is 0, what exceeds ``width`` goes."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = at < width
    out[row[inside], at[inside]] = column.flatten().to_numpy(zero_copy_only=False)[inside]
    return out


def against_blocks(
    queries: DataFrame, candidates: DataFrame, schema: str,
    work: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]], size: int = ROWS_PER_BLOCK,
    within: str | None = None,
) -> DataFrame:
    """What ``work(block of candidates)(some queries)`` returns, over all blocks and all queries.

    Both sides have a column ``id``; columns that only one side has are null in
    the other. Rows of a block come in order of id. Candidates must be cheap to
    count, as a written table is. With ``within``, a column of both sides, a query
    is only sent to blocks of candidates that have its value there.
    """
    total, least = candidates.count(), 2 * candidates.sparkSession.sparkContext.defaultParallelism
    n = max(math.ceil(total / size), least)
    if within is None:
        own = candidates.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)))
        every = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    else:
        size = max(1, min(size, math.ceil(total / least)))
        shares = small_side(cut_lineage(candidates.groupBy(within).agg(F.ceil(F.count("*") / size).alias("shares"))))
        own = candidates.join(shares, within).withColumn("share", F.pmod(F.xxhash64("id"), "shares"))
        every = queries.join(shares, within).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
        own, every = (df.withColumn("block", F.shiftright(F.xxhash64(within, "share"), 2)).drop("share", "shares")
                      for df in (own, every))
    own, every = own.withColumn("asks", F.lit(False)), every.withColumn("asks", F.lit(True))
    both = own.unionByName(every, allowMissingColumns=True).repartition(n, "block").sortWithinPartitions("block", "asks", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, answer = None, [], None
        for batch in batches:
            place = 2 * batch.column("block").to_numpy() + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                block, asks = divmod(int(place[a]), 2)
                if block != last:
                    last, held, answer = block, [], None
                if not asks:
                    held.append(batch.slice(a, b - a))
                elif held or answer:
                    if answer is None:
                        answer, held = work(pa.Table.from_batches(held).combine_chunks()), []
                    yield answer(batch.slice(a, b - a))

    return both.mapInArrow(run, schema)
