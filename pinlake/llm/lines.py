"""Removal of repeated runs of lines, with Spark expressions only.

Texts are cut into chunks of lines. Where a chunk ends depends on a hash that
rolls over the hashes of the lines, not on their numbers, so a passage is cut
alike wherever it stands. A chunk of two or more lines that an earlier place
holds too is removed; that carries long passages in few rows.

The first and last lines of a passage usually share a chunk with lines around
it. Hence every two lines that follow each other are compared as well, unless
they lie in a chunk that is gone, and a repeated passage of two or more lines
goes as a whole. Of one line repeated many times in a row, a single line stays.
A line whose neighbours differ each time is no passage and stays.

Lines without a visible character are blank. They start and end no chunk or
pair, but lie within them, and blank lines after a removed one go with it.

Hashes only nominate. What is removed was compared byte by byte, as the grouping
that decides runs on the lines themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinlake.llm.columns import free_name, named
from pinlake.session import work_dir

#: A chunk ends after one line in so many, on average.
LINES_PER_CHUNK = 4


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it.

    As a column of its own, the value could be copied into each use, and inside
    a function over an array that means once per element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def chunk_ends(hashes: Column) -> Column:
    """Places in an array of line hashes after which a chunk ends; the last one always does."""
    def ends(own: Column, k: Column) -> Column:
        rolled = F.xxhash64(F.get(hashes, k - 1), own)
        return F.when((F.pmod(rolled, F.lit(LINES_PER_CHUNK)) == 0) | (k == F.size(hashes) - 1), k)

    return F.filter(F.transform(hashes, ends), lambda k: k.isNotNull())


def line_runs(text: Column) -> Column:
    """The chunks and pairs of lines of a text.

    ``first`` and ``second`` are a run's outer lines, ``last`` is the last blank
    line after it, ``chunk`` the first line of the chunk that holds all of it,
    and ``whole`` tells the chunk itself from a pair.
    """

    def runs(lines: Column) -> Column:
        def of(full: Column) -> Column:
            def run(a: Column, b: Column, chunk: Column, whole: bool) -> Column:
                first, second = F.get(full, a), F.get(full, b)
                return F.when(second.isNotNull(), F.struct(
                    first.alias("first"), second.alias("second"),
                    (F.coalesce(F.get(full, b + 1), F.size(lines)) - 1).alias("last"),
                    F.xxhash64(F.slice(lines, first + 1, second - first + 1)).alias("hash"),
                    chunk.alias("chunk"), F.lit(whole).alias("whole")))

            def chunked(ends: Column) -> Column:
                def chunk(end: Column, j: Column) -> Column:
                    start = F.coalesce(F.get(ends, j - 1) + 1, F.lit(0))
                    head = F.get(full, start)
                    pairs = F.transform(F.sequence(start, end), lambda k: run(k, k + 1, F.when(k < end, head), False))
                    return F.concat(F.array(F.when(end > start, run(start, end, head, True))), pairs)

                return F.filter(F.flatten(F.transform(ends, chunk)), lambda r: r.isNotNull())

            return _bound(chunk_ends(F.transform(full, lambda i: F.xxhash64(F.get(lines, i)))), chunked)

        full = F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i))
        return _bound(F.filter(full, lambda i: i.isNotNull()), of)

    return _bound(_lines(text), runs)


def _repeats(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs whose lines an earlier place holds, byte by byte."""
    spark = texts.sparkSession
    repeated = runs.groupBy("hash").count().filter("count > 1").select("hash")
    places = (
        runs.join(repeated, "hash", "left_semi")
        .groupBy(F.col("key").alias("of_key"), F.col("version").alias("of_version"))
        .agg(F.collect_set(F.struct("first", "second", "last", "hash", "chunk")).alias("places")))

    def with_lines(lines: Column) -> Column:
        return F.transform("places", lambda p: F.struct(
            p.first.alias("first"), p.last.alias("last"), p.chunk.alias("chunk"), p.hash.alias("hash"),
            F.array_join(F.slice(lines, p.first + 1, p.second - p.first + 1), "\n").alias("lines")))

    path = work_dir(spark, "repeated-lines")
    texts.join(places, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("version") == F.col("of_version"))).select(
        "key", "version", F.inline(_bound(_lines(F.col("text")), with_lines))).write.parquet(path)
    nominated = spark.read.parquet(path)
    earliest = nominated.groupBy("hash", "lines").agg(F.min(F.struct("key", "version", "first")).alias("e")).select(
        F.col("e.key").alias("of_key"), F.col("e.version").alias("of_version"), F.col("e.first").alias("of_first"))
    # All places but the earliest: told by the place, so that a very common run is spread over all tasks.
    return nominated.join(
        earliest, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("version") == F.col("of_version"))
        & (F.col("first") == F.col("of_first")), "left_anti").select("key", "version", "first", "last", "chunk")


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the runs of lines that an earlier place holds, and ``n_removed_lines``.

    Places are ordered by ``key`` and, within a text, from the top. The first
    place of every line stays. Texts that lose nothing come back unchanged, null
    and empty ones too; one that loses everything is empty. Rows with equal key
    and text count as one document: they keep or lose the same lines. A column
    named ``n_removed_lines`` is replaced.
    """
    spark = docs.sparkSession
    body = named(docs, text).cast("string")
    slim = docs.select(named(docs, key).alias("key"), F.xxhash64(body).alias("version"), body.alias("text"))
    path = work_dir(spark, "line-runs")
    slim.select("key", "version", F.inline(line_runs(F.col("text")))).write.parquet(path)
    runs = spark.read.parquet(path)
    path = work_dir(spark, "removed-chunks")
    _repeats(slim, runs.filter("whole")).distinct().write.parquet(path)
    chunks = spark.read.parquet(path)
    gone = chunks.select(F.col("key").alias("of_key"), F.col("version").alias("of_version"), F.col("chunk").alias("of_chunk"))
    pairs = runs.filter("NOT whole").join(
        gone, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("version") == F.col("of_version"))
        & (F.col("chunk") == F.col("of_chunk")), "left_anti")
    names = {x: free_name(docs, x) for x in ("key", "version", "removed")}
    removed = (
        chunks.unionByName(_repeats(slim, pairs))
        .groupBy(F.col("key").alias(names["key"]), F.col("version").alias(names["version"]))
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias(names["removed"])))
    joined = docs.join(
        removed, named(docs, key).eqNullSafe(F.col(names["key"])) & (F.xxhash64(body) == F.col(names["version"])), "left")
    gone = F.col(names["removed"])

    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    columns = [
        F.when(gone.isNotNull(), _bound(_lines(body), kept)).otherwise(named(docs, text)).alias(text)
        if c == text else named(docs, c) for c in docs.columns if c.lower() != "n_removed_lines"]
    return joined.select(*columns, F.when(gone.isNotNull(), F.size(gone)).otherwise(0).cast("long").alias("n_removed_lines"))
