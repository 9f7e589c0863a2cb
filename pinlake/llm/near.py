"""Near-duplicate texts: a join on the Jaccard similarity of their word runs.

Two texts are linked if the sets of their runs of ``SHINGLE`` words have a
similarity of at least ``THRESHOLD``. All links are found in four steps:

1. Equal texts become one. Each different text gets a MinHash signature.
2. Texts that agree on one of ``BANDS`` bands of the signature are candidates.
   Their signatures are compared a few values at a time, and a pair is dropped
   as soon as the posterior probability that it reaches the threshold falls
   below ``TOLERANCE``. Pairs that pass join their texts to a candidate group.
3. Inside each candidate group every pair is verified exactly, on the sets.
4. Texts that verified links connect, directly or over others, form a class.

No step lists the pairs of a group. Large groups are compared block by block,
and what leaves a task is one row per text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinlake.llm import words as w
from pinlake.llm.columns import free_name, named
from pinlake.session import cut_lineage, work_dir

SHINGLE, THRESHOLD = 5, 0.8
BANDS, BAND_VALUES = 32, 5
VALUES = BANDS * BAND_VALUES
STEP = 32
TOLERANCE = 1e-6
TEXTS_PER_BLOCK = 512
#: Parts that the rows of one key are dealt to where they are joined with a row of their own.
SHARES = 64
_SHINGLES_AT_ONCE = 8192

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, VALUES).astype(np.uint32)


def shingles(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's begin.

    A text of fewer words has one run, all its words; one without words has none.
    """
    words = w.split(part)
    counts = words.counts()
    keys, whole = w.windows(words, SHINGLE)
    text = np.repeat(np.arange(len(part)), counts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    for i in short:
        at = words.first[i]
        key = np.uint64(counts[i])
        for h in words.hash[at : words.first[i + 1]]:
            key = w.mix(np.array([key ^ h]))[0]
        keys[at], whole[at] = key, True
    return keys[whole], np.searchsorted(text[whole], np.arange(len(part) + 1))


def signatures(part: pa.Array) -> list[bytes | None]:
    """MinHash values of each text, 16 bits each; none for a text without words."""
    keys, first = shingles(part)
    some = np.flatnonzero(np.diff(first))
    out: list[bytes | None] = [None] * len(part)
    if len(some):
        low = (keys >> np.uint64(32)).astype(np.uint32)
        values = np.empty((VALUES, len(some)), np.uint16)
        for k in range(VALUES):
            values[k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], first[some])
        for i, row in zip(some, np.ascontiguousarray(values.T)):
            out[i] = row.tobytes()
    return out


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(values compared, matches needed to go on), for each step of a comparison.

    With a uniform prior, the similarity of a pair with m matches in n values
    has a Beta posterior, and reaches t with the probability that at most m of
    n + 1 trials succeed at rate t.
    """
    steps = []
    for n in range(STEP, VALUES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def candidate_roots(values: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """For texts of one band, the first text each is connected to by pairs that are not dropped.

    Each text is compared only with those not yet connected to anything, so a
    group of alike texts costs about one comparison per text.
    """
    root = np.full(len(values), -1)
    for start in range(len(values)):
        if root[start] >= 0:
            continue
        root[start], waiting = start, [start]
        while waiting:
            own = values[waiting.pop()]
            rest = np.flatnonzero(root < 0)
            matches, before = np.zeros(len(rest), np.int64), 0
            for n, least in steps:
                if not len(rest):
                    break
                matches = matches + (values[rest, before:n] == own[before:n]).sum(1)
                rest, matches, before = rest[matches >= least], matches[matches >= least], n
            root[rest] = start
            waiting += rest.tolist()
    return root


def verified_links(
    sets: list[np.ndarray], block: np.ndarray | None = None, threshold: float = THRESHOLD
) -> np.ndarray:
    """Which pairs of sets reach the threshold; with ``block`` given, only those of different blocks."""
    sizes = np.array([len(s) for s in sets])
    columns, of = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(of, minlength=len(columns)) > 1
    of, row = (np.cumsum(shared) - 1)[of[shared[of]]], row[shared[of]]
    order = np.argsort(of, kind="stable")
    of, row = of[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), _SHINGLES_AT_ONCE):
        a, b = np.searchsorted(of, (at, at + _SHINGLES_AT_ONCE))
        held = np.zeros((len(sets), min(_SHINGLES_AT_ONCE, int(of[b - 1]) - at + 1)), np.float32)
        held[row[a:b], of[a:b] - at] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    links = common >= threshold * union - 1e-6
    np.fill_diagonal(links, False)
    if block is not None:
        links &= block[:, None] != block[None, :]
    return links


def link_roots(links: np.ndarray) -> np.ndarray:
    """The first text that each is connected to by links."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            root[start], waiting = start, [start]
            while waiting:
                found = np.flatnonzero(links[waiting.pop()] & (root < 0))
                root[found] = start
                waiting += found.tolist()
    return root


def in_blocks(members: DataFrame, group: str, size: int = TEXTS_PER_BLOCK) -> DataFrame:
    """Deal the members of each group to blocks, and each member to all pairs of blocks with its own.

    Adds ``low``, ``high`` (the pair of blocks) and ``block`` (the own one).
    Rows of one (group, low, high) come one after the other in a partition.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("blocks")).filter(
        F.col("blocks") > 1)
    dealt = members.join(sizes, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return dealt.select("*", other).select(
        *members.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    ).repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", "text")


def each_group(
    members: DataFrame, group: str, schema: str, work: Callable[[pa.RecordBatch], pa.RecordBatch | None]
) -> DataFrame:
    """Call ``work`` on the rows of each pair of blocks in turn, as ``in_blocks`` leaves them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in (group, "low", "high")], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            made = []
            for a, b in zip(cuts, cuts[1:]):
                if last is not None and (keys[a] != last).any():
                    made.append(work(pa.concat_batches(waiting)))
                    waiting = []
                waiting.append(batch.slice(a, b - a))
                last = keys[a]
            yield from _joined(made)
        if waiting:
            yield from _joined([work(pa.concat_batches(waiting))])

    return members.mapInArrow(run, schema)


def _joined(batches: list[pa.RecordBatch | None]) -> list[pa.RecordBatch]:
    batches = [b for b in batches if b is not None]
    return [pa.concat_batches(batches)] if batches else []


def share_of(column: str) -> Column:
    """The share, out of ``SHARES``, that a row of a common key is dealt to."""
    return F.pmod(F.xxhash64(column), F.lit(SHARES)).cast("int").alias("share")


def with_least(rows: DataFrame, key: str, spread: str, least: Column) -> DataFrame:
    """Every row with ``least``, the minimum over all rows of its key, in a column ``m``.

    The minimum is sent to each share in which the key has rows, so rows of a
    very common key stay spread over tasks. ``spread`` tells them apart.
    """
    dealt = rows.withColumn("share", share_of(spread))
    found = dealt.groupBy(key).agg(F.min(least).alias("m"), F.collect_set("share").alias("shares"))
    return dealt.join(found.select(key, "m", F.explode("shares").alias("share")), [key, "share"]).drop("share")


def components(edges: DataFrame) -> DataFrame:
    """``text`` and ``root``: the smallest text that edges connect it to. Unconnected texts are left out.

    ``edges`` has two columns, ``a`` and ``b``. Each round moves every text's
    edges to the smallest neighbour, from larger texts and then from smaller
    ones, until each component is a star around its smallest text.
    """
    edges = cut_lineage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = with_least(both, "a", "b", F.least("a", "b")).filter("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        moved = F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))
        edges = cut_lineage(with_least(large, "a", "b", F.col("b")).select(F.inline(moved)).filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("text"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``class_id``, ``n_copies`` and ``n_links``.

    ``class_id`` is the smallest key of the class; a text that is like no other
    is a class of its own, with its equal copies. ``n_copies`` counts the
    documents with the same text, this one included, and ``n_links`` the
    different texts linked to it. Texts without a word (null, empty, blank) are
    linked to nothing: each keeps its own key as class. Keys are whole numbers;
    rows that share a key are told apart by their texts.
    """
    return _classified(docs, key, text).select(F.col("doc").alias(key), "class_id", "n_copies", "n_links")


def _classified(docs: DataFrame, key: str, text: str) -> DataFrame:
    """What ``near_duplicates`` tells of each row, its text's hashes, and whether it is the ``first`` of its class."""
    spark = docs.sparkSession
    body = named(docs, text).cast("string")

    @F.arrow_udf("binary")
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array([s for part in w.pieces(texts) for s in signatures(part)], pa.binary())

    path = work_dir(spark, "signatures")
    docs.select(
        F.monotonically_increasing_id().alias("row"), named(docs, key).cast("long").alias("doc"),
        F.xxhash64(body).alias("hash"), F.xxhash64(body, F.lit(1)).alias("check"), sign(body).alias("signature"),
    ).write.parquet(path)
    signed = spark.read.parquet(path).withColumn("share", share_of("row"))
    texts = signed.filter(F.col("signature").isNotNull()).groupBy("hash", "check").agg(
        F.min("row").alias("text"), F.min("doc").alias("doc"), F.count("*").alias("n_copies"),
        F.collect_set("share").alias("shares"))
    texts = cut_lineage(texts)

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring("signature", b * 2 * BAND_VALUES + 1, F.lit(2 * BAND_VALUES))))
    different = signed.join(texts.select(F.col("text").alias("row")), "row", "left_semi").select(
        F.col("row").alias("text"), "signature")
    banded = different.select("text", F.explode(bands).alias("band"))
    met = banded.groupBy("band").count().filter("count > 1").select("band")
    meetings = banded.join(met, "band").join(different, "text")
    steps = least_matches()

    def compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        values = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        ids = rows.column("text").to_numpy()
        root = candidate_roots(values, steps)
        some = root != np.arange(len(root))
        return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[root[some]])], ["a", "b"])

    groups = components(each_group(in_blocks(meetings, "band", 4 * TEXTS_PER_BLOCK), "band", "a long, b long", compare))

    @F.arrow_udf("binary")
    def shingle_set(texts: pa.Array) -> pa.Array:
        out = []
        for part in w.pieces(texts):
            keys, first = shingles(part)
            out += [np.unique(keys[a:b]).tobytes() for a, b in zip(first, first[1:])]
        return pa.array(out, pa.binary())

    grouped = cut_lineage(groups.join(texts, "text").select("text", "root", "doc", "hash", "check"))
    bodies = docs.select(named(docs, key).cast("long").alias("doc"), body.alias("body")).withColumns(
        {"hash": F.xxhash64("body"), "check": F.xxhash64("body", F.lit(1))})
    same = (bodies.hash == grouped.hash) & (bodies.check == grouped.check) & bodies.doc.eqNullSafe(grouped.doc)
    sets = bodies.join(grouped, same).select("text", "root", shingle_set("body").alias("set"))

    def verify(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids, own = np.unique(rows.column("text").to_numpy(), return_index=True)  # equal rows repeat
        sets = rows.column("set").take(pa.array(own)).to_pylist()
        within = rows.column("low")[0] == rows.column("high")[0]
        block = None if within else rows.column("block").to_numpy()[own]
        links = verified_links([np.frombuffer(s, np.uint64) for s in sets], block)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(ids[link_roots(links)]), pa.array(links.sum(1).astype(np.int64))], ["a", "b", "links"])

    verified = cut_lineage(each_group(in_blocks(sets, "root"), "root", "a long, b long, links long", verify))
    links = verified.groupBy(F.col("a").alias("text")).agg(F.sum("links").alias("n_links"))
    classes = components(verified.select("a", "b"))
    led = with_least(classes.join(texts.select("text", "doc"), "text"), "root", "text", F.struct("doc", "text")).select(
        "text", F.col("m.doc").alias("class_id"), F.col("m.text").alias("first_text"))
    known = (
        texts.join(led, "text", "left").join(links, "text", "left")
        .select("hash", "check", F.explode("shares").alias("share"), "n_copies", F.coalesce("class_id", "doc").alias("class_id"),
                (F.coalesce("first_text", "text") == F.col("text")).alias("leads"),
                F.coalesce("n_links", F.lit(0)).alias("n_links")))
    wordless = F.col("signature").isNull()
    return signed.join(known, ["hash", "check", "share"], "left").select(
        "doc", "hash", "check", F.when(wordless, F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (wordless | (F.col("leads") & F.col("doc").eqNullSafe(F.col("class_id")))).alias("first"))


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest key of every class, with all its columns; repeated rows once.

    Documents are found again, and repeated ones dropped, by the same columns, so
    that their texts are shuffled once.
    """
    own = [free_name(docs, name) for name in ("own_key", "own_keyless", "own_hash", "own_check")]

    def told_apart(key: Column, *hashes: Column) -> list[Column]:
        return [c.alias(name) for c, name in zip((F.coalesce(key, F.lit(0)), key.isNull(), *hashes), own)]

    first = _classified(docs, key, text).filter("first").select(*told_apart(F.col("doc"), F.col("hash"), F.col("check")))
    body = named(docs, text).cast("string")
    marks = told_apart(named(docs, key).cast("long"), F.xxhash64(body), F.xxhash64(body, F.lit(1)))
    return docs.select("*", *marks).join(first, own, "left_semi").dropDuplicates(own).drop(*own)
