"""Removal of passages that a document with a smaller number holds too.

A window is a run of ``WINDOW`` words. To find the windows that occur in more
than one document without shuffling all of them, two passes are made:

1. Each task counts its windows in a count-min sketch; the tasks' sketches are
   merged. Collisions and counting can only add, so a window of two documents
   is never estimated below two. Neighbouring windows mostly share their
   smallest inner run of ``ANCHOR`` words, and the sketch counts that anchor
   once for all of them: a window's estimate is the count of its anchor.
2. Only windows estimated at two or more are grouped exactly, by a 64-bit hash
   of their words. Each task first settles what it can on its own, so that a
   very common passage leaves it once and not once per document.

The sketch has a fixed number of cells per character of text, up to
``MOST_CELLS``. On a corpus beyond that size it lets more windows through to
the exact pass; the result is the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinlake.llm import words as w
from pinlake.llm.columns import free_name, named

WINDOW, ANCHOR = 13, 7
MOST_CELLS = 1 << 30
_SEGMENT_BITS = 16
_HELD_WINDOWS = 2_000_000
_WORDS_PER_SHARD = 2_000_000


def _anchors(words: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows' places, and for runs of windows with one anchor: run of each window, anchors."""
    grams, _ = w.windows(words, ANCHOR)
    place = np.arange(len(grams))
    place = place[place + WINDOW <= np.repeat(words.first[1:], words.counts())]
    n = len(grams) - (WINDOW - ANCHOR)
    if not len(place):
        return place, place, np.zeros(0, np.uint64)
    smallest = grams[:n].copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        np.minimum(smallest, grams[k : k + n], out=smallest)
    smallest = smallest[place]
    opens = np.ones(len(place), bool)
    # A run ends with its text too, so that each document counts an anchor.
    opens[1:] = (smallest[1:] != smallest[:-1]) | (place[1:] != place[:-1] + 1)
    return place, np.cumsum(opens) - 1, smallest[opens]


def _cells(anchors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in both rows of a sketch of ``cells`` cells."""
    spread, half = w.mix(anchors), np.uint64(cells // 2 - 1)
    return (spread & half).astype(np.uint32), ((spread >> np.uint64(32)) & half).astype(np.uint32) + np.uint32(cells // 2)


def sketch(docs: DataFrame, cells: int, text: str = "text") -> bytes:
    """One bit per cell: set if two or more anchors fell into it."""
    tasks = docs.sparkSession.sparkContext.defaultParallelism

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in w.pieces(batch.column(0)):
                held += _cells(_anchors(w.split(part))[2], cells)
            if sum(map(len, held)) > 4 * _HELD_WINDOWS:
                yield from segments(held)
                held = []
        yield from segments(held)

    def segments(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """The cells hit, and those hit again, as places within each segment of the sketch."""
        if not held:
            return
        hit = np.sort(np.concatenate(held))
        again = np.unique(hit[1:][hit[1:] == hit[:-1]])
        hit = np.unique(hit)
        bounds = np.arange(0, cells + 1, 1 << _SEGMENT_BITS)
        a, b = np.searchsorted(hit, bounds), np.searchsorted(again, bounds)
        hit, again = hit.astype(np.uint16), again.astype(np.uint16)
        some = np.flatnonzero(np.diff(a))
        for i in range(0, len(some), 1024):
            rows = some[i : i + 1024]
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array(rows, pa.int32()),
                "hit": pa.array([hit[a[r] : a[r + 1]].tobytes() for r in rows], pa.binary()),
                "again": pa.array([again[b[r] : b[r + 1]].tobytes() for r in rows], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, hit, again in zip(*(c.to_pylist() for c in batch.columns)):
                own = counts.setdefault(segment, np.zeros(1 << _SEGMENT_BITS, np.uint8))
                for places in (hit, again):
                    places = np.frombuffer(places, np.uint16)
                    own[places] = np.minimum(own[places] + 1, 2)
        for segment, own in counts.items():
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([segment], pa.int32()), "bits": [np.packbits(own > 1).tobytes()]})

    merged = (
        docs.select(named(docs, text).cast("string")).mapInArrow(count, "segment int, hit binary, again binary")
        .repartition(max(tasks, cells >> 24), "segment").mapInArrow(merge, "segment int, bits binary"))
    bits = np.zeros((cells >> _SEGMENT_BITS, 1 << _SEGMENT_BITS - 3), np.uint8)
    for row in merged.toLocalIterator():  # MOST_CELLS bits at most
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.tobytes()


def _spans_by_document(doc: np.ndarray, tag: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows to remove, joined to spans of words, one row per document."""
    order = np.lexsort((place, tag, doc))
    doc, tag, place = doc[order], tag[order], place[order]
    other = np.ones(len(doc), bool)
    other[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1])
    opens = other.copy()
    opens[1:] |= place[1:] > place[:-1] + WINDOW
    start = np.flatnonzero(opens)
    end = np.append(start[1:], len(doc)) - 1
    spans = np.stack((place[start], place[end] + WINDOW), 1).astype(np.int32)
    rows = np.flatnonzero(other)
    cuts = np.append(np.searchsorted(start, rows), len(start))
    for i in range(0, len(rows), 4096):
        some = range(i, min(i + 4096, len(rows)))
        yield pa.RecordBatch.from_pydict({
            "doc": pa.array(doc[rows[i : i + 4096]], pa.int64()),
            "tag": pa.array(tag[rows[i : i + 4096]].astype(np.int32), pa.int32()),
            "spans": pa.array([spans[cuts[k] : cuts[k + 1]].tobytes() for k in some], pa.binary())})


def _first_documents(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window's document is the smallest of those with its key."""
    order = np.lexsort((doc, key))
    ordered = key[order]
    opens = np.ones(len(key), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    smallest = doc[order][opens][np.cumsum(opens) - 1]
    out = np.empty(len(key), bool)
    out[order] = doc[order] == smallest
    return out


_NOMINEES = "shard int, doc long, tag int, spans binary, keys binary, docs binary, tags binary, places binary"


def repeated_spans(docs: DataFrame, bits, cells: int, shards: int) -> DataFrame:
    """Rows (doc, tag, spans) of words to remove, from rows (key, tag, text)."""

    def nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.frombuffer(bits.value, np.uint8)
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            at = 0
            for part in w.pieces(batch.column("text")):
                words = w.split(part)
                place, run, anchors = _anchors(words)
                often = np.ones(len(anchors), bool)
                for cell in _cells(anchors, cells):
                    often &= (twice[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                place = place[often[run]] if len(place) else place
                text = np.searchsorted(words.first, place, "right") - 1
                rows = batch.slice(at, len(part))
                held.append((
                    w.windows(words, WINDOW)[0][place], rows.column("key").to_numpy()[text],
                    rows.column("tag").to_numpy()[text].astype(np.uint16), (place - words.first[text]).astype(np.int32)))
                at += len(part)
            if sum(len(h[0]) for h in held) > _HELD_WINDOWS:
                yield from settle(held)
                held = []
        yield from settle(held)

    def settle(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        """Remove what a smaller document of this task holds; send on the rest by key."""
        if not held:
            return
        key, doc, tag, place = (np.concatenate(x) for x in zip(*held))
        first = _first_documents(key, doc)
        late = ~first
        for batch in _spans_by_document(doc[late], tag[late], place[late]) if late.any() else ():
            yield _row(shard=pa.array(batch.column("doc").to_numpy() % shards, pa.int32()), **{
                n: batch.column(n) for n in ("doc", "tag", "spans")})
        key, doc, tag, place = key[first], doc[first], tag[first], place[first]
        shard = (key >> np.uint64(32)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        some = np.flatnonzero(np.diff(cuts))
        columns = {"keys": key[order], "docs": doc[order], "tags": tag[order], "places": place[order]}
        for i in range(0, len(some), 256):
            rows = some[i : i + 256]
            yield _row(shard=pa.array(rows, pa.int32()), **{
                n: pa.array([c[cuts[r] : cuts[r + 1]].tobytes() for r in rows], pa.binary()) for n, c in columns.items()})

    def _row(**columns: pa.Array) -> pa.RecordBatch:
        n = len(columns["shard"])
        kinds = {"shard": pa.int32(), "doc": pa.int64(), "tag": pa.int32()}
        names = [x.split()[0] for x in _NOMINEES.split(", ")]
        return pa.RecordBatch.from_arrays(
            [columns.get(x, pa.nulls(n, kinds.get(x, pa.binary()))) for x in names], names)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {"keys": [], "docs": [], "tags": [], "places": []}
        for batch in batches:
            settled = batch.filter(batch.column("keys").is_null())
            if settled.num_rows:
                yield settled.select(["doc", "tag", "spans"])
            for name, parts in held.items():
                parts += [x for x in batch.column(name).to_pylist() if x is not None]
        kinds = zip(held.values(), (np.uint64, np.int64, np.uint16, np.int32))
        key, doc, tag, place = (np.frombuffer(b"".join(parts), kind) for parts, kind in kinds)
        if len(key):
            late = ~_first_documents(key, doc)
            if late.any():
                yield from _spans_by_document(doc[late], tag[late], place[late])

    return (
        docs.mapInArrow(nominate, _NOMINEES).repartition(shards, "shard")
        .mapInArrow(decide, "doc long, tag int, spans binary"))


def _without(part: pa.Array, spans: list[list[bytes] | None]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words per text, words removed, and the words that stay joined by spaces."""
    words = w.split(part)
    change = np.zeros(len(words.hash) + 1, np.int32)
    for i, own in enumerate(spans):
        if own:
            pairs = np.frombuffer(b"".join(own), np.int32).reshape(-1, 2) + words.first[i]
            np.add.at(change, pairs[:, 0], 1)
            np.add.at(change, pairs[:, 1], -1)
    stays = np.cumsum(change[:-1]) == 0
    counts = words.counts()
    before = np.concatenate(([0], np.cumsum(stays)))
    kept = np.diff(before[words.first])
    start, length = words.start[stays], (words.end - words.start)[stays] + 1
    last = before[words.first[1:]][kept > 0] - 1
    length[last] -= 1  # no space after the last word
    at = np.concatenate(([0], np.cumsum(length)))
    out = np.full(at[-1], 32, np.uint8)
    source = np.arange(at[-1]) - np.repeat(at[:-1] - start, length)
    inside = np.ones(at[-1], bool)
    spaced = np.ones(len(length), bool)
    spaced[last] = False
    inside[at[1:][spaced] - 1] = False
    out[inside] = words.data[source[inside]]
    offsets = at[before[words.first]].astype(np.int32)
    text = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(out))
    return counts, counts - kept, text


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept``: the words left, one space between.

    A word goes if any window over it also starts in a document with a smaller
    ``key`` (a whole number; null is the smallest). Windows are judged on the
    texts as given. A null text has no words. Documents with equal keys never
    remove each other's words. Columns with these three names are replaced.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.length(named(docs, text).cast("string")))).first()[0] or 0
    cells = min(1 << max(20, math.ceil(math.log2(size / 2 + 1))), MOST_CELLS)
    shards = max(64, size // (6 * _WORDS_PER_SHARD))
    doc = F.coalesce(named(docs, key).cast("long"), F.lit(-(2**63)))
    # Tells apart rows that share a key but not a text.
    tag = F.pmod(F.xxhash64(named(docs, text).cast("string")), F.lit(65_536)).cast("int")
    slim = docs.select(doc.alias("key"), tag.alias("tag"), named(docs, text).cast("string").alias("text"))
    bits = spark.sparkContext.broadcast(sketch(slim, cells))
    names = [free_name(docs, x) for x in ("span_doc", "span_tag", "span_list")]
    spans = repeated_spans(slim, bits, cells, shards).groupBy(
        F.col("doc").alias(names[0]), F.col("tag").alias(names[1])).agg(F.collect_list("spans").alias(names[2]))

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in w.pieces(texts):
            counts, removed, kept = _without(part, spans.slice(at, len(part)).to_pylist())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), kept], ["n_words", "n_removed", "kept"]))
            at += len(part)
        return pa.concat_arrays(parts)

    result = free_name(docs, "result")
    joined = docs.join(spans, (doc == F.col(names[0])) & (tag == F.col(names[1])), "left")
    made = {"n_words", "n_removed", "kept"}
    return joined.withColumn(result, remove(named(docs, text).cast("string"), F.col(names[2]))).select(
        *(named(docs, c) for c in docs.columns if c.lower() not in made), F.col(f"{result}.*"))


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of what is left."""
    left = remove_repeated_passages(docs.select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
