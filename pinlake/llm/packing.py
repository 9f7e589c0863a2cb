"""Packing tokenized documents into training sequences.

Best-fit packing is planned over a histogram. Pieces of equal length are
interchangeable, so it is enough to know how many there are of each of the at
most ``capacity`` lengths: the plan is made on those counts, however many
documents there are, and says for each length which ranks go to which
sequences and places. Documents then find their place by joining their rank
within their length with the plan.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinlake.llm.columns import free_name, named
from pinlake.session import work_dir

CAPACITY = 2048
END_OF_TEXT = 0
# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The one special token of the vocabulary, which has the id after its last merge.
MARK = "<|endoftext|>"
_KNOWN_WORDS = 150_000
_STRETCH = 1 << 16


class WordTokens(dict):
    """A word with the space before it, to its token ids as packed 32-bit numbers.

    The vocabulary joins a space to what stands before it only between no-break
    spaces. Any other text can be cut before each single space, and the parts
    looked up on their own.
    """

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        self.encoder = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.mark = np.uint32(max(ranks.values()) + 1).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoder.encode_ordinary(word), np.uint32).tobytes()
        if len(word) < 40:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a text. The mark of the vocabulary's special token is that token."""
        return self.mark.join(map(self._encode_ordinary, text.split(MARK)))

    def _encode_ordinary(self, text: str) -> bytes:
        # How a run of spaces is split and merged can depend on all of it.
        if "  " in text or "\u00a0" in text:
            return np.array(self.encoder.encode_ordinary(text), np.uint32).tobytes()
        if len(self) > _KNOWN_WORDS:
            self.clear()
        out, at = [], 0
        while (cut := text.find(" ", at + _STRETCH)) >= 0:  # a long text is never split into words as a whole
            out.append(self._words(text[at:cut]))
            at = cut
        return b"".join([*out, self._words(text[at:])])

    def _words(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


_tokens: dict[int, WordTokens] = {}


def cut_texts(texts: pa.Array, known: WordTokens, capacity: int) -> pa.Array:
    """Lists of (start, tokens) for a column of texts; the ids of all texts share one buffer."""
    end = np.uint32(END_OF_TEXT).tobytes()
    starts, bounds, offsets, ids = [], [0], [0], bytearray()
    for value in texts:
        before = len(ids)
        ids += known.encode(value.as_py() or "")
        ids += end
        first = (len(ids) - before - 1) % (4 * capacity) + 1
        ends = range(before + first, len(ids) + 1, 4 * capacity)
        starts += [0, *((e - before) // 4 for e in ends[:-1])]
        bounds += ends
        offsets.append(len(starts))
    tokens = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(np.array(bounds, np.int32)), pa.py_buffer(ids)])
    rows = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), tokens], ["start", "tokens"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


def token_pieces(docs: DataFrame, vocabulary: bytes, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Tokenize each text, end it with id 0, and cut it into pieces of at most ``capacity``.

    Only the first piece may be shorter. Replaces the text by ``piece`` (from
    0), ``start`` (tokens before it), ``length`` and ``tokens`` (little-endian
    32-bit ids). A null text is an empty one: a single id 0.
    """

    @F.arrow_udf("array<struct<start:long,tokens:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        if not _tokens:
            _tokens[0] = WordTokens(vocabulary)
        return cut_texts(texts, _tokens[0], capacity)

    made = {text.lower(), "piece", "start", "length", "tokens"}
    kept = [named(docs, c) for c in docs.columns if c.lower() not in made]
    found = free_name(docs, "found")
    rows = docs.select(*kept, F.posexplode(cut(named(docs, text).cast("string"))).alias("piece", found))
    return rows.select(
        *kept, "piece", f"{found}.start", (F.octet_length(f"{found}.tokens") / 4).cast("long").alias("length"),
        f"{found}.tokens")


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Rows of (length, first rank, ranks, pieces per sequence, first sequence,
    offset): rank r of the length goes to sequence ``first + (r - first rank)
    // per sequence``, at ``offset`` plus the pieces of that row before it.
    Sequences that are filled alike form one group, so the number of rows
    depends on the number of lengths, not of pieces.
    """
    open_: list[tuple[int, int, int]] = []  # room left, first sequence, sequences
    rows, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, after = counts[length], 0, []
        for room, first, n in sorted(open_):
            each = room // length
            if not left or not each:
                after.append((room, first, n))
                continue
            placed = min(left, each * n)
            rows.append((length, rank, placed, each, first, capacity - room))
            full, part = divmod(placed, each)
            after += [(room - each * length, first, full), (room - part * length, first + full, 1 if part else 0),
                      (room, first + full + bool(part), n - full - bool(part))]
            left, rank = left - placed, rank + placed
        if left:
            each = capacity // length
            n = math.ceil(left / each)
            rows.append((length, rank, left, each, sequences, 0))
            full, part = divmod(left, each)
            after += [(capacity - each * length, sequences, full),
                      (capacity - part * length, sequences + full, 1 if part else 0)]
            sequences += n
        open_ = [x for x in after if x[0] and x[2]]
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    ``pieces`` must give the same rows each time it is read, as a written table
    does, and have a column ``row`` that numbers them. Ranks are counted within
    shares of each length, so that one very common length is not one task.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64("row"), F.lit(shares)).alias("share")
    slim = pieces.select("row", "length", share)
    sizes = slim.groupBy("length", "share").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan(counts, capacity), "slot_length long, first long, n long, each long, sequence long, place long")
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("row"))
    ranked = slim.withColumn("own", own - 1).join(before, ["length", "share"]).select(
        "row", "length", (F.col("own") + F.col("before")).alias("rank"))
    nth = F.col("rank") - F.col("first")
    # The plan has a few rows per length, whatever the size of the corpus.
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (nth >= 0) & (nth < F.col("n")))
    placed = placed.select(
        "row", (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"))
    return pieces.join(placed, "row").drop("row")


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, keep_tokens: bool = True) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece, with its sequence and offset.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``tokens`` if they are to be kept, ``sequence_id`` and ``offset``.
    """
    spark = docs.sparkSession
    cut = token_pieces(docs.select("doc_id", "text"), vocabulary, capacity=capacity)
    path = work_dir(spark, "pieces")
    cut.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "piece", "start", "length",
        F.crc32("tokens").alias("ids_crc32"), *(["tokens"] if keep_tokens else [])).write.parquet(path)
    return pack(spark.read.parquet(path), capacity)
