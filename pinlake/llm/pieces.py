"""SentencePiece encoding with seeded merge-dropout, and decoding.

A text is segmented by merging neighbouring pieces, best score first. With
dropout, each merge that comes up is skipped or not by a draw of its own, so a
word is cut in different ways from place to place, all of which decode to the
same text. Draws are a hash of the seed, the key of the text and the place of
the word in it: the same call gives the same ids on every machine and retry.

What a word becomes if no merge is skipped is remembered. The words of a batch
that have one skipped, and those not met before, are merged side by side: each
step makes the next merge of all of them at once.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Collection, Iterable
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinlake.llm.columns import named
from pinlake.llm.words import mix

SPACE = "▁"
#: Spaces lead the word they belong to; only runs at the end of a text stand alone.
_SEGMENT = re.compile(" *[^ ]+| +")
_KNOWN_SEGMENTS = 100_000
_TEXTS_AT_ONCE = 250
_SHORT = 64  # characters of a segment that is merged together with others
_TOGETHER = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Ids that no piece has: the border of a segment, a letter without a piece, and what went into a merge.
_BORDER, _UNKNOWN, _MERGED = 0xFFFFF, 0xFFFFE, -1
_NEVER = np.int32(2**31 - 1)


class PieceModel:
    """The pieces and merges of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain, scores = {}, {}
        self.byte_ids, self.bytes_of = [0] * 256, [b""] * sp.get_piece_size()
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                plain[piece], scores[piece] = i, -sp.get_score(i)
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        self.id_of = {" " if c == SPACE else c: i for c, i in plain.items() if len(c) == 1}
        # Both ids of a merge to the place of the merged piece by score, and its id.
        place = {score: n for n, score in enumerate(sorted(set(scores.values())))}
        self.merges = {
            plain[piece[:k]] << 20 | plain[piece[k:]]: (place[scores[piece]], i)
            for piece, i in plain.items() for k in range(1, len(piece))
            if piece[:k] in plain and piece[k:] in plain
        }
        # The same as arrays, to look up many pairs at once.
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.results = np.array([self.merges[pair] for pair in self.pairs.tolist()], np.int32).reshape(-1, 2)
        self.letters = np.full(0x110000, _UNKNOWN, np.int32)
        self.letters[:128] = self.byte_ids[:128]  # a letter of one byte without a piece is that byte
        self.letters[[ord(c) for c in self.id_of]] = list(self.id_of.values())
        self.joined = pa.array(self.bytes_of, pa.binary())
        # Nothing merges with a line break that is no piece.
        self.splits_lines = "\n" not in self.id_of

    def segment(self, text: str, skipped: Collection[int] = ()) -> tuple[list[int], int]:
        """Ids of one segment, and how many merges were tried; those numbered in ``skipped`` are not made.

        Merges are tried by an agenda: best score first, then leftmost.
        """
        n, merges = len(text), self.merges
        # A literal space mark has no id here and goes byte by byte, or it would turn into a space.
        ids = [self.id_of.get(c, -1) for c in text]
        left, right = list(range(-1, n - 1)), [*range(1, n), n]
        bits = n.bit_length()
        low = (1 << bits) - 1
        agenda, tried = [], 0
        fresh = [(i, i + 1) for i in range(n - 1)]
        while True:
            for i, j in fresh:
                merge = merges.get(ids[i] << 20 | ids[j])
                if merge:
                    heapq.heappush(agenda, (merge[0] << bits | i) << bits | j)
            if not agenda:
                break
            fresh = ()
            top = heapq.heappop(agenda)
            i, j = top >> bits & low, top & low
            if right[i] != j:
                continue
            merge = merges.get(ids[i] << 20 | ids[j])
            if not merge or merge[0] != top >> 2 * bits:
                continue  # one of the two has grown since
            tried += 1
            if tried - 1 in skipped:
                continue
            ids[i], right[i], right[j] = merge[1], right[j], -1
            after, before = right[i], left[i]
            fresh = []
            if before >= 0:
                fresh.append((before, i))
            if after < n:
                left[after] = i
                fresh.append((i, after))
        out, i = [], 0
        while i < n:
            if ids[i] >= 0:
                out.append(ids[i])
            else:
                out += [self.byte_ids[b] for b in text[i].encode()]
            i = right[i]
        return out, tried

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place by score and id of the merge of each pair; ``_NEVER`` if there is none."""
        pair = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair)[..., None], self.results[at], _NEVER)

    def segment_many(self, texts: list[str], skips: Skips) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many short segments in a row, how many each has, and how many merges it tried.

        The same as ``segment`` of each, with the merges that ``skips`` names left out.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        letters = self.letters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        first = np.cumsum(sizes) - sizes
        order = np.argsort(sizes, kind="stable")
        found, counts, tried = [], np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for at in range(0, len(order), _TOGETHER):
            rows = order[at : at + _TOGETHER]
            width = int(sizes[rows[-1]])
            inside = np.arange(width) < sizes[rows, None]
            ids = np.full((len(rows), width + 2), _BORDER, np.int32)
            ids[:, 1:-1][inside] = letters[(first[rows, None] + np.arange(width))[inside]]
            tried[rows] = self._merge_all(ids, skips.of(rows))
            left = (ids != _MERGED) & (ids != _BORDER)
            counts[rows] = left.sum(1)
            found.append(ids[left])
        starts = np.zeros(len(texts), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return _slices(np.concatenate(found or [np.zeros(0, np.int32)]), starts, counts), counts, tried

    def _merge_all(self, ids: np.ndarray, skips: Skips) -> np.ndarray:
        """Merge each row of ``ids`` in place; returns the number of merges tried."""
        n, width = ids.shape
        after, before = (np.tile(np.arange(width) + step, (n, 1)) for step in (1, -1))
        merges = np.full((n, width, 2), _NEVER)
        merges[:, :-1] = self._merge_of(ids[:, :-1], ids[:, 1:])
        place, merged = np.ascontiguousarray(merges[..., 0]), np.ascontiguousarray(merges[..., 1])
        tried, rows = np.zeros(n, np.int64), np.arange(n)
        while len(rows):
            i = place[rows].argmin(1)  # the leftmost of the best
            some = place[rows, i] != _NEVER
            rows, i = rows[some], i[some]
            skip = skips.at(rows, tried[rows])
            tried[rows] += 1
            place[rows[skip], i[skip]] = _NEVER
            r, i = rows[~skip], i[~skip]
            gone, h = after[r, i], before[r, i]
            j = after[r, gone]
            ids[r, i], ids[r, gone], place[r, gone] = merged[r, i], _MERGED, _NEVER
            after[r, i], before[r, j] = j, i
            for a, b in ((h, i), (i, j)):
                new = self._merge_of(ids[r, a], ids[r, b])
                place[r, a], merged[r, a] = new[:, 0], new[:, 1]
        return tried

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; the space that encoding put in front is taken off."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _segments(text: str | None, splits_lines: bool) -> list[str]:
    """A text cut where no piece can cross; none for an empty text.

    Each segment starts with a space, which is left out, or with a line break if these split.
    """
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        found = [s[1:] for s in _SEGMENT.findall(" " + text)]
        if not splits_lines:
            return found
        return [("\n" if k else "") + part for s in found for k, part in enumerate(s.split("\n"))]
    return (text.replace("\n", " \n") if splits_lines else text).split(" ")


def _slices(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[start : start + count]`` of each start and count, one after the other."""
    shift = starts - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(int(counts.sum()))]


def _gaps(draws: np.ndarray, nth: int | np.ndarray, dropout: float) -> np.ndarray:
    """How many merges are made before the ``nth`` next skip, for the draws of some words."""
    mixed = mix(draws + np.asarray(nth + 1).astype(np.uint64) * _STEP)
    share = ((mixed >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53
    with np.errstate(divide="ignore"):
        return np.minimum(np.log(share) / np.log1p(-dropout), 1 << 30).astype(np.int64)


class Skips:
    """Which merges of some words are skipped, by the draw of each word; none without draws."""

    def __init__(self, draws: np.ndarray | None = None, dropout: float = 0.0):
        self.draws, self.dropout = draws if dropout else None, dropout
        if self.draws is not None:
            self.nth = np.zeros(len(draws), np.int64)
            self.next = _gaps(draws, 0, dropout)

    def of(self, rows: np.ndarray) -> Skips:
        return Skips() if self.draws is None else Skips(self.draws[rows], self.dropout)

    def at(self, rows: np.ndarray, tried: np.ndarray) -> np.ndarray:
        """Whether each row skips the merge that comes after ``tried`` others. Called for every merge in turn."""
        if self.draws is None:
            return np.zeros(len(rows), bool)
        skip = self.next[rows] == tried
        due = rows[skip]
        self.nth[due] += 1
        self.next[due] = tried[skip] + 1 + _gaps(self.draws[due], self.nth[due], self.dropout)
        return skip


class Segments:
    """What segments met so far become without skips. Their ids lie in one array."""

    def __init__(self, model: PieceModel, dropout: float):
        self.model, self.dropout = model, dropout
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.start, self.count, self.tried = (np.zeros(0, np.int64) for _ in range(3))

    def _text(self, segment: str) -> str:
        """A segment with the space that was left out in front of it."""
        return segment if self.model.splits_lines and segment[:1] == "\n" else " " + segment

    def _learn(self, segments: list[str]) -> None:
        ids, count, tried = self.model.segment_many([self._text(s) for s in segments], Skips())
        self.number.update(zip(segments, range(len(self.number), len(self.number) + len(segments))))
        self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(count) - count))
        self.ids = np.concatenate((self.ids, ids))
        self.count, self.tried = np.concatenate((self.count, count)), np.concatenate((self.tried, tried))

    def merge_drawn(self, segment: str, draw: np.uint64) -> np.ndarray:
        """The ids of one segment, worked out on its own; letters without a piece become bytes."""
        most = 3 * len(segment) + 3  # merges that can come up
        gaps = _gaps(np.full(most, draw), np.arange(most), self.dropout) if self.dropout else np.zeros(0, np.int64)
        return np.array(self.model.segment(self._text(segment), set((np.cumsum(gaps + 1) - 1).tolist()))[0], np.int32)

    def encode(self, segments: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments in a row, and how many each has, with a draw for each."""
        if len(self.number) > _KNOWN_SEGMENTS:
            self._forget()
        if new := [s for s in set(segments) - self.number.keys() if len(s) < _SHORT]:
            self._learn(new)
        form = np.fromiter(map(self.number.get, segments, repeat(-1)), np.int64, len(segments))
        single = form < 0
        start, count = (np.where(single, 0, values[form]) if len(values) else np.zeros(len(form), np.int64)
                        for values in (self.start, self.count))
        parts = [self.ids]
        if self.dropout and len(self.tried):
            varied = np.flatnonzero(~single & (_gaps(draws, 0, self.dropout) < self.tried[form]))
            ids, sizes, _ = self.model.segment_many(
                [self._text(segments[i]) for i in varied.tolist()], Skips(draws[varied], self.dropout))
            start[varied], count[varied] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
            parts.append(ids)
        unknown = np.zeros(len(form), bool)
        ids = np.concatenate(parts)
        if (ids == _UNKNOWN).any():
            whole = np.repeat(np.arange(len(form)), count)
            unknown[whole[_slices(ids, start, count) == _UNKNOWN]] = True
        at = len(ids)
        for i in np.flatnonzero(single | unknown).tolist():
            parts.append(self.merge_drawn(segments[i], draws[i]))
            start[i], count[i] = at, len(parts[-1])
            at += len(parts[-1])
        return _slices(np.concatenate(parts), start, count), count


def read_model(path: str) -> bytes:
    """A model file of this machine, to be sent to the tasks (half a megabyte or so)."""
    with open(path, "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, model: bytes, key: str, text: str = "text", into: str = "piece_ids",
    dropout: float = 0.1, seed: int = 0,
) -> DataFrame:
    """Add the piece ids of every text; null for a null text, none for an empty one.

    ``key`` names the column that sets a text's draws, such as its id. With
    ``dropout`` 0 the ids are the model's own best segmentation. A column that
    is already named ``into`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def cut(texts: pa.Array, keys: pa.Array) -> pa.Array:
        known = _known_segments(model, dropout)
        found, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        own = keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        for first in range(0, len(texts), _TEXTS_AT_ONCE):
            some = [_segments(t, known.model.splits_lines) for t in texts.slice(first, _TEXTS_AT_ONCE).to_pylist()]
            counts = np.array([len(s) for s in some])
            ends = np.cumsum(counts)
            place = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
            draws = mix(np.repeat(own[first : first + len(some)], counts) + place.astype(np.uint64) * _STEP)
            ids, each = known.encode([s for segments in some for s in segments], draws)
            found.append(ids)
            sizes.append(np.diff(np.concatenate(([0], np.cumsum(each)))[np.concatenate(([0], ends))]))
        offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found)), mask=texts.is_null())

    # Declared so, Spark runs it once even if several columns build on its result.
    return docs.withColumn(into, cut.asNondeterministic()(
        named(docs, text).cast("string"), F.xxhash64(named(docs, key).cast("string"), F.lit(seed))))


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> PieceModel:
    return PieceModel(model)


_state: dict = {}


def _known_segments(model: bytes, dropout: float) -> Segments:
    """The segments known so far, kept between the batches of a Python worker."""
    key = (zlib.crc32(model), len(model), dropout)
    if key not in _state:
        _state.clear()
        _state[key] = Segments(_pieces(model), dropout)
    return _state[key]


def decode(docs: DataFrame, model: bytes, ids: str = "piece_ids", into: str = "text") -> DataFrame:
    """Add the text of a column of piece ids; null for null, empty for none."""

    @F.arrow_udf("string")
    def join(ids: pa.Array) -> pa.Array:
        pieces = _pieces(model)
        texts = []
        for first in range(0, len(ids), _TEXTS_AT_ONCE):
            part = ids.slice(first, _TEXTS_AT_ONCE)
            joined = pieces.joined.take(part.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int32)
            ends = ends[np.cumsum([0, *(n or 0 for n in part.value_lengths().to_pylist())])].tolist()
            data = memoryview(joined.buffers()[2] or b"")
            texts += [str(data[a:b], "utf-8", "replace")[1:] for a, b in zip(ends, ends[1:])]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return docs.withColumn(into, join(named(docs, ids)))


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Every document's varied piece ids, decoded again to show that nothing was lost."""
    cut = encode(docs.select("doc_id", "text"), model, "doc_id")
    back = decode(cut, model, into="decoded")
    return back.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
        F.col("text").eqNullSafe(F.col("decoded")).alias("lossless"))
