"""Packing of instruction examples into sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss. Each example is a vector of these three demands, and each open
sequence a vector of what is left of its limits. The example that fits and has
the largest dot product with the room left is placed next: it uses most of what
the sequence has most of, so no limit runs out long before the others.

If no whole example fits, the head of one fills the sequence. A sequence that
cannot be filled ends at a power of two, a length that needs no padding, and
what is cut off waits for the next one. Every task packs the examples that it
reads; tokens are never shuffled, and a task holds a bounded number of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinlake.llm.columns import named
from pinlake.llm.packing import WordTokens

END_OF_EXAMPLE = 1
WAITING = 1024
_TASK_BITS = 40


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` to ``end`` of an example; those from ``loss_from`` on bear loss."""

    key: object
    ids: bytes
    start: int
    end: int
    loss_from: int

    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, self.end - max(self.start, min(self.loss_from, self.end))

    def head(self, room: np.ndarray) -> int:
        """How many of its first tokens fit into the room."""
        prompt = max(self.loss_from - self.start, 0)
        return int(min(self.end - self.start, room[0], prompt + room[2]))

    def cut(self, n: int) -> tuple[Piece, Piece]:
        at = self.start + n
        return replace(self, end=at), replace(self, start=at)


class Packer:
    """Examples that wait for a place, and the sequences made of them."""

    def __init__(self, limits: Limits, waiting: int = WAITING):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.most = waiting
        self.waiting: list[Piece] = []
        # Pieces that a closed sequence gives back may exceed the number that wait.
        self.demands = np.zeros((waiting + limits.segments + 1, 3), np.int64)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take one more example; gives the sequences that are ready."""
        while (np.array(piece.demand()) > self.limits).any():
            head, piece = piece.cut(_unpadded(piece.head(self.limits), self.limits[0]))
            yield [head]
        self._wait(piece)
        while len(self.waiting) >= self.most:
            yield self._sequence()

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences of all that still waits."""
        while self.waiting:
            yield self._sequence()

    def _wait(self, piece: Piece) -> None:
        self.demands[len(self.waiting)] = piece.demand()
        self.waiting.append(piece)

    def _take(self, i: int) -> Piece:
        piece, last = self.waiting[i], self.waiting.pop()
        if i < len(self.waiting):
            self.waiting[i], self.demands[i] = last, self.demands[len(self.waiting)]
        return piece

    def _best(self, room: np.ndarray) -> int | None:
        """The waiting example that fits whole and lies closest to the direction of the room."""
        demands = self.demands[: len(self.waiting)]
        score = np.where((demands <= room).all(1), demands @ (room / self.limits**2), -1.0)
        i = int(score.argmax())
        return i if score[i] >= 0 else None

    def _sequence(self) -> list[Piece]:
        room, taken = self.limits.copy(), []
        while room[:2].all() and self.waiting:
            i = self._best(room)
            if i is None or (room[1] == 1 and self.demands[i, 0] < room[0]):
                # The longest example gives its head if that fills the sequence.
                longest = int(self.demands[: len(self.waiting), 0].argmax())
                if self.waiting[longest].head(room) == room[0]:
                    piece, rest = self._take(longest).cut(int(room[0]))
                    taken.append(piece)
                    if rest.end > rest.start:
                        self._wait(rest)
                    return taken
                if i is None:
                    break
            taken.append(self._take(i))
            room = room - taken[-1].demand()
        filled = int(self.limits[0] - room[0])
        surplus = filled - _unpadded(filled, self.limits[0])
        while surplus:
            piece = taken.pop()
            n = piece.end - piece.start
            if n > surplus:
                kept, piece = piece.cut(n - surplus)
                taken.append(kept)
            surplus -= min(n, surplus)
            self._wait(piece)
        return taken


def _unpadded(tokens: int, capacity: int) -> int:
    """The largest length up to ``tokens`` that needs no padding: the capacity or a power of two."""
    return int(tokens) if tokens == capacity else 1 << (int(tokens).bit_length() - 1)


_tokens: dict[int, WordTokens] = {}


def pack_examples(
    examples: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text", prompt: str | None = None,
    limits: Limits = Limits(), end: int = END_OF_EXAMPLE, keep_tokens: bool = True,
) -> DataFrame:
    """Tokenize examples and pack them; one row per piece, with its sequence and offset.

    An example is its ``prompt``, whose tokens bear no loss, its ``text`` and the
    id ``end``. Columns: the key, ``start`` (tokens of the example before the
    piece), ``length``, ``loss_tokens``, ``ids_crc32``, ``doc_tokens`` (of the
    whole example), ``tokens`` (little-endian 32-bit ids) if they are to be
    kept, ``sequence_id`` and ``offset``. Null texts are empty ones. Repeated
    rows and keys are examples of their own; other columns are left out.
    """
    texts = [named(examples, c).cast("string").alias(n) for c, n in ((text, "text"), (prompt, "prompt")) if c]
    rows = examples.select(named(examples, key).alias("key"), *texts)
    last = np.uint32(end).tobytes()
    made = "start long, length long, loss_tokens long, ids_crc32 long, doc_tokens long, tokens binary, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not _tokens:
            _tokens[0] = WordTokens(vocabulary)
        known, packer = _tokens[0], Packer(limits)
        sequence, kind = TaskContext.get().partitionId() << _TASK_BITS, pa.null()

        def placed(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    ids, n = p.ids[4 * p.start : 4 * p.end], p.end - p.start
                    yield (p.key, p.start, n, p.demand()[2], zlib.crc32(ids), len(p.ids) // 4,
                           ids if keep_tokens else None, sequence, offset)
                    offset += n
                sequence += 1

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * 5, pa.binary(), pa.int64(), pa.int64()]
            names = ["key", *(c.split()[0] for c in made.split(", "))]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

        for batch in batches:
            kind, found = batch.column("key").type, []
            prompts = batch.column("prompt") if prompt else pa.nulls(batch.num_rows, pa.string())
            for own, before, body in zip(batch.column("key"), prompts, batch.column("text")):
                first = known.encode(before.as_py() or "")
                ids = first + known.encode(body.as_py() or "") + last
                found += placed(packer.add(Piece(own.as_py(), ids, 0, len(ids) // 4, len(first) // 4)))
            if found:
                yield batch_of(found)
        if rest := list(placed(packer.finish())):
            yield batch_of(rest)

    schema = f"key {rows.schema['key'].dataType.simpleString()}, {made}"
    packed = rows.mapInArrow(run, schema)
    return packed.select(F.col("key").alias(key), *(c for c in packed.columns[1:] if keep_tokens or c != "tokens"))
