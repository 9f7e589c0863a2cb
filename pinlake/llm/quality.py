"""Quality rules as a short-circuit cascade.

A rule rejects documents. Every document ends up with the same verdict in any
order of the rules, but not at the same price: once a rule has rejected a
document, no later rule looks at it. ``plan_rules`` therefore runs each rule
on a sample, measures what it costs and how much it rejects, and puts the
rules with the most rejections per second first.

Rules read ``TextBatch``: the texts of one slice of an Arrow batch with
measures that are computed once, on first use, for the documents asked for.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinlake.llm import words as w
from pinlake.llm.columns import named

SYMBOLS = b"#*$%&|<>"
#: Words of a repeated window, and the shares and bounds the rules allow.
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_WORDS_PERCENT = 30
MAX_SYMBOLS_PER_WORD = 0.25
MIN_DUPLICATE_LINES, MAX_DUPLICATE_LINES = 3, 0.3
MAX_STUTTER = 0.3
WORD_LENGTH = (2.0, 15.0)
MIN_LETTERS = 0.6


def _byte_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_IS_SYMBOL = _byte_table(SYMBOLS)
_IS_BLANK = _byte_table(w.SEPARATORS)
# Letters, and every byte of a character beyond ASCII.
_IS_LETTER = _byte_table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_STARTS_CHARACTER = ~_byte_table(bytes(range(0x80, 0xC0)))


class TextBatch:
    """Measures of a column of texts, one value per text; a null text is empty."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.data, self.offsets = w.text_bytes(texts)

    def take(self, rows: np.ndarray) -> TextBatch:
        return self if rows.all() else TextBatch(self.texts.filter(pa.array(rows)))

    def _count(self, table: np.ndarray) -> np.ndarray:
        """Bytes per text that the table marks."""
        hits = np.flatnonzero(table[self.data])
        return np.diff(np.searchsorted(hits, self.offsets))

    @cached_property
    def words(self) -> w.Words:
        return w.split(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts()

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points inside words."""
        return self._count(_STARTS_CHARACTER & ~_IS_BLANK)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(_IS_SYMBOL)

    @cached_property
    def letter_share(self) -> np.ndarray:
        """Share of the bytes inside words that belong to letters."""
        return self._count(_IS_LETTER) / np.maximum(self._count(~_IS_BLANK), 1)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines that hold a word, and how many of them equal an earlier line."""
        total, repeated = np.zeros((2, len(self.texts)), np.int64)
        data = self.data.tobytes()
        for i, (a, b) in enumerate(zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())):
            lines = [x for x in data[a:b].split(b"\n") if x and not x.isspace()]
            total[i], repeated[i] = len(lines), len(lines) - len(set(lines))
        return total, repeated

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Words equal to the word before them."""
        words = self.words
        same = np.zeros(len(words.hash) + 1, bool)
        same[1:-1] = words.hash[1:] == words.hash[:-1]
        same[words.first] = False  # a text's first word has none before it
        return np.diff(np.concatenate(([0], np.cumsum(same)))[words.first])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside windows of eight words that their text holds twice or more."""
        words = self.words
        keys, whole = w.windows(words, REPEAT_WINDOW)
        text = np.repeat(np.arange(len(self.texts), dtype=np.uint64), words.counts())
        keys = (keys ^ w.mix(text + np.uint64(1)))[whole]
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(twice):
            return np.zeros(len(self.texts), np.int64)
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        covered = w.cover(np.flatnonzero(whole)[twice[at] == keys], REPEAT_WINDOW, len(text))
        return np.diff(np.concatenate(([0], np.cumsum(covered)))[words.first])


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


RULES = (
    Rule("too_few_words", lambda t: t.n_words < MIN_WORDS),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > MAX_REPEAT_WORDS_PERCENT * t.n_words),
    Rule("symbols", lambda t: t.n_symbols > MAX_SYMBOLS_PER_WORD * t.n_words),
    Rule("duplicate_lines", lambda t: (t.lines[1] >= MIN_DUPLICATE_LINES)
         & (t.lines[1] > MAX_DUPLICATE_LINES * t.lines[0])),
    Rule("stutter", lambda t: t.n_stutters > MAX_STUTTER * t.n_words),
    Rule("word_length", lambda t: (t.word_chars < WORD_LENGTH[0] * t.n_words)
         | (t.word_chars > WORD_LENGTH[1] * t.n_words)),
    Rule("letters", lambda t: t.letter_share < MIN_LETTERS),
)


def apply_rules(batch: TextBatch, rules: Sequence[Rule]) -> np.ndarray:
    """Position of the rule that rejected each text, -1 for a text that stays."""
    found = np.full(len(batch.texts), -1, np.int32)
    for i, rule in enumerate(rules):
        alive = found < 0
        if not alive.any():
            break
        found[np.flatnonzero(alive)[rule.rejects(batch.take(alive))]] = i
    return found


def plan_rules(
    docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, sample_rows: int = 2000
) -> list[Rule]:
    """Order rules by rejections per second, measured on about ``sample_rows`` rows.

    Each rule sees the sampled texts afresh, so its cost includes every
    measure it needs. Equal rates (such as none rejected) fall back to the
    cheaper rule first. An empty table leaves the order as it is.
    """
    rules = list(rules)
    share = min(1.0, sample_rows / max(docs.count(), 1))

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seconds, rejected = [], []
            for rule in rules:
                began = time.thread_time()
                rejected.append(int(rule.rejects(TextBatch(batch.column(0))).sum()))
                seconds.append(time.thread_time() - began)
            yield pa.RecordBatch.from_pydict(
                {"rule": pa.array(range(len(rules)), pa.int32()), "seconds": seconds,
                 "rejected": pa.array(rejected, pa.int64())})

    sample = docs.select(named(docs, text).cast("string").alias("text")).sample(share, seed=7)
    measured = {
        r["rule"]: (-r["rejected"] / max(r["seconds"], 1e-9), r["seconds"])
        for r in sample.mapInArrow(trial, "rule int, seconds double, rejected long")
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
        .collect()
    }
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: measured.get(i, (0.0, 0.0)))]


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``rejected_by``: the rule that rejected the document, null if it stays.

    A null or empty text has no words and is rejected by the word count. A
    column named ``rejected_by`` is replaced. ``rules`` run in the order given;
    by default ``plan_rules`` orders the standard ones.
    """
    rules = list(rules or plan_rules(docs, text))
    names = pa.array([r.name for r in rules], pa.string())

    @F.arrow_udf("string")
    def verdict(texts: pa.Array) -> pa.Array:
        parts = [apply_rules(TextBatch(x), rules) for x in w.pieces(texts)]
        found = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        return names.take(pa.array(found, mask=found < 0))

    return docs.withColumn("rejected_by", verdict(named(docs, text).cast("string")))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``measures``: counts of words, their characters, symbols and repetitions. A column of that name is replaced."""
    kind = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long>"

    @F.arrow_udf(kind)
    def measure(texts: pa.Array) -> pa.Array:
        parts = [TextBatch(x) for x in w.pieces(texts)]
        columns = zip(*((t.n_words, t.word_chars, t.n_symbols, t.lines[1], t.n_repeat_words) for t in parts))
        columns = [pa.array(np.concatenate(c), pa.int64()) for c in columns] or [pa.array([], pa.int64())] * 5
        return pa.StructArray.from_arrays(
            columns, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])

    return docs.withColumn("measures", measure(named(docs, text).cast("string")))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures of every document, whether it fails the two basic rules, and the verdict.

    Which rule rejects a document first depends on the order of the rules, so the report leaves it out.
    """
    m = F.col("measures")
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_WORDS_PERCENT * m.n_words)
    return judge(measures(docs)).select(
        "doc_id", "measures.*", failed.alias("base_failed"),
        (~failed & F.col("rejected_by").isNull()).alias("kept"))
