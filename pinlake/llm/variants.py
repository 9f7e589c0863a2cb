"""Spelling variants: words that differ by one character, grouped around the common form.

Each word is closed with a mark and turned to every rotation. Of two words that
differ by one character, the rotations that end at that character begin alike:
skip the last character, and a replacement has the same rest in both words,
while a deletion leaves exactly a rotation of the shorter word. Sorted by that
rest, such words stand next to each other, and one scan over the groups finds
all neighbours. A group holds one word for each letter at most, so none is large.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinlake.llm.columns import named
from pinlake.session import cut_lineage

#: Words are runs of Latin letters, with and without accents.
LETTERS = "A-Za-zÀ-ÿ"
END = "$"
_WORD = re.compile(f"[{LETTERS}]+")
_WORDS_HELD = 200_000
_STRETCH = 1 << 20


def _parts(text: str) -> Iterator[str]:
    """A long text in stretches that end at a space."""
    at = 0
    while (cut := text.find(" ", at + _STRETCH)) >= 0:
        yield text[at:cut]
        at = cut
    yield text[at:]


def count_words(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words of that length and frequency; only A to Z are lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            rows = [(w, n) for w, n in known.items() if len(w) >= least_length]
            known.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                for part in _parts(value.as_py() or ""):
                    known.update(_WORD.findall(part.encode().lower().decode()))
                    if len(known) > _WORDS_HELD:
                        yield counted()
        yield counted()

    found = docs.select(named(docs, text).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def rotations(word: Column) -> Column:
    """Every rotation as (``rest``, ``skips``, ``first``).

    With ``skips`` one letter is left out at the end. ``first`` is false if the
    letter before it is the same: leaving out either gives the same word.
    """

    def letter(i: Column) -> Column:
        return F.struct(
            F.concat(F.substring(word, i + 1, F.length(word)), F.lit(END), F.substring(word, F.lit(1), i - 1)).alias("rest"),
            F.lit(True).alias("skips"),
            ((i == 1) | (F.substring(word, i, F.lit(1)) != F.substring(word, i - 1, F.lit(1)))).alias("first"))

    def whole(i: Column) -> Column:
        return F.struct(
            F.concat(F.substring(word, i + 1, F.length(word)), F.lit(END), F.substring(word, F.lit(1), i)).alias("rest"),
            F.lit(False).alias("skips"), F.lit(True).alias("first"))

    return F.concat(
        F.transform(F.sequence(F.lit(1), F.length(word)), letter),
        F.transform(F.sequence(F.lit(0), F.length(word)), whole))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (the near word of largest ``n``) for all words that have a near one."""
    turned = words.select("word", "n", F.inline(rotations(F.col("word"))))
    member = F.struct((-F.col("n")).alias("rank"), "word", "skips", "first")
    groups = turned.groupBy("rest").agg(F.array_sort(F.collect_list(member)).alias("members")).filter(F.size("members") > 1)

    def near(own: Column) -> Column:
        def differs_once(other: Column) -> Column:
            replaced = own.skips & other.skips & (own.word != other.word)
            return replaced | ((own.skips != other.skips) & own.first & other.first)

        others = F.filter("members", differs_once)
        return F.struct(own.word.alias("word"), F.size(others).alias("n_near"), F.get(others, F.lit(0)).alias("best"))

    return groups.select(F.inline(F.transform("members", near))).filter("n_near > 0").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct("best.rank", "best.word")).alias("best")).select(
        "word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.rank")).alias("n")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that a word leads to.

    Each round lets every word point to where its form points, so the number of
    rounds grows with the logarithm of the longest chain. ``forms`` (``word``,
    ``form``) must be free of cycles; words without a form are left out.
    """
    state = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(state.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        state = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return state


def spelling_variants(
    docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3, dominance: int = 2,
) -> DataFrame:
    """The words of some texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are near if one character inserted, deleted or replaced turns one
    into the other. The near word of largest count (ties: the smallest) is a
    word's ``form`` if it is at least ``dominance`` times as frequent, else that
    is null. ``root`` is the last word reached over forms, the word itself if it
    has none. Null and empty texts have no words; repeated rows count again.
    ``dominance`` must be above 1.
    """
    words = cut_lineage(count_words(docs, text, least_length, least_count))
    is_form = F.col("best.n") >= dominance * F.col("n")
    found = cut_lineage(words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, F.col("best.n")).alias("form_n")))
    return found.join(roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
