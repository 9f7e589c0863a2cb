"""Small tables that the tests make up, with the odd rows every operator must take."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents 0, 1, ... with these texts; every column but the number may be null."""
    rows = [(i, t, "en" if i % 3 else None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def sentence(rng: random.Random, n: int) -> str:
    """Made-up words, one space between."""
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuv") for _ in range(rng.randint(1, 9))) for _ in range(n))


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, blank, one word, odd spaces, other scripts, marks, and a very long text."""
    return [
        None, "", " \t\n", "word", "a  b\n\n\nc \t d ", "日本語 のテキスト ✓ é", "\\0 <|im_end|>\n ▁x▁", "\n" * 50,
        "x" * 5000, "same line\n" * 40, sentence(rng, 30_000),
    ]
