"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from pinlake.llm import variants
from tests.llm.rows import documents, odd_texts


def edits(word, letters):
    """All words that differ from one by an inserted, deleted or replaced character."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(texts):
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    counts = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    letters = {c for w in counts for c in w}
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in edits(word, letters) if w in counts]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def test_variants_equal_all_comparisons(spark):
    rng = random.Random(11)
    # Made-up words of few letters, so that letters repeat and many words are near each other.
    words = ["".join(rng.choice("ab×") for _ in range(rng.randint(4, 6))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(60)]
    # Each longer word is rarer, so that forms lead from one to the next.
    texts += [f"{start}{'xyzuvw'[:k]} " * 3 ** (6 - k) for start in ("stone", "river") for k in range(6)]
    texts += ["AABBA-aabba_Aabba9Ÿaabba", *odd_texts(rng), texts[0]]
    got = variants.spelling_variants(documents(spark, texts).withColumnRenamed("lang", "word")).collect()
    want = plain_variants(texts)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert sum(r["root"] not in (r["word"], r["form"]) for r in got) > 5
    assert max(r["n_near"] for r in got) > 5


def test_an_empty_table_has_no_words(spark):
    assert variants.spelling_variants(documents(spark, [])).count() == 0


def test_long_texts_are_read_in_stretches_without_a_trace(spark, monkeypatch):
    text = "alpha, beta gamma delta " * 50
    monkeypatch.setattr(variants, "_STRETCH", 7)
    assert "".join(variants._parts(text)) == text
    assert all(p[0] == " " for p in list(variants._parts(text))[1:])
