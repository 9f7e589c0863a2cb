"""Language identification by compression.

For each language a Zstandard dictionary of plain sample text is kept. A text
is compressed once per language; the dictionary that makes it smallest names
the language, because its phrases are the ones the text repeats. Texts are
lower-cased and reduced to their letters first, and compressed in pieces, so
that a long text cannot become its own dictionary.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinlake.llm.columns import named

UNDETERMINED = "und"
LEVEL = 6
PIECE_BYTES = 2048
TIE_BYTES = 64
#: A prediction is ``certain`` if the runner-up needs this share more bytes.
LEAST_MARGIN = 0.01


def letters(text: Column) -> Column:
    """Lower-case words of letters, one space between them; marks count only if there is a letter."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(text.rlike(r"\p{L}"), words).otherwise("")


def learn(
    labelled: DataFrame, text: str = "text", lang: str = "lang",
    sample_texts: int = 512, dictionary_bytes: int = 112_640,
) -> dict[str, bytes]:
    """Dictionaries by language from rows with a text and a label.

    The sample is bounded: rows are dealt by a hash of their text over
    ``sample_texts`` places per language, one text stays in each place, and
    the dictionary takes equal shares of them up to ``dictionary_bytes``.
    Rows without a label or a letter are left out.
    """
    share = dictionary_bytes // 64
    rows = (
        labelled.select(letters(named(labelled, text).cast("string")).alias("text"),
                        named(labelled, lang).cast("string").alias("lang"))
        .filter((F.length("text") > 0) & F.col("lang").isNotNull())
        .select("lang", "text", F.xxhash64("text").alias("key"))
        .groupBy("lang", F.pmod("key", F.lit(sample_texts)).alias("place"))
        .agg(F.min_by(F.substring("text", 1, share), "key").alias("text"))
        .collect()
    )
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        samples.setdefault(row["lang"], []).append(row["text"].encode())
    model = {}
    for name, texts in samples.items():
        each = max(dictionary_bytes // len(texts), 64)
        while sum(min(len(t), each) for t in texts) < min(dictionary_bytes, sum(map(len, texts))):
            each *= 2
        model[name] = b" ".join(t[:each] for t in texts)[:dictionary_bytes]
    return model


@lru_cache(maxsize=1)
def _encoders(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    found = []
    for dictionary in dictionaries:
        known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(
            dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))
    return found


def coded_size(encoder: zstandard.ZstdCompressor, body: bytes) -> int:
    return sum(len(encoder.compress(body[i : i + PIECE_BYTES])) for i in range(0, len(body), PIECE_BYTES))


def finer_size(encoder: zstandard.ZstdCompressor, phrase: bytes, body: bytes) -> int:
    """For texts of equal size: the start of the text coded from each of its bytes on, and the sizes added.

    The coder leaves a text as it is if it gains too little. A phrase of the
    dictionary in front makes sure of a gain and costs the same every time.
    """
    return sum(len(encoder.compress(phrase + body[i:TIE_BYTES])) for i in range(min(len(body), TIE_BYTES)))


def identify(docs: DataFrame, model: dict[str, bytes], text: str = "text", into: str = "language") -> DataFrame:
    """Add ``into``: a struct of ``lang``, ``score`` (0 to 1) and ``certain``.

    ``lang`` is ``und`` with score 0 if the text is null or has no letter, or
    if nothing was learned. Equal sizes are told apart by ``finer_size``, then
    go to the first name in alphabetical order. ``certain`` is false if the margin over the next language is narrow.
    """
    names = sorted(model)
    phrases = [model[n][len(model[n]) // 2 :][:64] + b" " for n in names]

    @F.arrow_udf("struct<lang:string,score:double,certain:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        encoders = _encoders(tuple(model[n] for n in names))
        langs, scores, certain = [], [], []
        for value in texts:
            body = (value.as_py() or "").encode()
            if not body or not names:
                langs.append(UNDETERMINED), scores.append(0.0), certain.append(False)
                continue
            sizes = [coded_size(e, body) for e in encoders]
            best = min(sizes)
            # Sizes are code lengths: a byte less makes a language 2**8 times as likely. The scale
            # is softened, as the coder's lengths are rough.
            score = 1 / sum(math.exp(max(best - s, -700)) for s in sizes)
            k = sizes.index(best)
            if sizes.count(best) > 1:
                k = min((finer_size(encoders[n], phrases[n], body), n) for n, size in enumerate(sizes) if size == best)[1]
            second = min(sizes[:k] + sizes[k + 1:], default=math.inf)
            langs.append(names[k]), scores.append(score)
            certain.append(second - best > LEAST_MARGIN * best)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(certain, pa.bool_())],
            ["lang", "score", "certain"])

    return docs.withColumn(into, predict(letters(named(docs, text).cast("string"))))


def language_report(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the labelled documents, predict all of them.

    The fifth whose document number hashes to 0 is held out of learning, so
    that its rows measure the accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(docs.filter(~held_out & F.col("lang").isNotNull()))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.certain").alias("certain"))
