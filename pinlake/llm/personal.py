"""Personal data found from anchors.

One Aho-Corasick pass over a text finds places where personal data can be: at
signs, schemes of addresses, digits and plus signs, and words that introduce an
identifier ("token", "account no"). A small parser per kind then looks at the
neighbourhood only, settles where the value starts and ends, and validates it.

Kinds, in the order in which equal starts are listed:

* ``email``    local part, at sign, two or more domain labels
* ``ip``       four dotted numbers up to 255
* ``card``     12 to 19 digits, single spaces or hyphens between, Luhn checksum
* ``phone``    plus sign and 9 to 15 digits with usual punctuation
* ``address``  an address with a user name (``scheme://user@host...``)
* ``account``  the identifier after a cue in any case: 6 or more characters, at least one
  digit; after "IBAN" also groups of four with single spaces between

Within a kind, matches run from left to right and never overlap; a match that
fails validation is dropped and its characters are not tried again.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinlake.llm.columns import named

KINDS = ("email", "ip", "card", "phone", "address", "account")
CUES = (
    "token", "api key", "api_key", "apikey", "secret", "password", "passwd", "account", "account no",
    "account number", "customer id", "user id", "user_id", "iban", "ssn", "passport", "tax id",
)
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_ADDRESS = re.compile(r"://[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?@[^\s\"'<>]+")
_IDENTIFIER = re.compile(r"\s{0,3}[:=#]\s{0,3}[\"']?([A-Za-z0-9][A-Za-z0-9_./+-]{5,})")
_GROUPS = re.compile(r"\s{0,3}[:=#]?\s{0,3}[\"']?([A-Za-z]{2}[0-9]{2}(?:[ \u00a0][A-Za-z0-9]{4}){2,7}(?:[ \u00a0][A-Za-z0-9]{1,3})?)\b")


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", *"0123456789"):
        found.add_word(sign, (sign if sign in "@+" else "0", 1))
    found.add_word("://", ("/", 3))
    for cue in CUES:
        found.add_word(cue, ("iban" if cue == "iban" else "c", len(cue)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the checksum of a card number holds."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _lower(text: str) -> str:
    """The text in lower case, every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def _grouped_end(number: str) -> int:
    """Where an account number in groups ends, if words may follow it; 0 if it is none.

    The longest part whose checksum holds is the number. If none does, it ends
    with the last group that has a digit, before any word in small letters.
    """
    groups = re.split("[ \u00a0]", number)
    for n in range(len(groups), 2, -1):
        joined = "".join(groups[:n])
        if int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1:
            return len(" ".join(groups[:n]))
    n = next((i for i, g in enumerate(groups) if g.isalpha() and g.islower()), len(groups))
    while n and groups[n - 1].isalpha():
        n -= 1
    return len(" ".join(groups[:n])) if n > 2 else 0


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span, sorted; kind is a place in ``KINDS``."""
    spans = []
    done = [0] * len(KINDS)  # per kind: nothing before this place is looked at again
    for last, (sign, length) in anchors.iter(_lower(text)):
        at = last - length + 1
        if sign == "0":
            if at >= done[1]:
                if m := _IP.match(text, at):
                    done[1] = m.end()
                    if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")):
                        spans.append((at, 1, m.end()))
                else:  # no later digit of this number can begin one either
                    done[1] = _DIGITS.match(text, at).end()
            if at >= done[2] and (m := _CARD.match(text, at)):
                done[2] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append((at, 2, m.end()))
        elif sign == "@":
            if m := _DOMAIN.match(text, at):
                start = at
                while start > done[0] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    done[0] = m.end()
                    spans.append((start, 0, m.end()))
        elif sign == "+":
            if at >= done[3] and (m := _PHONE.match(text, at)):
                done[3] = m.end()
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans.append((at, 3, m.end()))
        elif sign == "/":
            start = at
            while start > done[4] and text[start - 1].isalnum() and text[start - 1].isascii():
                start -= 1
            if at > start and (m := _USER_ADDRESS.match(text, at)):
                done[4] = m.end()
                spans.append((start, 4, m.end()))
        elif at >= done[5] and not (at and text[at - 1].isalnum()):
            if sign == "iban" and (m := _GROUPS.match(text, last + 1)) and (length := _grouped_end(m[1])):
                done[5] = m.start(1) + length
                spans.append((m.start(1), 5, done[5]))
            elif (m := _IDENTIFIER.match(text, last + 1)) and any(c.isdigit() for c in m[1]):
                done[5] = m.end()
                spans.append((m.start(1), 5, m.end()))
    return sorted(spans)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the spans of personal data of every text, by start and then by kind.

    Offsets count code points, the end is exclusive. A null or empty text has
    no spans. A column that is already named ``into`` is replaced.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        anchors = _anchors()
        starts, ends, kinds, offsets = [], [], [], [0]
        for value in texts:
            for start, kind, end in find_spans(value.as_py() or "", anchors):
                starts.append(start), ends.append(end), kinds.append(KINDS[kind])
            offsets.append(len(starts))
        items = pa.StructArray.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
            ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)

    return docs.withColumn(into, find(named(docs, text).cast("string")))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span in the text by its kind, as in ``<email>``.

    Of spans that overlap, the one that starts first (then the first listed)
    names the mask, and the mask covers all of them. Texts without spans,
    nulls included, stay as they are.
    """
    body = named(docs, text)

    # Found and masked in one function, so that a task needs one Python worker, not two in a row.
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        anchors, out = _anchors(), []
        for value in texts:
            value, parts, at = value.as_py(), [], 0
            for start, kind, end in find_spans(value or "", anchors):
                if start >= at:
                    parts += [value[at:start], f"<{KINDS[kind]}>"]
                at = max(at, end)
            out.append("".join([*parts, value[at:]]) if parts else value)
        return pa.array(out, pa.string())

    masked = docs.withColumn(text, mask(body.cast("string")))
    return masked.select(*(named(docs, c) for c in docs.columns))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of the four basic kinds, their digest, and all spans."""
    found = find_personal_data(docs.select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.kind.isin(*KINDS[:4]))

    def line(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(k) for k in KINDS[:4]),
        F.sha2(line(base), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
