"""Reusable column expressions.

All of them are built from Spark's own functions so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL scheme such as ``sc://``; the authority runs to the first '/', ';', '?' or '#'.
_SCHEME_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/;?#]*)"

# Error-text patterns: a bracketed error class at the very start, such as
# ``[DIVIDE_BY_ZERO]``, else the first dotted Java class name ending in
# Exception or Error, such as ``java.lang.OutOfMemoryError``.
BRACKET_CLASS = r"^\[([^\]]*)\]"
JAVA_CLASS = r"([A-Za-z_$][A-Za-z0-9_$]*(\.[A-Za-z_$][A-Za-z0-9_$]*)*\.[A-Za-z_$][A-Za-z0-9_$]*(Exception|Error))\b"

# Property keys or values that name secrets, matched ignoring case, and the
# text that replaces a secret value.
SECRET_PATTERN = r"(?i)(secret|password|token|access[.]key)"
REDACTED = "*********(redacted)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sole_object(text: Column, fields: dict[str, str]) -> Column:
    """Fields of the JSON object that a text is; null unless it is exactly one object.

    ``fields`` gives their types. The JSON parser stops at the end of a value, so
    the text is put into a list in front of its own hash: only a text that does
    not end the list itself leaves the hash as the second and last element.
    """
    own_hash = F.xxhash64(text)
    schema = ", ".join(f"`{name}`: {kind}" for name, kind in {**fields, "text_hash": "BIGINT"}.items())
    listed = F.concat(F.lit("["), text, F.lit(',{"text_hash":'), own_hash.cast("string"), F.lit("}]"))

    def checked(items: Column) -> Column:
        whole = (F.size(items) == 2) & (F.get(items, F.lit(1)).getField("text_hash") == own_hash)
        return F.when(whole, F.get(items, F.lit(0)))

    # Inside the function the parsed text has a name, so it is parsed once.
    return F.get(F.transform(F.array(F.from_json(listed, f"ARRAY<STRUCT<{schema}>>")), checked), F.lit(0))


def is_blank(c: str | Column) -> Column:
    """True for null or the empty string; whitespace is a value, not a blank."""
    c = col_of(c)
    return c.isNull() | (F.length(c) == 0)


def present(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & (F.length(c) > 0)


def app_key(url: str | Column) -> Column:
    """Application key of a session URL.

    With a scheme (``sc://host:15002/;token=x``) the key is the authority,
    ``host:15002``; without one the whole text is the key.
    """
    url = col_of(url)
    authority = F.regexp_extract(url, _SCHEME_AUTHORITY, 1)
    return F.when(url.rlike(_SCHEME_AUTHORITY), authority).otherwise(url)


def error_class(error: str | Column) -> Column:
    """Class of a failure from its message text, ``OTHER`` when none is found."""
    error = col_of(error)
    bracket = F.regexp_extract(error, BRACKET_CLASS, 1)
    java = F.regexp_extract(error, JAVA_CLASS, 1)
    return (
        F.when(error.isNull(), F.lit("OTHER"))
        .when(error.rlike(BRACKET_CLASS), bracket)
        .when(java != "", java)
        .otherwise(F.lit("OTHER"))
    )


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(1e6)


def epoch_ms(c: str | Column) -> Column:
    """An epoch-milliseconds number as a timestamp."""
    return F.timestamp_millis(col_of(c).cast("long"))


def rank_rule_index(n: str | Column, q: float) -> Column:
    """0-based index ``min(floor(q*n), n-1)`` of the monitoring rank rule."""
    n = col_of(n)
    exact_q = F.lit(str(q)).cast("decimal(12,6)")
    return F.least(F.floor(exact_q * n), n - 1).cast("long")
