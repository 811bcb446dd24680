"""Column-level functions: each takes and returns a ``Column``.

All of them are built from Spark's built-in expressions so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as Han script when segmenting and cleaning text:
# the CJK Unified Ideographs block U+4E00 to U+9FA5.
HAN_CHARS = "一-龥"
HAN_RUN = f"[{HAN_CHARS}]+"
HAN_ANY = f"[{HAN_CHARS}]"

# Parts of the day by UTC hour: morning 7-11, lunch 12-13, afternoon 14-17,
# evening 18-22, night 23 and 0-6.
DAY_PERIODS = ("morning", "lunch", "afternoon", "evening", "night")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(date: Column | str, default: int | None = None) -> Column:
    """Year from the last four characters of a release date string.

    NULL when the date is NULL, shorter than four characters or not ending in
    an integer; ``default`` replaces NULL when given.
    """
    d = _col(date)
    year = F.when(F.length(d) >= 4, F.right(d, F.lit(4)).try_cast("int"))
    if default is not None:
        year = F.coalesce(year, F.lit(default))
    return year


def item_age(year: Column | str, as_of: int = 1998) -> Column:
    """Age in years of an item released in ``year``, measured at ``as_of``."""
    return (F.lit(as_of) - _col(year)).cast("int")


def hour_of_day(ts_seconds: Column | str) -> Column:
    """Hour (0-23, UTC) of an epoch-seconds timestamp, whatever the session's time zone."""
    return F.pmod(F.floor(_col(ts_seconds) / 3600), F.lit(24)).cast("int")


def time_of_day(hour: Column | str, midnight: str | None = "night") -> Column:
    """Name the part of the day an hour falls in (see ``DAY_PERIODS``)."""
    h = _col(hour)
    period = (
        F.when(h.between(7, 11), "morning")
        .when(h.between(12, 13), "lunch")
        .when(h.between(14, 17), "afternoon")
        .when(h.between(18, 22), "evening")
        .when((h == 23) | h.between(1, 6), "night")
    )
    if midnight is not None:
        period = period.when(h == 0, midnight)
    return period


# A title marker: '(' then one or more Unicode letters, digits or underscores,
# then ')'.
TITLE_MARKER = r"\([\p{L}\p{N}_]+\)"


def clean_title(title: Column | str) -> Column:
    """Text before the first parenthesised single word, trimmed of white space.

    Titles without such a marker are returned unchanged, spaces included.
    """
    t = _col(title)
    before = F.regexp_extract(t, r"(?s)^(.*?)" + TITLE_MARKER, 1)
    trimmed = F.regexp_replace(before, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(TITLE_MARKER), trimmed).otherwise(t)


def title_terms(title: Column | str) -> Column:
    """Split on every single space, keeping case and empty terms."""
    return F.split(_col(title), " ", -1)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays of equal length, in double."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def l2_norm(v: Column | str) -> Column:
    """Euclidean length of a numeric array."""
    return F.sqrt(F.aggregate(_col(v), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity; NULL when either vector has zero length."""
    denom = l2_norm(a) * l2_norm(b)
    return F.when(denom > 0, dot(a, b) / denom)


def l2_normalize(v: Column | str, norm: Column | None = None) -> Column:
    """Divide every element by the vector's L2 norm; a zero vector stays as it is."""
    n = l2_norm(v) if norm is None else norm
    return F.when(n > 0, F.transform(_col(v), lambda x: x.cast("double") / n)) \
        .otherwise(F.transform(_col(v), lambda x: x.cast("double")))


def strip_line_end(s: Column | str) -> Column:
    """Remove one trailing carriage return (the rest of a CRLF line ending)."""
    return F.regexp_replace(_col(s), "\r$", "")
