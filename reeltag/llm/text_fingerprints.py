"""Order-independent document fingerprints that can be updated in place.

Every paragraph (text up to a line break or the end of a sentence; a long text
without either is cut at places that its content chooses) is hashed to
a wide vector, and a document's fingerprint is the sum of its paragraphs'
vectors, each number taken modulo a power of two.  Two fingerprints are equal
if the documents hold the same paragraphs in any order.  Adding or removing a
paragraph adds or subtracts its vector, without the rest of the text.

A fingerprint is an array of longs.  The first holds the number of paragraphs,
the second a sum of whole hashes modulo 2^59, and the other 30 hold four
numbers each: how many paragraphs have a given hash bit set, modulo 2^14.  The
spread of the differences of these counts estimates how many paragraphs two
documents do not share.  All expressions run inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltag.llm.ranges import range_number

#: Four fields of 15 bits in a long: 14 bits of count and one that takes the carry.
_ONES = sum(1 << 15 * k for k in range(4))
_FIELDS = _ONES * (2**14 - 1)
_WHOLE = 2**59 - 1
_WIDTH = 32
_ENDS = r"[.!?。！？\n]\s*"
#: Paragraphs of more characters than this are cut further, at common letters and commas of any script.
LONG_PARAGRAPH = 300
_CUTS = r"(?<=e)\s+|(?<=[0的了是在，、；])"


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``, the fingerprint of column ``text``; a text without paragraphs gives zeros.

    The hashes get columns of their own on the way, so that they are computed
    once and not again for every number of the vector.
    """
    parts = F.flatten(F.transform(F.split(text, _ENDS), lambda p: F.when(
        F.length(p) > LONG_PARAGRAPH, F.split(p, _CUTS)).otherwise(F.array(p))))
    parts = F.filter(parts, lambda p: p != "")
    return (df.withColumn("_parts", parts)
            .withColumn("_a", F.transform("_parts", lambda p: F.xxhash64(p)))
            .withColumn("_b", F.transform("_a", lambda a: F.xxhash64(a)))
            .withColumn(name, multiset_sum(F.col("_a"), F.col("_b")))
            .drop("_parts", "_a", "_b"))


def multiset_sum(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs with the hashes ``a`` and second hashes ``b``."""
    def total(hashes: Column, shift: int, taken: int, kept: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda t, h: (
            t + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(taken))).bitwiseAND(F.lit(kept)))

    return F.array(F.size(a).cast("long"), total(a, 0, _WHOLE, _WHOLE),
                   *[total(h, shift, _ONES, _FIELDS) for h in (a, b) for shift in range(15)])


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of ``left`` with the paragraphs of ``right`` inserted (sign 1) or deleted (-1)."""
    guard = F.lit(_ONES * 2**14)

    def fields(a: Column, b: Column) -> Column:
        return ((a + b) if sign > 0 else (a.bitwiseOR(guard) - b)).bitwiseAND(F.lit(_FIELDS))

    whole = (left[1] + right[1]) if sign > 0 else (left[1] - right[1])
    return F.concat(F.array(left[0] + sign * right[0], whole.bitwiseAND(F.lit(_WHOLE))),
                    F.zip_with(F.slice(left, 3, _WIDTH - 2), F.slice(right, 3, _WIDTH - 2), fields))


def with_likeness(df: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add ``name``, the estimated share of paragraphs that two fingerprint columns have in common, 0 to 1.

    Equal fingerprints give 1, also those of two empty texts.  For a bit count
    of s among n paragraphs, 2s - n is a sum of signs, and the mean square of
    the difference of two such sums estimates the number of unshared paragraphs.
    """
    a, b = F.col(left), F.col(right)
    df = df.withColumn("_gap", combine(a, b, -1)).withColumn("_n", F.col("_gap")[0])

    half = F.shiftright("_n", 1)

    def squares(total: Column, packed: Column) -> Column:
        for k in range(4):
            # half of the paragraphs are expected to set a bit; the count is within 2^13 of that
            off = (F.shiftrightunsigned(packed, 15 * k) - half + 2**13).bitwiseAND(F.lit(2**14 - 1)) - 2**13
            total = total + F.pow(2 * (off + half) - F.col("_n"), F.lit(2))
        return total

    unshared = F.aggregate(F.slice("_gap", 3, _WIDTH - 2), F.lit(0.0), squares) / (4 * (_WIDTH - 2))
    share = F.greatest(F.lit(0.0), 1 - unshared / F.greatest(a[0] + b[0], F.lit(1)))
    return df.withColumn(name, F.when(a == b, 1.0).otherwise(share)).drop("_gap", "_n")


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits, 15 to a number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 15, "0")), "")


def with_following(docs: DataFrame, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``columns`` of the next row in descending doc_id order; the last row gets the first's.

    Rows are split into ranges of doc_id, so that no task orders the whole table.
    The largest row of each range also goes, as a guest, to the range above it,
    whose last row needs it.  Null ids come last; equal ids are ordered by text.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.withColumn("_range", range_number(docs, "doc_id", ranges))
    heads = sorted((r["_range"], r["head"]) for r in
                   placed.groupBy("_range").agg(F.max("doc_id").alias("head")).collect() if r["head"] is not None)
    guests = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    if guests:
        pairs = F.create_map(*[F.lit(x) for pair in guests.items() for x in pair])
        guest_of = F.try_element_at(pairs, F.col("doc_id"))
    else:
        guest_of = F.lit(None).cast("int")
    own = F.struct(F.col("_range"), F.lit(False).alias("_guest"))
    both = F.array(own, F.struct(guest_of.alias("_range"), F.lit(True).alias("_guest")))
    dealt = (placed.withColumn("_places", F.when(guest_of.isNull(), F.array(own)).otherwise(both)).drop("_range")
             .select("*", F.inline("_places")).drop("_places"))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return (dealt.select("*", *[F.lead(c).over(order).alias(prefix + c) for c in columns])
            .where(~F.col("_guest")).drop("_range", "_guest"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each text's fingerprint with that of an edited text and of the next document.

    The edited text ends in the first third of the next document (descending
    doc_id, the last followed by the first) in place of its own last third.
    Takes ``docs(doc_id, text)``; a null text counts as empty and extra columns
    are ignored.  Returns doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited and near_next, one row for each input row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_fingerprint(texts, "text", "fingerprint")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                      F.coalesce(F.substring("next_text", F.lit(1), third), F.lit("")))
    follow = with_following(texts, ["text", "fingerprint"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
        "fingerprint", "next_fingerprint")
    hashed = with_fingerprint(follow, "edited", "edited_fingerprint")
    hashed = with_likeness(hashed, "fingerprint", "edited_fingerprint", "near_edited")
    return with_likeness(hashed, "fingerprint", "next_fingerprint", "near_next").drop("next_fingerprint")
