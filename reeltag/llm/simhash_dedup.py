"""Near-duplicate groups by SimHash.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
Manhattan distance of two such vectors never exceeds the Hamming distance of
the fingerprints.  If the vectors are split into ``max_bits // 2 + 1`` parts,
two fingerprints within ``max_bits`` therefore lie at most one step apart in at
least one part.  So each fingerprint looks up its own grid cell and the cells one
step away, and the bits of every pair found are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from reeltag.llm.components import connected_components
from reeltag.llm.tokenization import release_memory
from reeltag.session import saved

HASH_SEED = 42
_ODD_BITS = 0x5555555555555555


def simhash(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash over the word shingles of the whole text, repeats included.

    Words are split at ASCII white space and A-Z count as a-z.  A text with fewer
    words than ``shingle`` is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    digests = b"".join([xxh64_digest(b" ".join(run), HASH_SEED) for run in runs])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint) for each row of ``docs(doc_id, text)``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"],
                                "fingerprint": [simhash(t, shingle) for t in f["text"]]})
        release_memory()

    source = docs.select("doc_id", "text")
    return source.mapInPandas(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct ``fingerprint`` values within ``max_bits`` bits."""
    parts = max_bits // 2 + 1
    bit, above = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    # a segment with both bits set counts 2, one with a single bit 1
    counts = F.shiftleft(bit.bitwiseAND(above).bitwiseAND(F.lit(_ODD_BITS)), 1).bitwiseOR(
        bit.bitwiseXOR(above).bitwiseAND(F.lit(_ODD_BITS)))
    cells = []
    for part in range(parts):
        first, end = 32 * part // parts, 32 * (part + 1) // parts
        mask = (1 << 2 * (end - first)) - 1 if parts > 1 else -1
        cells.append(F.struct(
            F.lit(part).alias("part"), F.lit(2 * (end - first)).alias("width"),
            F.shiftrightunsigned("counts", 2 * first).bitwiseAND(F.lit(mask)).alias("cell")))
    placed = (prints.select("fingerprint").distinct().withColumn("counts", counts)
              .select("fingerprint", F.inline(F.array(*cells))))
    # one step up turns a count of 0 into 1 and of 1 into 2; one step down reverses it
    steps = F.expr("""
        filter(flatten(transform(sequence(0, width - 2, 2), s -> array(
            if((shiftrightunsigned(cell, s) & 3) < 2, cell ^ shiftleft(if((shiftrightunsigned(cell, s) & 3) = 0, 1L, 3L), s), null),
            if((shiftrightunsigned(cell, s) & 3) > 0, cell ^ shiftleft(if((shiftrightunsigned(cell, s) & 3) = 1, 1L, 3L), s), null)))),
          c -> c is not null)""")
    left = placed.select(F.col("fingerprint").alias("a"), "part",
                         F.explode(F.concat(F.array("cell"), steps)).alias("cell"))
    right = placed.select(F.col("fingerprint").alias("b"), "part", "cell")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (left.join(right, ["part", "cell"]).where((F.col("a") < F.col("b")) & near)
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over any number of links.
    A null text counts as empty; all texts without words share fingerprint 0.
    Rows that repeat a doc_id are kept.  A group in which every doc_id is null
    has a null component_id.  Extra columns are ignored; no rows give no rows.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    linked = roots.join(distinct, roots.node == distinct.fingerprint)
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id")
    groups = saved(distinct.join(named, "fingerprint", "left")
                   .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
