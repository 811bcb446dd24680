"""Dictionary word segmentation of unspaced Chinese text, as a Spark job.

Text is cut into runs: maximal runs of Han characters (U+4E00-U+9FA5) and, in
the "keep other" mode, maximal runs of other non-white-space characters.  Each
Han run is split from its start by forward maximum matching: at each position
the longest lexicon word starting there is taken, else the single character.

The dictionary lookups are a join.  Every position of a Han run looks up the
lexicon words that start with the two characters that stand there, and keeps
those that the text goes on with.  The different words found in a run become the
alternatives of one regular expression, longest first and any single character
last, which cuts the run from left to right.  The input is hash-partitioned on
its key once, so the per-run and per-text regrouping reuse that partitioning
instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.functions.columns import HAN_CHARS, strip_line_end

HAN_RUN_RE = f"[{HAN_CHARS}]+"
# Han runs, or runs of characters that are neither Han nor white space.
ALL_RUN_RE = f"(?U)[{HAN_CHARS}]+|[^{HAN_CHARS}\\s]+"
HAN_WORD_RE = f"^[{HAN_CHARS}]{{2,}}$"

_EMPTY_STR_ARRAY = "CAST(array() AS ARRAY<STRING>)"


def lexicon_words(lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """Lexicon words that can match inside a Han run (two or more Han chars)."""
    return (lexicon.select(F.col(word_col).alias("word"))
            .where(F.col("word").rlike(HAN_WORD_RE)))


def single_characters(lexicon: DataFrame, word_col: str = "word") -> str:
    """The lexicon words of one Han character, in one string; there are no more than such characters."""
    singles = lexicon.select(F.col(word_col).alias("word")).where(F.col("word").rlike(f"^[{HAN_CHARS}]$"))
    return "".join(r["word"] for r in singles.distinct().collect())


def segment_runs(df: DataFrame, keys: Sequence[str], text_col: str, lexicon: DataFrame,
                 keep_other: bool = False, num_partitions: int | None = None) -> DataFrame:
    """(``keys``, run_no, doc, tokens): the words of every run of ``text_col``, in their order.

    ``keys`` must identify rows.  Each text also has a row with run_no -1, no
    tokens and the other columns in the struct ``doc``, which is null elsewhere.
    While Spark broadcasts the lexicon, the result stays hash-partitioned on ``keys``.
    """
    keys = list(keys)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = lexicon_words(lexicon).distinct()
    longest = words.agg(F.max(F.char_length("word"))).first()[0] or 2

    carried = [c for c in df.columns if c not in keys and c != text_col]
    doc = F.struct(*carried) if carried else F.struct(F.lit(True).alias("_row"))
    # the texts are dealt out before they become many rows, so few large input files are no limit
    src = df.select(*keys, doc.alias("_doc"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("_text")).repartition(n, *keys)
    found = F.regexp_extract_all("_text", F.lit(ALL_RUN_RE if keep_other else HAN_RUN_RE), F.lit(0))
    no_doc = F.lit(None).cast(src.schema["_doc"].dataType)
    doc_marker = F.array(F.struct(F.lit(-1).alias("run_no"), F.lit(None).cast("string").alias("run"), F.col("_doc").alias("doc")))
    runs = src.select(*keys, F.inline(F.concat(doc_marker, F.transform(
        found, lambda run, i: F.struct(i.alias("run_no"), run.alias("run"), no_doc.alias("doc"))))))

    # the first position of a run brings the run along
    last = F.when(F.col("run").rlike(HAN_WORD_RE), F.char_length("run") - 1).otherwise(1)
    positions = (runs.select("*", F.explode(F.sequence(F.lit(1), last)).alias("p"))
                 .select(*keys, "run_no", "doc", "p", F.when(F.col("p") == 1, F.col("run")).alias("run"),
                         F.substr("run", F.col("p"), F.lit(longest)).alias("ahead"))
                 .withColumn("start", F.substring("ahead", 1, 2)))
    by_start = words.withColumn("word_start", F.substring("word", 1, 2))
    looked_up = (positions.join(by_start, (F.col("start") == F.col("word_start"))
                                & F.col("ahead").startswith(F.col("word")), "left")
                 .where((F.col("p") == 1) | F.col("word").isNotNull()))

    per_run = (looked_up.groupBy(*keys, "run_no")
               .agg(F.max("run").alias("run"), F.max("doc").alias("doc"), F.collect_set("word").alias("words")))
    # in descending order a word comes before those that it starts with, so the longest is tried first
    longest_first = F.concat_ws("|", F.sort_array("words", asc=False), F.lit(f"[{HAN_CHARS}]"))
    toks = (F.when(F.col("run_no") < 0, F.expr(_EMPTY_STR_ARRAY))
            .when(F.col("run").rlike(HAN_WORD_RE), F.regexp_extract_all("run", longest_first, F.lit(0)))
            .otherwise(F.array("run")))
    return per_run.select(*keys, "run_no", "doc", toks.alias("tokens"))


def segment(df: DataFrame, keys: Sequence[str], text_col: str, lexicon: DataFrame,
            out_col: str = "tokens", keep_other: bool = False,
            num_partitions: int | None = None) -> DataFrame:
    """Replace ``text_col`` by ``out_col`` (array of words in text order) on every row.

    ``keys`` must identify rows; the other columns are carried along.  NULL or
    Han-free text gives an empty list.  With ``keep_other`` every run of
    non-Han, non-white-space characters is kept as one token; otherwise such
    characters only separate runs.

    Each text becomes a marker row (carrying the other columns) and a row per
    position of its runs.  The texts are hash-partitioned on the key once before
    that, and both regroupings (per run, then per text) reuse that partitioning.
    """
    keys = list(keys)
    carried = [c for c in df.columns if c not in keys and c != text_col]
    per_doc = (segment_runs(df, keys, text_col, lexicon, keep_other, num_partitions)
               .groupBy(*keys)
               .agg(F.max("doc").alias("_doc"),
                    F.sort_array(F.collect_list(F.struct("run_no", "tokens"))).alias("r")))
    return per_doc.select(*keys, *[F.col(f"_doc.{c}").alias(c) for c in carried],
                          F.flatten(F.col("r.tokens")).alias(out_col))


def unknown_stretches(df: DataFrame, keys: Sequence[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """(``keys``, word): every longest stretch of two or more characters that are no lexicon words.

    A stretch lies within one Han run and between the words that the
    segmentation finds there.  Repeated stretches give repeated rows.
    """
    keys = list(keys)
    known = single_characters(lexicon)
    apart = F.transform("tokens", lambda t: F.when(F.char_length(t) > 1, " ").otherwise(t))
    left = F.translate(F.array_join(apart, ""), known, " " * len(known))
    runs = segment_runs(df.select(*keys, text_col), keys, text_col, lexicon)
    return (runs.select(*keys, F.explode(F.split(left, " +")).alias("word"))
            .where(F.char_length("word") > 1))


def remove_stopwords(df: DataFrame, tokens_col: str, stopwords: DataFrame,
                     keys: Sequence[str]) -> DataFrame:
    """Drop tokens equal to a stop word (exact, case-sensitive), keeping order and repeats.

    One trailing carriage return of a stop word is ignored.  ``keys`` must
    identify rows.  The tokens are anti-joined with the stop list, which Spark
    broadcasts if the table is small, and regrouped by ``keys``.  A row before
    each text's tokens carries the other columns and keeps texts without tokens.
    """
    keys = list(keys)
    carried = [c for c in df.columns if c not in keys and c != tokens_col]
    doc = F.struct(*carried) if carried else F.struct(F.lit(True).alias("_row"))
    words = stopwords.select(strip_line_end("word").alias("word"))
    tokens = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(tokens_col, F.expr(_EMPTY_STR_ARRAY)))
    kept = (df.select(*keys, doc.alias("doc"), F.posexplode(tokens).alias("pos", "word"))
            .select(*keys, F.when(F.col("pos") == 0, F.col("doc")).alias("doc"), "pos", "word")
            .join(words, "word", "left_anti").groupBy(*keys)
            .agg(F.max("doc").alias("doc"), F.array_sort(F.collect_list(
                F.when(F.col("pos") > 0, F.struct("pos", "word")))).alias("kept")))
    return kept.select(*[F.col("kept.word").alias(c) if c == tokens_col else F.col(c) if c in keys
                         else F.col(f"doc.{c}").alias(c) for c in df.columns])
