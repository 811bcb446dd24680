"""Labelling articles by ordered URL rules.

A rule is ``(priority, pattern, category_id)``; an article gets the category
of the lowest-priority rule whose pattern occurs anywhere in its URL
(case-sensitive substring).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_by_url(articles: DataFrame, rules: DataFrame, url_col: str = "url",
                    out_col: str = "category_id") -> DataFrame:
    """Add the first matching rule's category; it is NULL for URL-less and unmatched rows.

    The rules become one sorted array, read once as a scalar subquery, and each
    row takes the first rule whose pattern its URL contains.  The URL is laid
    beside every rule, so that a column that is costly to work out, such as a
    URL cut from a record, is worked out once for a row and not for every rule.
    """
    ordered = rules.agg(F.array_sort(F.collect_list(F.struct("priority", "pattern", "category_id")))).scalar()
    urls = F.array_repeat(url_col, F.size("_rules"))
    matching = F.array_compact(F.zip_with("_rules", urls, lambda r, url: F.when(url.contains(r["pattern"]), r)))
    return (articles.withColumn("_rules", ordered)
            .withColumn(out_col, F.get(matching, F.lit(0))["category_id"].cast("int")).drop("_rules"))


def label_by_url(articles: DataFrame, rules: DataFrame, url_col: str = "url",
                 out_col: str = "category_id") -> DataFrame:
    """Articles with the category of the first matching rule; URL-less and unmatched rows are dropped."""
    return category_by_url(articles, rules, url_col, out_col).where(F.col(out_col).isNotNull())
