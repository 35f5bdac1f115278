"""Token totals for every context limit from one exact length histogram.

Documents are first counted per encoded length, which leaves one row per
distinct length however many documents there are. Sums over all longer
lengths then answer, for a limit of that length: how many documents and
tokens reach it, how many tokens remain when longer documents are cut, and
which share of the documents fits whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK = 1024


def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Columns ``n_tokens`` and ``n_docs``: documents per encoded length.

    A null length counts as 0; an empty table gives no rows.
    """
    return (docs.select(F.coalesce(length.cast("long"), F.lit(0)).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, taken as a context limit.

    ``docs_from``/``tokens_from``: documents of at least that length and their
    tokens; ``docs_whole``/``share_whole``: documents that fit whole;
    ``tokens_truncated``: all tokens left when each document is cut at the
    limit. Between two lengths the last grows linearly by the documents above.
    """
    # Sums run inside blocks of neighbouring lengths and over the block totals,
    # so no task sees all lengths of very long documents.
    blocks = histogram.withColumns({"block": F.floor(F.col("n_tokens") / BLOCK),
                                    "tokens": F.col("n_tokens") * F.col("n_docs")})
    after = Window.orderBy(F.desc("block"))
    before = after.rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(Window.partitionBy()).alias("all_docs"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    sums = blocks.join(totals, "block").withColumns({
        "docs_from": F.col("docs_above") + F.sum("n_docs").over(within),
        "tokens_from": F.col("tokens_above") + F.sum("tokens").over(within)})
    whole = F.col("all_docs") - F.col("docs_from") + F.col("n_docs")
    return sums.select(
        "n_tokens", "n_docs", "docs_from", "tokens_from", whole.alias("docs_whole"),
        (whole / F.col("all_docs")).alias("share_whole"),
        (F.col("all_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from")).alias("tokens_truncated"))


def length_quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed."""
    return limits.where(F.col("share_whole") >= share).agg(F.min("n_tokens").alias("n_tokens"))
