"""Exact corpus token statistics, derived from a single histogram of document lengths.

Texts are tokenized once. A corpus of T tokens has at most about sqrt(2T) distinct lengths, so the histogram
is small relative to the corpus, and later queries use its suffix sums without rereading the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tokens import token_count, tokenize
from starloom.operators.ranking import running_totals
from starloom.scratch import materialize


def length_histogram(
    docs: DataFrame, tokenizer_path: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct combination of `group_cols` and document `length` in tokens.

    * `n_docs` counts documents of this length; `docs_longer` and `tokens_longer` count longer ones and their tokens.
    * `quantile` is the fraction of documents of this length or shorter.
    * `truncated_tokens` is the token total if every document is truncated to this length.
    * `total_docs` and `total_tokens` are the group totals.

    Null or empty text has length 0, duplicate rows are all counted, and null keys form their own
    group. Extra columns are ignored, and empty input returns no rows.
    """
    lengths = docs.select(
        *group_cols, token_count(tokenize("text", tokenizer_path)).alias("length")
    )
    counts = materialize(
        lengths.groupBy(*group_cols, "length").agg(F.count("*").alias("n_docs"))
    )
    sum_exprs = {"docs": F.col("n_docs"), "tokens": F.col("n_docs") * F.col("length")}
    return running_totals(counts, group_cols, [F.desc("length")], sum_exprs).select(
        *group_cols,
        "length",
        "n_docs",
        F.col("docs_before").alias("docs_longer"),
        F.col("tokens_before").alias("tokens_longer"),
        F.expr("(docs_total - docs_before) / docs_total").alias("quantile"),
        F.expr("tokens_total - tokens_before + length * docs_before").alias(
            "truncated_tokens"
        ),
        F.col("docs_total").alias("total_docs"),
        F.col("tokens_total").alias("total_tokens"),
    )


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """For each probability (`share`) in [0, 1], return the smallest `length` covering at least that fraction of documents."""
    exact_probabilities = F.array(
        *(F.lit(Decimal(str(p))).cast("decimal(13,12)") for p in probabilities)
    )
    exploded = histogram.withColumn("share", F.explode(exact_probabilities))
    candidates = exploded.filter("total_docs - docs_longer >= share * total_docs")
    return candidates.groupBy(
        *group_cols, F.col("share").cast("double").alias("share")
    ).agg(F.min("length").alias("length"))


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` per `context_limit`, which need not be an observed length."""
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    # Suffix sums decrease with length, so the minimum belongs to the largest length within the limit.
    over_limit = exploded.groupBy(*group_cols, "context_limit", "total_tokens").agg(
        F.expr("min(if(length <= context_limit, docs_longer, total_docs))").alias(
            "docs_cut"
        ),
        F.expr("min(if(length <= context_limit, tokens_longer, total_tokens))").alias(
            "tokens_longer"
        ),
    )
    tokens_lost = F.expr("tokens_longer - context_limit * docs_cut")
    tokens_kept = F.col("total_tokens") - tokens_lost
    return over_limit.select(
        *group_cols,
        "context_limit",
        "docs_cut",
        tokens_kept.alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
