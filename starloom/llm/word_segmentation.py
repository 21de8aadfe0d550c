"""Word segmentation of names such as `freeonlinecasino` using a unigram language model.

The word counts can be arbitrarily large because they are not shipped to the tasks. Instead, every
substring of a name is joined to them, and the Viterbi search runs over the matches.
"""

import math
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.executors import distribute_library
from starloom.functions import ColumnOrName
from starloom.operators.skew import lookup
from starloom.scratch import materialize

# Pseudocount added to each seed word's observed count, as a fraction of the corpus size.
LISTED_WORD_SHARE = 1e-4
# An out-of-vocabulary word has the probability of a word seen once, times that of drawing its letters at random.
ALPHABET_SIZE = 26


def count_words(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Return the `count` of each lowercased `word` (a run of ASCII letters). Null texts are ignored."""
    words = df.select(F.explode(F.split(text, "[^A-Za-z]+")).alias("word")).filter(
        "word != ''"
    )
    return words.groupBy(F.lower("word").alias("word")).count()


def segment_names(
    names: DataFrame, word_counts: DataFrame, seed_words: Collection[str] = ()
) -> DataFrame:
    """Split each distinct `name` into `words` that concatenate back to it. Null and empty names are dropped.

    `seed_words` are in the vocabulary even if the corpus lacks them. The work per name is quadratic in its length.
    """
    spark = names.sparkSession
    counts = materialize(word_counts.select("word", "count"))
    total = max(
        counts.agg(F.sum("count")).first()[0] or 0, round(1 / LISTED_WORD_SHARE)
    )
    pseudocounts = spark.range(1).select(
        F.explode(F.lit(sorted(seed_words)).cast("array<string>")),
        F.lit(round(total * LISTED_WORD_SHARE)),
    )
    costs = materialize(
        counts.union(pseudocounts)
        .groupBy("word")
        .agg(F.log(total / F.sum("count")).alias("cost"))
    )

    unique_names = materialize(names.select("name").filter("name != ''").distinct())
    starts = unique_names.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length("name") - 1))
    )
    spans = starts.withColumn(
        "end", F.explode(F.sequence(F.col("start") + 1, F.length("name")))
    )
    substrings = spans.withColumn(
        "word", F.substring("name", F.col("start") + 1, F.col("end") - F.col("start"))
    )
    matches = F.collect_list(F.struct("start", "end", "cost")).alias("known")
    lattices = unique_names.join(
        lookup(substrings, costs, "word", "inner").groupBy("name").agg(matches),
        "name",
        "left",
    )

    @F.arrow_udf("array<string>")
    def segment_batch(batch: pa.Array, matches: pa.Array) -> pa.Array:
        batch_costs = (
            {(word["start"], word["end"]): word["cost"] for word in words.as_py() or ()}
            for words in matches
        )
        segments = [
            viterbi(name, span_costs, math.log(total))
            for name, span_costs in zip(batch.to_pylist(), batch_costs)
        ]
        return pa.array(segments, pa.list_(pa.string()))

    distribute_library(spark)
    return lattices.select("name", segment_batch("name", "known").alias("words"))


def viterbi(
    name: str, costs: dict[tuple[int, int], float], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation, given known word costs by (start, end). Ties favour the longer last word."""
    letter_cost = math.log(ALPHABET_SIZE)

    def get_span_cost(start: int, end: int) -> float:
        return costs.get((start, end), unknown_cost + (end - start) * letter_cost)

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + get_span_cost(start, end), start)
                for start in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
