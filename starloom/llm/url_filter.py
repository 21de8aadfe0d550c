"""URL filtering: allow or block pages by rule, falling back to a naive Bayes classifier.

The classifier is weakly supervised: it trains on the input pages and needs no labelled data. A page whose
rule is host-level takes that rule's verdict as its label. Any other page is labelled blocked if its host
contains a blocked word, and allowed otherwise. The model therefore also learns the words and paths that
co-occur with blocked ones. Path-level rules are not used as labels, because they would leak to the host's
other paths and to the same path on other hosts.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName
from starloom.llm.word_segmentation import segment_names
from starloom.operators.ranking import top_n_per_group
from starloom.operators.skew import lookup
from starloom.scratch import materialize

# Host keywords that indicate gambling, pornography, drug sales, piracy, spam and tracking.
BLOCKED_WORDS = frozenset("""
    ads adserver adult bets betting casino cialis escort gambling jackpot keygen lottery malware payday
    phishing pills poker porn roulette slots spam viagra warez xxx
    """.split())
# Pseudocount added to the blocked class for each seed word, so that even rare ones carry signal.
LISTED_WORD_COUNT = 50

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_WHOLE_HOST = r"^[^/]*/?\z"
# A DNS label has at most 63 characters. Longer runs of letters are segmented in chunks of that length.
_NAME = "[a-z]{1,63}"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching a lowercase `host` and all its subdomains when the URL path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def strip_html_tags(html: ColumnOrName) -> Column:
    """Replace HTML tags with spaces, which is sufficient for word counting."""
    return F.regexp_replace(html, "<[^<>]*+>", " ")


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule] | DataFrame) -> DataFrame:
    """Return `page_id`, the `host` and `path` of `url`, and the longest matching `rule` and its `verdict`, or null.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased, and the path continues
    to `?` or `#`. Both are empty if the URL is null or has no `://`. Ties on rule length are broken in favour of
    block rules, then by name.

    A list of rules is evaluated per row, without a shuffle. A blocklist of any size can be passed as a DataFrame
    with the `UrlRule` columns and is applied with a join. In that case a null path defaults to `/`, rules are
    deduplicated, and those with a null host or a verdict other than `allow` or `block` are ignored.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    if isinstance(rules, DataFrame):
        return _join_rules(parsed, rules)

    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    best_match = F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    return parsed.withColumn("first", best_match).select(*parsed.columns, "first.*")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    word_counts: DataFrame,
    blocked_words: Collection[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return the `apply_rules` columns with a `verdict` for every row, plus `host_words` and `block_probability`.

    Hosts are segmented into words using `word_counts` (see `count_words`). A page that matches no rule is
    blocked if its probability exceeds 0.5, and allowed if its URL contains no words, for example when it is
    null. Duplicate rows and null ids are classified and counted like any other row, extra columns are
    ignored, and empty input returns no rows.
    """
    with_rules = materialize(
        apply_rules(pages, rules).withColumn("row", F.monotonically_increasing_id())
    )
    segmented = lookup(
        with_rules,
        materialize(_segment_hosts(with_rules, word_counts, blocked_words)),
        "host",
    )
    segmented = segmented.withColumn("host_words", F.coalesce("host_words", F.array()))
    path_words = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), 0)
    tokens = F.concat(
        "host_words", F.transform(path_words, lambda word: F.concat(F.lit("/"), word))
    )
    has_blocked_word = F.arrays_overlap(
        "host_words", F.lit(sorted(blocked_words)).cast("array<string>")
    )
    label = F.when(
        F.col("rule").rlike(_WHOLE_HOST), F.col("verdict") == "block"
    ).otherwise(has_blocked_word)
    examples = materialize(segmented.withColumns({"tokens": tokens, "label": label}))

    scored = examples.join(naive_bayes_log_odds(examples, blocked_words), "row", "left")
    verdict = F.coalesce(
        "verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    ).alias("verdict")
    probability = (1 / (1 + F.exp(-F.col("log_odds")))).alias("block_probability")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "host_words", probability
    )


def naive_bayes_log_odds(
    examples: DataFrame, seed_words: Collection[str] = ()
) -> DataFrame:
    """Fit multinomial naive Bayes on `tokens` and a boolean `label`, and return `log_odds` for each `row` with tokens.

    Counts use Laplace smoothing. Each of `seed_words` gets a positive pseudocount of `LISTED_WORD_COUNT`, excluded
    from the totals so that other weights are unaffected. Weights stay in a DataFrame, whatever the vocabulary size.
    """
    label_aggs = F.count_if("label").alias("positive"), F.count_if(
        ~F.col("label")
    ).alias("negative")
    occurrences = examples.select("row", "label", F.explode("tokens").alias("token"))
    counts = materialize(occurrences.groupBy("token").agg(*label_aggs))
    positive, negative = (F.col(name) + 1 for name in ("positive", "negative"))
    total_positive, total_negative = (
        total or 1 for total in counts.agg(F.sum(positive), F.sum(negative)).first()
    )
    positive += F.when(
        F.col("token").isin(sorted(seed_words)), LISTED_WORD_COUNT
    ).otherwise(0)
    weights = counts.select(
        "token",
        F.log(positive / total_positive / (negative / total_negative)).alias("weight"),
    )
    class_counts = examples.agg(*label_aggs).first()
    prior = math.log((class_counts["positive"] + 1) / (class_counts["negative"] + 1))
    return (
        lookup(occurrences, weights, "token")
        .groupBy("row")
        .agg((F.sum("weight") + prior).alias("log_odds"))
    )


def _join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on each domain suffix of the host, then on the path truncated to each of that domain's prefix lengths.

    A page therefore joins only to the rules it matches, no matter how many rules its host has.
    """
    valid_rules = rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')")
    keyed_rules = valid_rules.selectExpr(
        "host AS domain", "coalesce(path, '/') AS prefix", "verdict"
    )
    distinct_rules = materialize(keyed_rules.distinct())
    lengths = materialize(
        distinct_rules.selectExpr("domain", "length(prefix) AS size").distinct()
    )
    max_depth = (
        distinct_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    with_ids = materialize(urls.withColumn("row", F.monotonically_increasing_id()))
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    joined = lookup(
        with_ids.select("row", "path", F.explode(domains).alias("domain")),
        lengths,
        "domain",
        "inner",
    )
    keys = materialize(
        joined.filter("size <= length(path)").selectExpr(
            "row", "domain", "left(path, size) AS prefix"
        )
    )
    matches = lookup(keys, distinct_rules, ["domain", "prefix"], "inner").withColumn(
        "rule", F.concat("domain", "prefix")
    )
    best_match = top_n_per_group(
        matches,
        ["row"],
        [-F.length("rule"), F.col("verdict") != "block", "rule"],
        1,
        "rank",
    )
    return with_ids.join(best_match, "row", "left").select(
        *urls.columns, "rule", "verdict"
    )


def _segment_hosts(
    pages: DataFrame, word_counts: DataFrame, seed_words: Collection[str]
) -> DataFrame:
    chunks = F.regexp_extract_all("host", F.lit(_NAME), 0)
    names = materialize(
        pages.select("host")
        .distinct()
        .select("host", F.posexplode(chunks).alias("place", "name"))
    )
    segmented = lookup(
        names, materialize(segment_names(names, word_counts, seed_words)), "name"
    )
    sorted_segments = F.array_sort(F.collect_list(F.struct("place", "words")))
    return segmented.groupBy("host").agg(
        F.flatten(sorted_segments["words"]).alias("host_words")
    )
