"""All URLs in these tests are synthetic."""

import math
import random
from dataclasses import astuple
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from starloom.llm import queries, sql
from starloom.llm.url_filter import (
    UrlRule,
    apply_rules,
    classify_urls,
    naive_bayes_log_odds,
)
from starloom.llm.word_segmentation import count_words, segment_names, viterbi
from tests.llm.samples import run_sql, write_corpus
from tests.samples import make_df
from tests.support import assert_rows_equal, collect_by_key

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "https://example.org",
    "https://example.org?next=/es/",
    "HTTP://WWW.Example.ORG/es/Ü?a=://b.com/de/#c",
    "https://notexample.org/es/",
    "https://example.org/en/10#/es/",
    "https://example.org/ES/",
    "https://example.org:8080/es/",
    "https://user@Ä.example.com/de/\nx",
    "ftp://com/fr/",
    "https://10.0.0.1/7",
    "https://" + "x" * 5_000 + ".net/" + "de/" * 5_000,
]


@pytest.fixture(scope="module")
def odd_pages_dir(tmp_path_factory):
    pages = [
        {"page_id": page_id, "url": url} for page_id, url in enumerate(EDGE_CASE_URLS)
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-pages"), pages=pages)


@pytest.fixture
def word_counts(spark):
    texts = [
        "The best online news, the best shop.",
        "Garden tools: an online garden shop on line",
        None,
    ]
    return count_words(make_df(spark, "text string", zip(texts)), "text")


@pytest.mark.parametrize(
    "tables", ["generated_dir", "odd_pages_dir", "empty_corpus_dir"]
)
def test_rules_match_reference_sql_and_every_page_gets_a_verdict(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = queries.url_filter(spark, data_dir).collect()
    expected = run_sql(data_dir, sql.MATCHING_URL_RULES)
    assert sorted(row[:4] for row in actual) == sorted(expected.fetchall())
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in actual:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if (row.block_probability or 0) > 0.5 else "allow"
        )


def test_block_rule_takes_precedence_on_equal_length(spark):
    pages = make_df(spark, "page_id bigint, url string", [(1, "http://a.org/b/")])
    rules = [UrlRule("allow", "a.org"), UrlRule("block", "org", "/b/")]
    assert_rows_equal(
        apply_rules(pages, rules), [(1, "a.org", "/b/", "org/b/", "block")]
    )
    assert_rows_equal(apply_rules(pages, []), [(1, "a.org", "/b/", None, None)])


def test_segments_names_into_known_words_and_unknown_spans(spark, word_counts):
    splits = ["best online casino", "garden tools", "zqxv news", "zqxv", "a"]
    names = make_df(
        spark,
        "name string",
        [(split.replace(" ", ""),) for split in splits] + [("a",), ("",), (None,)],
    )
    actual = segment_names(names, word_counts, ["casino"])
    assert_rows_equal(
        actual, [(split.replace(" ", ""), split.split()) for split in splits]
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_minimum_cost_segmentation(seed):
    rng, name = random.Random(seed), "abcdefgh"
    costs = {
        span: rng.uniform(1, 20)
        for span in combinations(range(9), 2)
        if rng.random() < 0.5
    }

    def compute_cost(bounds) -> float:
        return sum(
            costs.get((start, end), 5 + (end - start) * math.log(26))
            for start, end in pairwise(bounds)
        )

    min_cost = min(
        compute_cost([0, *cuts, 8])
        for num_cuts in range(8)
        for cuts in combinations(range(1, 8), num_cuts)
    )
    assert compute_cost(
        [*map(name.index, viterbi(name, costs, 5)), 8]
    ) == pytest.approx(min_cost)


def test_naive_bayes_log_odds_match_hand_computed_values(spark):
    rows = [(1, True, "a a b"), (2, False, "b"), (3, False, "c")]
    examples = make_df(spark, "row int, label boolean, text string", rows)
    actual = naive_bayes_log_odds(
        examples.selectExpr("row", "label", "split(text, ' ') AS tokens")
    )
    prior = 2 / 3
    a = (3 / 6) / (1 / 5)
    b = (2 / 6) / (2 / 5)
    c = (1 / 6) / (2 / 5)
    assert_rows_equal(
        actual,
        [
            (1, math.log(prior * a * a * b)),
            (2, math.log(prior * b)),
            (3, math.log(prior * c)),
        ],
    )


def test_classifier_blocks_embedded_blocked_words_and_cooccurring_tokens(
    spark, word_counts
):
    urls = [
        "http://luckyspin.net/bonus",
        "http://gardennews.net/tools",
        "http://bestcasino.org/",
    ]
    urls += ["http://luckyspincasino.net/bonus"] * 20 + [
        "http://bestgardenshop.net/tools"
    ] * 40
    pages = make_df(
        spark,
        "page_id bigint, url string",
        [(min(i, 3), url) for i, url in enumerate(urls)],
    )
    classified = classify_urls(
        pages.selectExpr("*", "1 AS host", "2 AS row", "3 AS verdict"),
        queries.URL_RULES,
        word_counts,
    )
    assert_rows_equal(
        classified.groupBy("verdict").count(), [("block", 21), ("allow", 42)]
    )
    rows_by_id = collect_by_key(classified, "page_id")
    assert [rows_by_id[page_id].verdict for page_id in range(3)] == [
        "block",
        "allow",
        "allow",
    ]
    assert rows_by_id[2].host_words == ["best", "casino", "org"]


def make_pages_df(spark, urls):
    return make_df(spark, "page_id bigint, url string", list(enumerate(urls)))


def make_rules_df(spark, rules):
    return make_df(
        spark, "verdict string, host string, path string", map(astuple, rules)
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rules_dataframe_and_list_give_same_results(spark, broadcast_limit):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)

    def make_host_and_path(size: int) -> tuple[str, str]:
        host = rng.choices("ab", k=rng.randint(1, size))
        path = rng.choices("é/", k=rng.randrange(size))
        return ".".join(host), "/" + "".join(path)

    rules = [
        *queries.URL_RULES,
        *(
            UrlRule(rng.choice(["allow", "block"]), *make_host_and_path(3))
            for _ in range(40)
        ),
    ]
    pages = make_pages_df(
        session,
        [
            *EDGE_CASE_URLS,
            *("http://" + "".join(make_host_and_path(5)) for _ in range(300)),
        ],
    )
    pages = pages.union(pages).withColumn("page_id", F.nullif("page_id", F.lit(20)))
    assert_rows_equal(
        apply_rules(pages, make_rules_df(session, rules)),
        apply_rules(pages, rules).collect(),
    )


def test_handles_large_blocklist_skewed_to_one_host(spark):
    host_expr = "if(id % 4 = 0, concat('h', id, '.net'), 'big.net')"
    path_expr = "if(id % 4 = 0, NULL, concat('/', id))"
    rules = spark.range(400_000).selectExpr(
        "'block' AS verdict", f"{host_expr} AS host", f"{path_expr} AS path"
    )
    invalid_rules = make_rules_df(
        spark, [UrlRule(None, "net"), UrlRule("maybe", "net"), UrlRule("block", None)]
    )
    pages = make_pages_df(
        spark,
        [
            "http://www.h8.net/a",
            "http://h9.net/",
            "http://big.net/1234x",
            "http://big.net/x",
        ],
    )
    actual = apply_rules(pages, rules.union(invalid_rules)).select("page_id", "rule")
    assert_rows_equal(
        actual, [(0, "h8.net/"), (1, None), (2, "big.net/1234"), (3, None)]
    )
    assert_rows_equal(apply_rules(pages, invalid_rules).select("rule"), [(None,)] * 4)


@pytest.mark.parametrize("as_table", [False, True])
def test_classifier_generalizes_only_from_host_level_rules(
    spark, word_counts, as_table
):
    rules = [
        UrlRule("block", "com", "/de/"),
        UrlRule("block", "org", "/es/"),
        UrlRule("block", "zqxv.net"),
    ]
    rules = make_rules_df(spark, rules) if as_table else rules
    urls = ["http://news.com/es/", "http://zqxv.info/"]
    urls += [
        "http://news.com/de/",
        "http://news.org/es/",
        "http://zqxv.net/",
        *["http://garden.net/en/"] * 3,
    ] * 20
    rows_by_id = collect_by_key(
        classify_urls(make_pages_df(spark, urls), rules, word_counts), "page_id"
    )
    assert [
        (rows_by_id[page_id].rule, rows_by_id[page_id].verdict) for page_id in (0, 1)
    ] == [(None, "allow"), (None, "block")]


def test_blocked_word_is_detected_when_only_one_page_contains_it(spark, word_counts):
    urls = ["http://bestcasino.net/news", *["http://bestgarden.net/news"] * 30]
    classified = classify_urls(make_pages_df(spark, urls), [], word_counts)
    assert_rows_equal(classified.filter("verdict = 'block'").select("page_id"), [(0,)])


def test_classifies_held_out_hosts_by_segmented_words(spark):
    words_by_verdict = {
        "block": "lucky spin bonus prize wager chips payout dice".split(),
        "allow": "garden recipe library museum weather school travel science".split(),
    }
    neutral_words = "best online daily world".split()
    text = " ".join(
        [*words_by_verdict["block"], *words_by_verdict["allow"], *neutral_words] * 10
    )
    hosts = [
        ("".join([first, filler, second]), verdict)
        for verdict, words in words_by_verdict.items()
        for first, second in combinations(words, 2)
        for filler in neutral_words
    ]
    random.Random(0).shuffle(hosts)
    rules = [
        UrlRule(verdict, f"{name}.net")
        for name, verdict in hosts[40:]
        if verdict == "block"
    ]
    pages = make_pages_df(spark, [f"https://{name}.net/home" for name, _ in hosts])
    classified = classify_urls(
        pages,
        rules,
        count_words(make_df(spark, "text string", [(text,)]), "text"),
        blocked_words=(),
    )
    expected = [
        (page_id, None, verdict) for page_id, (_, verdict) in enumerate(hosts[:40])
    ]
    assert_rows_equal(
        classified.filter("page_id < 40").select("page_id", "rule", "verdict"), expected
    )
