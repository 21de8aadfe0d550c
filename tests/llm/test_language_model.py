import math
from collections import Counter

import pytest

from starloom.llm import language_model, queries
from starloom.llm.language_model import (
    DIRECT_BITS,
    score_against_rest,
    score_documents,
    train_model,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_column_by_id,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def count_ngrams(texts, order: int) -> Counter:
    """Count n-grams up to `order`, keyed by word tuple. The empty tuple maps to the total word count."""
    counts = Counter()
    for words in (split_words(text, lower=True) for text in texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*(words[offset:] for offset in range(n))))
    return counts


def compute_reference_score(
    text, counts: Counter, order: int, held_out_counts: Counter
) -> tuple:
    words = split_words(text, lower=True)
    log_score = 0.0
    backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        while ngram and counts[ngram] == held_out_counts[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
        log_score += math.log10(
            ngram_count / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
        )
    log_score += backoffs * math.log10(0.4)
    return (
        len(words),
        backoffs,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def test_leave_one_out_scores_match_reference(spark, corpus_dir):
    texts = read_column_by_id(corpus_dir, "documents", "text")
    counts = count_ngrams(texts.values(), 3)
    expected = [
        (doc_id, *compute_reference_score(text, counts, 3, count_ngrams([text], 3)))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(queries.lm_scoring(spark, corpus_dir), expected)


def test_score_matches_hand_computed_value(spark):
    model = train_model(make_documents_df(spark, ["a b c", "a b d", "b c e"]))
    expected_score = 2 / 9 * 2 / 2 * 1 / 2 * (0.4 * 0.4 * 1 / 9) * (0.4**3 / 9)
    scored_df = score_documents(make_documents_df(spark, ["A b c d unknown"]), model)
    assert_rows_equal(
        scored_df, [(0, 5, 5, math.log10(expected_score), expected_score ** (-1 / 5))]
    )


@pytest.mark.parametrize(
    ("order", "bits", "corpus_size"),
    [(1, 1, 9), (5, 3, 9), (2, DIRECT_BITS + 2, 9), (3, None, 0)],
)
def test_trained_model_scores_new_documents(spark, order, bits, corpus_size):
    corpus = list(map(prose, range(corpus_size)))
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(7, 12))]
    counts = count_ngrams(corpus, order)
    scored_df = score_documents(
        make_documents_df(spark, texts),
        train_model(make_documents_df(spark, corpus), order, bits),
    )
    assert_rows_equal(
        scored_df,
        [
            (i, *compute_reference_score(text, counts, order, Counter()))
            for i, text in enumerate(texts)
        ],
    )


def test_small_blocks_and_relay_routing_do_not_change_scores(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    docs = make_documents_df(session, [*EDGE_CASE_TEXTS, *map(prose, range(12))])
    expected = score_against_rest(docs).collect()
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 1)
    assert language_model._build_word_blocks(docs).count() >= len(expected) // 2
    assert_rows_equal(score_against_rest(docs), expected)
    monkeypatch.setattr(language_model, "SHARD_WORDS", 100)
    monkeypatch.setattr(language_model, "DIRECT_BITS", 2)
    assert (
        language_model._explode_ngrams(docs, 3)
        .relayed.select("relay")
        .distinct()
        .count()
        > 2
    )
    assert_rows_equal(score_against_rest(docs), expected)


def test_scoring_shuffles_ngrams_once_and_never_shuffles_words(spark):
    scored_df = score_against_rest(make_documents_df(spark, list(map(prose, range(5)))))
    scored_df.collect()
    final_plan = get_physical_plan(scored_df).split("Initial Plan")[0]
    assert (
        final_plan.count("- Exchange") == 2
        and "ReusedExchange" in final_plan
        and "Broadcast" not in final_plan
    )
