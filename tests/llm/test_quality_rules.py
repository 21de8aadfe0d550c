from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import quality_rules, queries, sql
from starloom.llm.quality_rules import QualityRules, judge_quality
from tests.llm.samples import (
    make_documents_df,
    prose,
    run_sql,
    read_column_by_id,
    split_words,
)
from tests.support import assert_rows_equal


def test_base_metrics_match_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, sql.BASE_QUALITY_METRICS)
    result_df = queries.quality_rules(spark, corpus_dir).selectExpr(
        *expected.columns, "kept AND base_failed"
    )
    assert_rows_equal(result_df, [(*row, False) for row in expected.fetchall()])


def compute_reference_fractions(text: str) -> dict[str, float]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    fractions = {
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": len("".join(duplicate_lines))
        / max(len("".join(lines)), 1),
    }

    def compute_char_coverage(starts: list[int], n: int) -> float:
        covered_indices = {start + offset for start in starts for offset in range(n)}
        return sum(len(words[i]) for i in covered_indices) / max(len("".join(words)), 1)

    for n in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)
        duplicate_starts = [
            starts for starts in starts_by_ngram.values() if len(starts) > 1
        ]
        if n <= 4:
            fractions[f"top_{n}gram_share"] = max(
                (compute_char_coverage(starts, n) for starts in duplicate_starts),
                default=0,
            )
        else:
            fractions[f"dup_{n}gram_share"] = compute_char_coverage(
                [start for starts in duplicate_starts for start in starts[1:]], n
            )
    return fractions


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "éé ", "a b c d ", "\n"]), max_size=40).map(
            "".join
        ),
        min_size=1,
    )
)
def test_batch_repetition_fractions_match_per_text_brute_force(texts):
    for text, report in zip(
        texts,
        quality_rules._compute_batch_report(
            pa.array(texts), QualityRules()
        ).to_pylist(),
    ):
        expected = compute_reference_fractions(text)
        assert {name: report[name] for name in expected} == pytest.approx(expected)


def test_rejected_documents_report_failed_rule(spark):
    def make_numbered_words(start: int, count: int) -> str:
        return " ".join(f"w{i:03d}" for i in range(start, start + count))

    expected_rules = {
        make_numbered_words(0, 50): None,
        make_numbered_words(0, 49): "min_words",
        "so it goes " * 30: "repeat_word_percent",
        prose(1).replace(" ", " | "): "symbols_per_word",
        "".join(
            f"{make_numbered_words(i * 10, 10)}\nmenu\n" for i in range(9)
        ): "dup_line_share",
        f"{make_numbered_words(0, 90)} {make_numbered_words(0, 10)}": None,
        f"{make_numbered_words(0, 89)} {make_numbered_words(0, 10)}": "dup_10gram_share",
    }
    result_df = judge_quality(make_documents_df(spark, list(expected_rules))).select(
        "doc_id", "kept", "failed_rule"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, rule is None, rule)
            for doc_id, rule in enumerate(expected_rules.values())
        ],
    )


def test_allows_a_few_duplicate_lines_unless_they_are_long(spark):
    expected_rules = {
        f"Read more\n{prose(1)}\nRead more": None,
        f"Read more\n{prose(1)}" + "\nRead more" * 2: None,
        f"Read more\n{prose(1)}" + "\nRead more" * 3: "dup_line_share",
        f"{prose(2, 50)}\n{prose(1)}\n{prose(2, 50)}": "dup_line_char_share",
    }
    assert_rows_equal(
        judge_quality(make_documents_df(spark, list(expected_rules))).select(
            "doc_id", "failed_rule"
        ),
        enumerate(expected_rules.values()),
    )


def test_rules_agree_with_quality_labels(spark, generated_dir):
    quality_labels = read_column_by_id(generated_dir, "labels", "quality")
    rows = [
        row
        for row in queries.quality_rules(spark, generated_dir).collect()
        if row.n_words >= 50
    ]
    positives_passed, negatives_passed = (
        [row.kept for row in rows if quality_labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(positives_passed) >= 0.98 * len(positives_passed) and not any(
        negatives_passed
    )
