"""Rule-based quality filters that measure repetition within a text.

The line and n-gram thresholds come from Rae et al., 2021 (table A1).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from starloom.functions import ColumnOrName
from starloom.llm.arrays import (
    HASH_BASE,
    flatten_bytes,
    sizes_to_offsets,
    segment_ids,
    mix64,
    split_words,
)
from starloom.llm.workers import map_texts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityRules:
    """Minimum word count and maximum ratios for a text to pass. N-gram thresholds are keyed by n (n >= 2).

    A single duplicate line, however short, is a third of a three-line text. `dup_line_share` therefore
    applies only above `tolerated_dup_lines`; up to that count, only `dup_line_char_share` limits duplicate lines.
    """

    min_words: int = 50
    repeat_word_percent: int = 50
    symbols_per_word: float = 0.1
    dup_line_share: float = 0.3
    tolerated_dup_lines: int = 2
    dup_line_char_share: float = 0.2
    top_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    dup_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def share_limits(self) -> dict[str, float]:
        return {
            "symbols_per_word": self.symbols_per_word,
            "dup_line_share": self.dup_line_share,
            "dup_line_char_share": self.dup_line_char_share,
            **{
                f"top_{n}gram_share": limit for n, limit in self.top_ngram_share.items()
            },
            **{
                f"dup_{n}gram_share": limit for n, limit in self.dup_ngram_share.items()
            },
        }


def quality_report(text: ColumnOrName, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct of quality metrics and the pass/fail result for the full text.

    * `n_words`, `word_chars` (characters in words) and `n_symbols` (characters in `SYMBOLS`).
    * `n_dup_lines`: non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    * `base_failed`: the text fails `min_words` or `repeat_word_percent`.
    * `kept`: the text passes every rule. Otherwise, `failed_rule` names the first rule it fails.
    * One ratio per threshold. `top_<n>gram_share` is the largest fraction of word characters covered by one
      repeated n-gram; `dup_<n>gram_share` is the fraction covered by n-grams seen earlier in the text.

    Null or empty text has all-zero metrics and fails `min_words`. A ratio equal to its threshold passes.
    """
    columns = [
        *(f"{name} long" for name in _COUNTS),
        "base_failed boolean, kept boolean, failed_rule string",
        *(f"{name} double" for name in rules.share_limits()),
    ]
    return map_texts(
        text, lambda texts: _compute_batch_report(texts, rules), ", ".join(columns)
    )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id` and the `quality_report` fields for every row, including duplicates and null ids."""
    return docs.select("doc_id", quality_report("text", rules).alias("report")).select(
        "doc_id", "report.*"
    )


def _compute_batch_report(texts: pa.Array, rules: QualityRules) -> pa.Array:
    metrics = _compute_word_metrics(texts, rules) | _compute_line_metrics(texts)
    data, offsets = flatten_bytes(texts)
    metrics["n_symbols"] = np.diff(
        np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), offsets)
    )
    metrics["symbols_per_word"] = _safe_ratio(metrics["n_symbols"], metrics["n_words"])
    violations = {
        "min_words": metrics["n_words"] < rules.min_words,
        "repeat_word_percent": 100 * metrics["n_repeat_words"]
        > rules.repeat_word_percent * metrics["n_words"],
        **{name: metrics[name] > limit for name, limit in rules.share_limits().items()},
    }
    violations["dup_line_share"] &= metrics["n_dup_lines"] > rules.tolerated_dup_lines
    violation_matrix = np.array(list(violations.values()))
    passed = ~violation_matrix.any(axis=0)
    fields = {
        **{name: metrics[name].astype(np.int64) for name in _COUNTS},
        "base_failed": violations["min_words"] | violations["repeat_word_percent"],
        "kept": passed,
        "failed_rule": pa.array(list(violations)).take(
            pa.array(violation_matrix.argmax(axis=0), mask=passed)
        ),
        **{name: metrics[name] for name in rules.share_limits()},
    }
    return pa.record_batch(fields).to_struct_array()


def _compute_word_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray]:
    words, word_counts = split_words(texts)
    text_idx = segment_ids(word_counts)
    char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    word_chars = np.diff(char_offsets[sizes_to_offsets(word_counts)])
    metrics = {"n_words": word_counts, "word_chars": word_chars}
    max_n = max([REPEAT_WINDOW, *rules.top_ngram_share, *rules.dup_ngram_share])
    for n, starts, ngram_ids in _find_repeated_ngrams(words, word_counts, max_n):
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = np.bincount(
                text_idx[starts], _non_overlapping_ends(starts, n) - starts, len(texts)
            )
        if n in rules.dup_ngram_share:
            dup_starts = starts[_is_duplicate(ngram_ids)]
            covered_chars = np.bincount(
                text_idx[dup_starts],
                char_offsets[_non_overlapping_ends(dup_starts, n)]
                - char_offsets[dup_starts],
                len(texts),
            )
            metrics[f"dup_{n}gram_share"] = _safe_ratio(covered_chars, word_chars)
        if n in rules.top_ngram_share:
            order = np.argsort(ngram_ids, kind="stable")
            sorted_starts = starts[order]
            sorted_ids = ngram_ids[order]
            chars_per_ngram = np.bincount(
                sorted_ids,
                char_offsets[_non_overlapping_ends(sorted_starts, n, sorted_ids)]
                - char_offsets[sorted_starts],
            )
            covered_chars = np.zeros(len(texts))
            np.maximum.at(
                covered_chars, text_idx[sorted_starts], chars_per_ngram[sorted_ids]
            )
            metrics[f"top_{n}gram_share"] = _safe_ratio(covered_chars, word_chars)
    return metrics


def _find_repeated_ngrams(
    words: pa.Array, word_counts: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, n-gram ids) of the n-grams repeated within a text, for n from 2 to `max_n`.

    Each window's rolling hash is extended by one word per iteration. It is seeded with the text index so
    the same n-gram hashes differently across texts. Unique windows stay unique when extended, so they are pruned.
    """
    word_hashes = mix64(_factorize(words))
    text_ends = np.repeat(sizes_to_offsets(word_counts)[1:], word_counts)
    starts = np.arange(len(words))
    hashes = np.repeat(mix64(~np.arange(len(word_counts))), word_counts) + word_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[starts + (n - 1)]
        ngram_ids = _factorize(pa.array(hashes))
        repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        starts = starts[repeated]
        hashes = hashes[repeated]
        yield n, starts, ngram_ids[repeated]


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(line_lists.flatten())).to_numpy() > 0
    )
    lines = line_lists.flatten().filter(has_word)
    text_idx = segment_ids(pc.list_value_length(line_lists).to_numpy())[has_word]
    is_dup_line = _is_duplicate(
        _factorize(pa.array(text_idx << 32 | _factorize(lines)))
    )
    line_lengths = pc.utf8_length(lines).to_numpy()

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts))

    return {
        "n_dup_lines": sum_per_text(is_dup_line),
        "dup_line_share": _safe_ratio(sum_per_text(is_dup_line), sum_per_text(None)),
        "dup_line_char_share": _safe_ratio(
            sum_per_text(line_lengths * is_dup_line), sum_per_text(line_lengths)
        ),
    }


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode each distinct value as an integer code, assigned in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy()


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _non_overlapping_ends(
    starts: np.ndarray, n: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return the ends of sorted `n`-word windows, each clipped to the next start in its group to avoid overlap."""
    ends = starts + n
    np.minimum(
        ends[:-1],
        starts[1:],
        out=ends[:-1],
        where=True if groups is None else groups[:-1] == groups[1:],
    )
    return ends


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
