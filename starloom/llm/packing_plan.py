"""Compute how many sequences to pack with each combination of lengths, using only the length histogram.

Implements non-negative least squares histogram packing (Krell et al., 2021). The cost depends on
the sequence capacity, not on the number of chunks. A histogram's last index is the capacity.
"""

from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_ROUNDS = 40
_DESCENT_STEPS = 100


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per length pattern, covering exactly the chunks in the histogram."""
    patterns = enumerate_full_patterns(histogram)
    plan, residual = round_pattern_counts(
        patterns, fit_pattern_counts(patterns, histogram), histogram
    )
    return plan + pack_residual(residual)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return every combination of up to three observed lengths that fills a sequence exactly.

    Each pattern lists its lengths in descending order, with 0 marking an empty slot.
    """
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    second, third = np.nonzero(
        np.tril(
            np.outer(is_present[: capacity // 2 + 1], is_present[: capacity // 3 + 1])
        )
    )
    first = capacity - second - third
    return np.stack([first, second, third], axis=1)[
        (first >= second) & is_present[first]
    ]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the histogram by weighted non-negative least squares.

    Weights are proportional to length, since leftover short chunks are easy to place. Each round adds
    a sample of error-reducing patterns to the active set, runs gradient descent on that set and drops
    patterns whose count reaches zero. This keeps the solution sparse, so rounding loses little.
    """
    weights = np.linspace(0, 1, len(histogram))
    rng = np.random.default_rng(0)
    slots = np.ascontiguousarray(patterns.T)
    counts = np.zeros(len(patterns))
    for _ in range(_ROUNDS):
        active = np.flatnonzero(counts)
        gains = _negative_gradient(
            slots,
            weights,
            histogram
            - _packed_histogram(slots[:, active], counts[active], len(histogram)),
        )
        candidates = np.flatnonzero(gains > 1e-6)
        if not len(candidates):
            break
        sampling_weights = gains[candidates] ** 2
        working_set = np.union1d(
            active,
            rng.choice(
                candidates,
                len(histogram) // 2,
                p=sampling_weights / sampling_weights.sum(),
            ),
        )
        counts[working_set] = _projected_gradient_descent(
            slots.take(working_set, axis=1), counts[working_set], histogram, weights
        )
    return counts


def round_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[Counter[Pattern], np.ndarray]:
    """Round pattern counts, capped by the available chunks, and return the plan and the residual histogram."""
    plan, residual = Counter(), histogram.copy()
    rounded = np.rint(counts).astype(np.int64)
    for index in np.argsort(-counts, kind="stable")[: np.count_nonzero(rounded)]:
        pattern = tuple(filter(None, patterns[index].tolist()))
        plan[pattern] = _consume_pattern(residual, pattern, rounded[index])
    return +plan, residual


def pack_residual(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack by best-fit decreasing, preferring two chunks that fill a sequence exactly over one that does not."""
    plan, remaining = Counter(), histogram.copy()
    while remaining.any():
        pattern = [int(np.flatnonzero(remaining)[-1])]
        available = remaining.copy()
        available[pattern] -= 1
        while next_lengths := _best_fit(available, len(remaining) - 1 - sum(pattern)):
            np.subtract.at(available, next_lengths, 1)
            pattern += next_lengths
        plan[tuple(pattern)] += _consume_pattern(
            remaining, tuple(pattern), remaining[pattern[0]]
        )
    return plan


def _best_fit(available: np.ndarray, remaining_capacity: int) -> list[int]:
    candidate_counts = available[: remaining_capacity + 1]
    if not candidate_counts.any():
        return []
    pair_counts = np.minimum(candidate_counts, candidate_counts[::-1])
    if remaining_capacity % 2 == 0:
        pair_counts[remaining_capacity // 2] //= 2
    if candidate_counts[remaining_capacity] or not pair_counts.any():
        return [int(np.flatnonzero(candidate_counts)[-1])]
    shorter = int(pair_counts.argmax())
    return [remaining_capacity - shorter, shorter]


def _consume_pattern(
    histogram: np.ndarray, pattern: Pattern, max_sequences: int
) -> int:
    """Subtract up to `max_sequences` copies of `pattern` from the histogram in place and return how many."""
    required = Counter(pattern)
    n_sequences = int(
        min(
            max_sequences,
            *(histogram[length] // count for length, count in required.items()),
        )
    )
    for length, count in required.items():
        histogram[length] -= n_sequences * count
    return n_sequences


def _packed_histogram(slots: np.ndarray, counts: np.ndarray, n_bins: int) -> np.ndarray:
    return sum(np.bincount(slot, counts, n_bins) for slot in slots)


def _negative_gradient(
    slots: np.ndarray, weights: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    return (weights * residual).take(slots).sum(axis=0)


def _projected_gradient_descent(
    slots: np.ndarray, counts: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent. The Hessian's row sums give a safe step size per pattern."""
    step_sizes = 1 / _negative_gradient(
        slots, weights, _packed_histogram(slots, np.ones(len(counts)), len(histogram))
    )
    lookahead = counts
    for iteration in range(_DESCENT_STEPS):
        gains = _negative_gradient(
            slots,
            weights,
            histogram - _packed_histogram(slots, lookahead, len(histogram)),
        )
        prev_counts = counts
        counts = np.maximum(lookahead + step_sizes * gains, 0)
        lookahead = counts + iteration / (iteration + 3) * (counts - prev_counts)
    return counts
