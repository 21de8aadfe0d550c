"""Test the generic operators against brute-force results, with limits small enough to exercise every code path."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations
from statistics import mean, variance

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, date_from_key
from starloom.functions.money import apply_rate, line_amount
from starloom.operators import merge, ranking, series
from starloom.operators.components import connected_components
from starloom.operators.diff import compare_tables
from starloom.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from starloom.operators.trimming import find_sigma_outliers
from tests.samples import make_df
from tests.support import assert_rows_equal, get_physical_plan

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)
series_and_day = st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 15))


def date_from_offset(offset: int) -> date:
    return date(2012, 2, 20) + timedelta(days=offset)


def test_amounts_are_rounded_once(spark):
    def round_amount(value: Decimal) -> Decimal:
        return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)

    rows = [
        (sign, Decimal("0.1235"), Decimal(basis_points) / 10_000)
        for basis_points in range(10_000)
        for sign in (1, -1)
    ]
    lines_df = make_df(
        spark, "quantity int, price decimal(19,4), share decimal(10,4)", rows
    )
    amounts_df = lines_df.select(
        line_amount("quantity", "price", "share"),
        apply_rate(F.expr("quantity * price"), "share"),
    )
    expected = [
        (round_amount(qty * price * (1 - rate)), round_amount(qty * price * rate))
        for qty, price, rate in rows
    ]
    assert_rows_equal(amounts_df, expected)


def test_date_spine_has_no_gaps_and_date_keys_round_trip(spark):
    spine_df = series.date_spine(
        make_df(
            spark,
            "day date",
            [(date_from_offset(800),), (None,), (date_from_offset(0),)],
        ),
        "day",
    )
    assert_rows_equal(
        spine_df.select("date_day", date_from_key(date_key("date_day"))),
        [(date_from_offset(n), date_from_offset(n)) for n in range(801)],
    )


@few_examples
@example(observations={("a", -3): 1, ("a", 2): None, (None, 4): 2, ("b", 15): 3})
@given(observations=st.dictionaries(series_and_day, st.none() | st.integers(0, 9)))
def test_forward_fill_uses_latest_observation(spark, observations):
    rows = [
        (key, date_from_offset(n), value) for (key, n), value in observations.items()
    ]
    observations_df = make_df(spark, "key string, day date, value int", rows)
    date_bounds = series.get_date_bounds(
        make_df(spark, "day date", [(date_from_offset(0),), (date_from_offset(10),)]),
        "day",
    )
    expected = []
    for key in {key for key, _ in observations}:
        for offset in range(11):
            latest_offset = max(
                (
                    n
                    for other_key, n in observations
                    if other_key == key and n <= offset
                ),
                default=None,
            )
            expected.append(
                (key, date_from_offset(offset), observations.get((key, latest_offset)))
            )
    assert_rows_equal(
        series.forward_fill(
            observations_df, ["key"], "day", date_bounds, pad_start=True
        ),
        expected,
    )


def test_as_of_join_uses_latest_value_except_for_null_dates(spark):
    dates_df = make_df(
        spark,
        "day date",
        [
            (date_from_offset(0),),
            (date_from_offset(1),),
            (date_from_offset(99),),
            (None,),
        ],
    )
    daily_df = make_df(
        spark,
        "since date, value int",
        [(date_from_offset(1), 5), (date_from_offset(2), 6)],
    )
    expected = [
        (date_from_offset(0), None),
        (date_from_offset(1), 5),
        (date_from_offset(99), 6),
        (None, None),
    ]
    assert_rows_equal(series.as_of_join(dates_df, "day", daily_df, "since"), expected)


def test_scd2_history_adds_version_per_change_including_nulls(spark):
    observations = [
        (1, date_from_offset(n), state)
        for n, state in enumerate([None, None, 5, 5, 6, 5])
    ]
    states_df = make_df(spark, "key int, day date, state int", observations)
    intervals = [
        (None, date_from_offset(0), date_from_offset(1)),
        (5, date_from_offset(2), date_from_offset(3)),
        (6, date_from_offset(4), date_from_offset(4)),
        (5, date_from_offset(5), None),
    ]
    expected = [
        (1, version, *interval) for version, interval in enumerate(intervals, start=1)
    ]
    assert_rows_equal(
        series.build_scd2_history(states_df, ["key"], "day", ["state"]), expected
    )


def test_compare_tables_counts_each_key_once(spark):
    old_df = make_df(
        spark,
        "id int, group int",
        [(1, 1), (1, 1), (2, 2), (3, None), (4, 4), (5, None), (6, 6)],
    )
    new_df = make_df(
        spark,
        "id int, group int",
        [(1, 1), (1, 1), (2, 9), (3, 3), (4, None), (5, None), (7, 7), (8, None)],
    )
    assert_rows_equal(
        compare_tables(old_df, new_df, "id"),
        [("id", 5, 0, 2, 1), ("group", 2, 1, 1, 1)],
    )


def test_row_index_is_contiguous_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**40), 2**40), 5_000)
    indexed_df = ranking.with_row_index(
        make_df(spark, "id bigint", [(n,) for n in ids]),
        [F.desc("id")],
        "index",
        slices=7,
    )
    assert_rows_equal(
        indexed_df, [(n, index) for index, n in enumerate(sorted(ids, reverse=True))]
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_span_partitions_for_skewed_and_null_keys(spark, by):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), n, rng.randint(-9, 9))
        for n in range(600)
    ]
    df = make_df(spark, "key string, id int, value int", rows)
    expected = []
    for key, n, value in rows:
        group_rows = [row for row in rows if not by or row[0] == key]
        expected.append(
            (
                key,
                n,
                value,
                sum(row[2] for row in group_rows if row[1] < n),
                sum(row[2] for row in group_rows),
            )
        )
    assert_rows_equal(
        ranking.running_totals(df, by, ["id"], {"value": F.col("value")}, slices=9),
        expected,
    )


def test_ties_share_ranks_and_scores(spark):
    values = [5] * 40 + list(range(23)) + [22, 22]
    df = make_df(spark, "key int, value int", [(1, value) for value in values])
    ranked_df = ranking.rank_descending(df, ["key"], "value", "rank")
    assert_rows_equal(
        ranked_df,
        [(1, value, 1 + sum(other > value for other in values)) for value in values],
    )
    scored_df = ranking.with_quantile_scores(df, {"score": F.col("value")}, levels=5)
    assert_rows_equal(
        scored_df,
        [
            (1, value, 1 + 5 * sum(other < value for other in values) // len(values))
            for value in values
        ],
    )


def test_latest_per_key_limits_rows_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", F.expr("id % 2"))
    latest_df = ranking.latest_per_key(df, ["key"], ["id"])
    assert ", 1, Partial" in get_physical_plan(latest_df)
    assert_rows_equal(latest_df, [(98, 0), (99, 1)])


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, "basket bigint, item bigint", rows)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(1, 4), (3, 4), (6, 7), (4, 100)]
)
def test_frequent_itemsets_are_exact_for_any_block_size(spark, min_baskets, block_size):
    rng = random.Random(min_baskets)
    baskets = [
        rng.sample(range(-3, 17), rng.choice([1, 2, 3, 4, 4, 9, 14])) for _ in range(50)
    ] + [range(-3, 20)]
    support_counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    itemsets_df = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), min_baskets, 4, block_size
    )
    assert_rows_equal(
        itemsets_df,
        [
            (list(items), count)
            for items, count in support_counts.items()
            if count >= min_baskets
        ],
    )


def test_large_baskets_count_toward_support_without_pair_explosion(spark):
    baskets = [range(50_000), range(0, 50_000, 2), [2, 4], [1, 2, 4], [1, 3], [1, 3]]
    pairs = find_frequent_pairs(make_basket_items_df(spark, baskets), min_baskets=3)
    assert_rows_equal(pairs.frequent, [(2, 4, 4), (1, 3, 3)])
    assert pairs.occurrences.count() < 20


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = random.Random(3).sample(range(-500, 10_000), 400)
    chain = nodes[:150]
    star = nodes[150:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        (20_000, 20_000),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, pair, [20_000])
        for node in component
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


@pytest.mark.parametrize("values_per_row", [1, 5, 1_000])
def test_sigma_clipping_matches_exact_arithmetic(spark, values_per_row):
    rng = random.Random(4)
    max_price = Decimal("999999999999999.9999")
    groups = {
        "hidden": [10] * 30 + [11] * 30 + [50, 10_000],
        "exactly three deviations": [Decimal("7.7")] * 17
        + [Decimal("7.6"), Decimal("7.8")],
        "smallest that can lose one": [1] * 10 + [2],
        "too small": [1] * 9 + [1_000],
        "down to one value": [1] * 200 + [10, 1_000, 100_000],
        "beyond 38 digits": [max_price] * 20 + [-max_price],
        "single": [3],
        "both ends, over many passes": [0] * 40
        + [(-4) ** power for power in range(1, 20)],
        "long tail": [
            Decimal(int(rng.paretovariate(1.5) * 10_000)) / 10_000 for _ in range(120)
        ],
    }
    expected = []
    for name, values in groups.items():
        for iteration in range(1, len(values)):
            exact_values = list(map(Fraction, values))
            group_mean, squared_threshold = mean(exact_values), 9 * variance(
                exact_values
            )
            outliers = {
                value
                for value in values
                if (Fraction(value) - group_mean) ** 2 > squared_threshold
            }
            expected += [(name, value, iteration) for value in outliers]
            values = [value for value in values if value not in outliers]
    prices = [(name, value) for name, values in groups.items() for value in values]
    prices_df = make_df(spark, "name string, price decimal(19,4)", prices)
    assert_rows_equal(
        find_sigma_outliers(
            prices_df, ["name"], "price", values_per_row=values_per_row
        ),
        expected,
    )


@pytest.mark.parametrize("values_per_row", [1, 1_000])
def test_outlier_detection_is_shift_invariant(spark, values_per_row):
    shifts = [100, 10**12, 10**14, -(10**14)]
    prices = [(shift, shift + (index == 20)) for shift in shifts for index in range(21)]
    prices_df = make_df(spark, "shift bigint, price decimal(19,4)", prices)
    outliers_df = find_sigma_outliers(
        prices_df, ["shift"], "price", values_per_row=values_per_row
    )
    assert_rows_equal(outliers_df, [(shift, shift + 1, 1) for shift in shifts])


def test_key_ranges_exclude_largest_gaps(spark, monkeypatch):
    monkeypatch.setattr(merge, "MAX_KEY_RANGES", 3)
    outlier_keys_df = make_df(spark, "id bigint", [(-(2**63),), (5,), (90,), (None,)])
    expected = [(-(2**63), -(2**63)), (5, 90), (10**9, 10**9 + 10**8 - 10**4)]
    assert (
        merge.compute_key_ranges(
            spark.range(10**9, 10**9 + 10**8, 10**4).union(outlier_keys_df), "id"
        )
        == expected
    )
    assert merge.compute_key_ranges(outlier_keys_df.filter("id IS NULL"), "id") == []
