"""Test the generic operators against brute force on synthetic data with key skew and many ties."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from ordermill.operators.baskets import find_frequent_pairs, frequent_sets
from ordermill.operators.bloom import build_filter, probe_filter
from ordermill.operators.components import connected_components
from ordermill.operators.joins import mark_matched, matched, unmatched
from ordermill.operators.ranking import lower_medians, mark_first_per_key, with_rank
from ordermill.operators.sampling import sample_per_key
from ordermill.operators.sequences import with_position, with_previous
from ordermill.operators.similarity import find_similar_pairs
from tests.support.results import assert_same_rows, to_multiset

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def frame(spark):
    def create_df(rows, *columns):
        table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])
        return spark.createDataFrame(table).repartition(5)

    return create_df


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def test_null_join_keys_never_match_and_duplicates_do_not_fan_out(frame):
    left = frame([(1,), (1,), (2,), (0,), (None,)], "k")
    right = frame([(1,), (1,), (None,)], "k")

    assert_same_rows(matched(left, right, ["k"]), [(1,), (1,)])
    assert_same_rows(unmatched(left, right, ["k"]), [(2,), (0,), (None,)])
    assert mark_matched(left, right, ["k"], "found").filter("found").count() == 2


def test_mark_first_per_key_flags_exactly_one_duplicate(frame):
    df = frame([("a", 9)] * 50 + [("a", 1), ("b", 1), (None, 2), (None, 3)], "k", "v")
    marked = mark_first_per_key(df, ["k"], "v DESC", "first")

    assert marked.count() == 54
    assert_same_rows(
        marked.filter("first").drop("first"), [("a", 9), ("b", 1), (None, 3)]
    )


def test_rank_handles_mixed_signs_magnitudes_and_ties(frame, rng):
    values = [0] * 200 + [
        rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 18)) for _ in range(300)
    ]
    values += [2**62 + n for n in range(5)]
    ranked = with_rank(frame([(v,) for v in values], "v"), "v", "rank")

    assert_same_rows(
        ranked, [(v, 1 + sum(other > v for other in values)) for v in values]
    )


def test_lower_medians(frame, rng):
    groups = {
        n: sorted(rng.choice([1000, rng.randrange(2000)]) for _ in range(n))
        for n in range(1, 30)
    }
    df = frame([(n, v) for n, values in groups.items() for v in values], "k", "v")

    expected = [(n, values[(n - 1) // 2], n) for n, values in groups.items()]
    assert_same_rows(lower_medians(df, "v", ["k"]), expected)


def test_lag_and_row_number_for_group_spanning_many_partitions(frame, rng):
    rows = sorted(
        (rng.choice([3, 3, rng.randrange(9)]), rng.choice([5, 5, n]), n)
        for n in range(400)
    )
    previous = []
    positions = []
    seen = defaultdict(list)
    for group, *sort_key in rows:
        previous.append(
            (group, *sort_key, *(seen[group][-1] if seen[group] else (None, None)))
        )
        seen[group].append(sort_key)
        positions.append((group, *sort_key, len(seen[group])))

    df = frame(rows, "k", "time", "id")
    assert_same_rows(with_previous(df, ["k"], ["time", "id"]), previous)
    assert_same_rows(with_position(df, ["k"], ["time", "id"]), positions)


def test_connected_components_of_chain_star_cycle_and_self_loop(frame):
    chain = [(n, n + 1) for n in range(200)]
    star = [(999, n) for n in range(300, 500)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    labels = connected_components(
        frame([*chain, *star, *cycle, (7000, 7000)], "a", "b")
    )

    components = [range(201), [*range(300, 500), 999], range(-3, 0)]
    assert_same_rows(
        labels, [(n, min(nodes), len(nodes)) for nodes in components for n in nodes]
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_similar_pairs_in_dense_and_sparse_blocks(frame, rng, max_edits):
    def generate_text():
        letters = rng.choices("abé\U0001f600", k=rng.randrange(9))
        return "".join(letters) + rng.choice(["", "@x.test"])

    rows = [
        (n, rng.choice(["hot", "hot", "hot", f"b{n % 20}"]), generate_text())
        for n in range(400)
    ]
    expected = [
        (i, j, a, b, edits)
        for (i, block, a), (j, other_block, b) in combinations(rows, 2)
        if block == other_block and (edits := edit_distance(a, b)) <= max_edits
    ]
    assert_same_rows(
        find_similar_pairs(frame(rows, "id", "block", "text"), max_edits), expected
    )


def test_frequent_pairs_with_large_baskets(frame, rng):
    baskets = [
        rng.sample(range(60), size) for size in [55, 50, 40, 30, 9] + [1, 2, 3, 4] * 20
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pairs = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = frame(
        [(-n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )

    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pairs.items()
        if n >= 3
    ]
    assert_same_rows(find_frequent_pairs(basket_items, 3, tile_items=8), expected)


def test_frequent_sets_of_any_size(frame, rng):
    baskets = (
        [range(11)]
        + [range(5)] * 3
        + [rng.sample(range(11), rng.randrange(1, 5)) for _ in range(60)]
    )
    counts = Counter(
        subset
        for basket in baskets
        for k in range(2, 12)
        for subset in combinations(sorted(basket), k)
    )
    basket_items = frame(
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )

    actual = {tuple(items): n for items, n in frequent_sets(basket_items, 4).collect()}
    assert actual == {subset: n for subset, n in counts.items() if n >= 4}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_filter(spark.range(-100_000, 100_000, 2), "id")
    probed = probe_filter(spark.range(-100_000, 100_000), "id", bloom_filter, "maybe")

    false_negatives, false_positives = probed.selectExpr(
        "count_if(id % 2 = 0 AND NOT maybe)", "count_if(id % 2 <> 0 AND maybe)"
    ).first()
    assert false_negatives == 0
    assert false_positives < 0.015 * 100_000


def test_sample_per_key_is_deterministic_and_uniform_over_duplicates(frame):
    values = ["hot"] * 30 + ["pair"] * 2 + [f"v{n}" for n in range(28)]
    df = frame(
        [(group, v) for group in range(400) for v in values] + [(-1, "few")] * 2,
        "k",
        "v",
    )

    sample = to_multiset(sample_per_key(df, ["k"], 6, seed=1))

    assert sample == to_multiset(sample_per_key(df.orderBy("v"), ["k"], 6, seed=1))
    assert sample != to_multiset(sample_per_key(df, ["k"], 6, seed=2))
    positions = {(group, number, size) for group, _, number, size in sample}
    full_groups = {
        (group, number, 60) for group in range(400) for number in range(1, 7)
    }
    assert positions == full_groups | {(-1, 1, 2), (-1, 2, 2)}
    assert sum(v == "hot" for _, v, _, _ in sample) == pytest.approx(1200, rel=0.07)
    assert max(Counter((g, v) for g, v, _, _ in sample if v != "hot").values()) == 2
