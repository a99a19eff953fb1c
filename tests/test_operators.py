"""Test the relational operators against brute-force results on skewed, multi-partition data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, permutations
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import sort_rows, rows
from tillstar.operators.components import connected_components
from tillstar.operators.frequency import lower_median, most_frequent
from tillstar.operators.itemsets import find_frequent_itemsets
from tillstar.operators.nearest import find_closest_names
from tillstar.operators.ordered import aggregate_preceding, join_as_of, rank_descending
from tillstar.operators.partners import top_cooccurring_items
from tillstar.session import default_setting, materialize


@pytest.fixture(autouse=True)
def as_on_big_data(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    with (
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


def skewed_key(rng: random.Random) -> int | None:
    return rng.choice([0, 0, 0, None, rng.randrange(40), rng.randrange(40)])


def basket_items(spark, baskets):
    records = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(spark.createDataFrame(records, "basket int, item int"), "items")


def test_running_aggregates_carry_across_partitions(spark, chance):
    records = [
        (skewed_key(chance), time, chance.choice([None, chance.randint(-9, 9)]))
        for time in range(400)
    ]
    df = spark.createDataFrame(records, "key int, time int, value int")
    aggregates = {"spent": (F.sum, col("value")), "peak": (F.max, col("value"))}
    expected = []
    for key, time, value in records:
        prior = [v for k, t, v in records if k == key and t < time and v is not None]
        expected.append(
            (key, time, value, *((sum(prior), max(prior)) if prior else [None] * 2))
        )
    assert rows(aggregate_preceding(df, ["key"], ["time"], aggregates)) == sort_rows(
        expected
    )


def test_ties_share_a_rank(spark, chance):
    scores = [chance.choice([0, chance.randint(-50, 50)]) for _ in range(300)]
    ranked_df = rank_descending(
        spark.createDataFrame(zip(scores), "score int"), "score", "rank"
    )
    assert rows(ranked_df) == sorted(
        (x, 1 + sum(other > x for other in scores)) for x in scores
    )


def test_as_of_join_matches_latest_event_at_or_before_timestamp(spark, chance):
    events = [
        (
            skewed_key(chance),
            chance.randrange(0, 90, 9),
            chance.choice([None, "a", "b"]),
        )
        for _ in range(120)
    ]
    probes = [(skewed_key(chance), chance.randrange(-5, 99)) for _ in range(300)]
    joined_df = join_as_of(
        spark.createDataFrame(probes, "key int, time int"),
        spark.createDataFrame(events, "key int, time int, label string"),
        ["key"],
        "time",
        "match",
    )
    expected = []
    for key, time in probes:
        candidates = [
            (t, label)
            for k, t, label in events
            if key is not None and k == key and t <= time
        ]
        expected.append((key, time, *sort_rows([(None, None), *candidates])[-1]))
    assert rows(joined_df, "key", "time", "match.time", "match.label") == sort_rows(
        expected
    )


def test_modes_and_medians(spark, chance):
    pairs = [
        (skewed_key(chance), chance.choice([None, *range(-3, 25)])) for _ in range(400)
    ]
    counts_df = (
        spark.createDataFrame(pairs, "key int, value int")
        .groupBy("key", "value")
        .count()
    )
    groups = defaultdict(list)
    for key, value in sort_rows(pair for pair in pairs if pair[1] is not None):
        groups[key].append(value)
    medians = sort_rows((key, median_low(group)) for key, group in groups.items())
    modes = sort_rows(
        (key, max(group, key=group.count)) for key, group in groups.items()
    )
    assert rows(lower_median(counts_df, "key", "value")) == medians
    assert rows(most_frequent(counts_df, "key", "value")) == modes


def test_connected_components_on_long_chain_star_and_degenerate_edges(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1200))]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000), (None, 4000)]
    members = defaultdict(set)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(range(1000, 1200)),
        {2000, 2001},
    ]
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize(
    ("narrow", "copies"), [(2, 0), (7, 0), (100, 0), (2, 1), (7, 3)]
)
def test_top_cooccurring_items_are_independent_of_counting_strategy(
    spark, chance, narrow, copies
):
    baskets = [
        {int(chance.expovariate(0.1)) for _ in range(chance.randint(1, 9))}
        for _ in range(90)
    ]
    baskets += [set(chance.sample(range(80), size)) for size in (20, 30, 30, 70)]
    baskets += baskets[-2:] * copies
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in set().union(*baskets):
        ranked = sorted(
            (-count, b) for (a, b), count in pair_counts.items() if a == item
        )
        expected += [
            (item, n + 1, other, -count) for n, (count, other) in enumerate(ranked[:3])
        ]
    result_df = top_cooccurring_items(basket_items(spark, baskets), 3, narrow)
    assert rows(result_df, "item", "position", "other", "shared") == sorted(expected)


def test_large_overlapping_baskets_avoid_pair_explosion(spark):
    large_baskets_df = spark.range(60_000).selectExpr("0 basket", "id item")
    large_baskets_df = large_baskets_df.union(
        spark.range(10_000, 70_000).selectExpr("1", "id")
    )
    small_baskets_df = spark.range(70_000).selectExpr("2 + id DIV 2", "id")
    result_df = top_cooccurring_items(large_baskets_df.union(small_baskets_df), 2)
    assert result_df.count() == 140_000
    assert rows(
        result_df.filter("item IN (0, 10000, 30001, 69999)"), "item", "other", "shared"
    ) == [
        *[(0, 1, 2), (0, 2, 1)],
        *[(10_000, 10_001, 3), (10_000, 10_002, 2)],
        *[(30_001, 10_000, 2), (30_001, 30_000, 3)],
        *[(69_999, 10_000, 1), (69_999, 69_998, 2)],
    ]


def test_finds_frequent_itemsets_of_every_size(spark, chance):
    baskets = [{0, *chance.sample(range(25), chance.randint(0, 6))} for _ in range(120)]
    baskets += [set(range(10, 17))] * 4 + [set(range(0, 24, 2))]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    )
    assert rows(find_frequent_itemsets(basket_items(spark, baskets), 4)) == expected


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(substitution, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1)


def test_closest_name_has_minimum_edit_distance(spark, chance):
    def make_words(alphabet: str, count: int, max_length: int) -> set[str]:
        lengths = (chance.randint(1, max_length) for _ in range(count))
        return {"".join(chance.choices(alphabet, k=length)) for length in lengths}

    names = make_words("abABÉ", 40, 7)
    spellings = make_words("ABÉX ", 120, 11)
    result_df = find_closest_names(
        *(
            spark.createDataFrame(zip([*texts, None]), "text string")
            for texts in (spellings, names)
        )
    )
    assert rows(result_df, "spelling", "distance", "name") == sorted(
        (
            spelling,
            *min((edit_distance(spelling, name.upper()), name) for name in names),
        )
        for spelling in spellings
    )
