"""Item co-occurrence, checked against brute-force counts at several large-basket thresholds."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from retailmart.operators.baskets import Baskets
from tests.support import assert_rows, create_df

_random = Random(0)
BASKETS = [
    *(_random.sample(range(9), _random.randint(1, 6)) for _ in range(60)),
    *(_random.sample(range(90), 70) for _ in range(2)),
    *(_random.sample(range(18), 12) for _ in range(4)),
    [1000],
]
PAIR_COUNTS = Counter(pair for items in BASKETS for pair in permutations(items, 2))


@pytest.fixture(
    scope="module", params=[1000, 7, 0], ids=["none large", "some large", "all large"]
)
def baskets(request, spark):
    rows = [(basket, item) for basket, items in enumerate(BASKETS) for item in items]
    df = create_df(
        spark, "basket bigint, item bigint", [*rows, *rows[::7], (None, 1), (1, None)]
    )
    return Baskets.of(df, "basket", "item", large_lines=request.param)


def test_frequent_pairs(baskets):
    assert baskets.count() == len(BASKETS)
    assert_rows(
        baskets.frequent_pairs(3),
        [(*pair, n) for pair, n in PAIR_COUNTS.items() if n >= 3],
    )


def test_frequent_sets(baskets):
    frequent_items = {item for (item, _), n in PAIR_COUNTS.items() if n >= 4}
    counts = Counter(
        itemset
        for items in BASKETS
        for size in (2, 3, 4)
        for itemset in combinations(sorted(frequent_items.intersection(items)), size)
    )
    expected = [(list(itemset), n) for itemset, n in counts.items() if n >= 4]
    assert_rows(baskets.frequent_sets(4, max_size=4), expected)


def test_centrality(baskets):
    degrees = Counter(a for a, _ in PAIR_COUNTS)
    out_weights = Counter(a for a, _ in PAIR_COUNTS.elements())
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(3):
        contributions = Counter()
        for (src, dst), weight in PAIR_COUNTS.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            item: 0.15 / len(degrees) + 0.85 * contributions[item] for item in degrees
        }
    expected = [(item, degrees[item], score) for item, score in scores.items()]
    assert_rows(baskets.centrality(iterations=3, damping=0.85), expected)


def test_large_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(100_000).select(F.lit(0), "id")
    small_baskets_df = create_df(
        spark, "basket bigint, item bigint", [(1, 5), (1, 6), (2, 5), (2, 6), (2, -1)]
    )
    baskets = Baskets.of(small_baskets_df.union(large_basket_df), "basket", "item")
    assert_rows(baskets.frequent_pairs(3), [(5, 6, 3), (6, 5, 3)])
    degree_counts_df = baskets.centrality(1, 0.85).groupBy("partners").count()
    assert_rows(degree_counts_df, [(2, 1), (99_999, 99_998), (100_000, 2)])
