"""Check connected components, fuzzy matching and frequent itemsets against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from starworks.operators.components import find_component_roots
from starworks.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from starworks.operators.near_matches import find_fuzzy_pairs
from tests.helpers import multiset, make_df, collect_rows


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket long, item long", rows)


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_component_root_is_smallest_node_in_chains_stars_and_cycles(spark):
    chain = random.Random(6).sample(range(100, 220), 120)
    edges = [*pairwise(chain), *((50, leaf) for leaf in range(10, 40))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    roots = dict(
        find_component_roots(make_df(spark, "a long, b long", edges)).collect()
    )
    assert roots == {
        **dict.fromkeys(range(101, 220), 100),
        **dict.fromkeys([*range(11, 40), 50], 10),
        **dict.fromkeys([2, 3], 1),
    }


def test_query_planning_stays_fast_for_chain_needing_many_iterations(spark):
    edges = spark.range(10_000).selectExpr("id", "id + 1 AS next")
    assert collect_rows(find_component_roots(edges), "root") == {(0,): 10_000}


def test_each_pair_within_one_edit_is_returned_exactly_once(spark):
    rng = random.Random(7)
    names = ["".join(rng.choices("ab😀", k=rng.randrange(5))) for _ in range(120)]
    names += [
        "x" * 700,
        "x" * 699,
        "x" * 350 + "y" + "x" * 349,
        "y" + "x" * 698 + "y",
    ] * 2
    rows = [(person_id, rng.choice("NS"), name) for person_id, name in enumerate(names)]
    distances = [
        (id_a, id_b, edit_distance(name_a, name_b))
        for (id_a, town_a, name_a), (id_b, town_b, name_b) in combinations(rows, 2)
        if town_a == town_b and abs(len(name_a) - len(name_b)) <= 1
    ]
    people = make_df(spark, "id long, town string, name string", rows)
    result = find_fuzzy_pairs(people, "id", "name", ["town"])
    assert collect_rows(result) == multiset(
        *(pair for pair in distances if pair[2] <= 1)
    )


def test_very_long_strings_are_compared_without_truncation(spark):
    long_text = "abc" * 70_000
    rows = [
        (1, "N", long_text + "x"),
        (2, "N", long_text + "y"),
        (3, "N", long_text + "zz"),
        (4, "N", "q" + long_text),
    ]
    people = make_df(spark, "id long, town string, name string", rows)
    assert collect_rows(find_fuzzy_pairs(people, "id", "name", ["town"])) == multiset(
        (1, 2, 1)
    )


def test_high_frequency_string_yields_each_pair_once(spark):
    people = spark.range(1100).withColumns({"name": lit("ann"), "town": lit("N")})
    assert find_fuzzy_pairs(people, "id", "name", ["town"]).count() == 1100 * 1099 // 2


@pytest.mark.parametrize("min_baskets", [1, 3, 20])
def test_pair_counts_are_exact_when_large_baskets_are_handled_separately(
    spark, min_baskets
):
    rng = random.Random(min_baskets)
    sizes = [1, 2, 3, 9] * 15 + [70, 70, 90, 130] * (1 if min_baskets < 20 else 10)
    baskets = [sorted(rng.sample(range(150), size)) for size in sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert expected
    assert collect_rows(
        find_frequent_pairs(make_basket_items_df(spark, baskets), min_baskets)
    ) == multiset(*expected)


def test_finds_frequent_itemsets_of_all_sizes_and_flags_maximal_ones(spark):
    rng = random.Random(8)
    baskets = [sorted(rng.sample(range(-2, 8), rng.randrange(1, 6))) for _ in range(60)]
    baskets += [[1, 2, 3, 4, 5, 6]] * 4
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(2, 7)
        for itemset in combinations(basket, n)
    )
    frequent = {itemset: count for itemset, count in counts.items() if count >= 4}
    expected = [
        (list(itemset), count, not any(set(itemset) < set(other) for other in frequent))
        for itemset, count in frequent.items()
    ]
    result = find_frequent_itemsets(make_basket_items_df(spark, baskets), 4).collect()
    assert sorted(map(tuple, result)) == sorted(expected)
