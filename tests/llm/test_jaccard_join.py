"""Test that the prefix-tree Jaccard join matches a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starworks.llm import jaccard_join
from starworks.llm.jaccard_join import cluster_near_duplicates, remove_near_duplicates
from starworks.llm.prefix_tree import Members, join_similar_sets
from starworks.llm.queries import near_duplicate_groups
from starworks.plain_sql import get_plain_sql
from tests.helpers import assert_same_table, multiset, collect_rows, run_sql
from tests.llm.texts import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    split_on_whitespace,
    generate_text,
)


def brute_force_components(sets, percent, can_pair=lambda i, j: True):
    """Return each set's neighbors and the lowest set index in its connected component."""
    neighbors, roots = [[] for _ in sets], list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and can_pair(i, j)
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            neighbors[i].append(j)
            neighbors[j].append(i)
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return neighbors, roots


def expected_groups(rows, percent=80):
    ids, shingle_sets = [], []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words = split_on_whitespace(lowercase_ascii(text))
        ids.append(doc_id)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    components = brute_force_components(
        shingle_sets, percent, lambda i, j: None not in (ids[i], ids[j])
    )
    return [
        (doc_id, len(shingles), ids[root], len(neighbors))
        for doc_id, shingles, neighbors, root in zip(
            ids, shingle_sets, *components, strict=True
        )
    ]


def make_members(sets):
    set_ids = [set_id for set_id, items in enumerate(sets) for _ in items]
    return Members(
        np.array(set_ids, int),
        np.array([item for items in sets for item in items], int),
    )


def make_near_duplicate_rows():
    """Generate borderline near-duplicates, overlapping windows, boilerplate and exact duplicates."""
    rng, texts = random.Random(5), []
    for seed, length in enumerate([9, 14, 70, 140, 400]):
        for _ in range(40):
            words = generate_text(seed, length).split()[
                : length - rng.randrange(length // 6 + 1)
            ]
            for _ in range(rng.randrange(length // 45 + 1)):
                words[rng.randrange(len(words))] = rng.choice(
                    ["", "edit", str(rng.random())]
                )
            texts.append(" ".join(words))
    chain_words = generate_text(8, 900).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 15)]
    texts += [
        f"{generate_text(9, 100)} {generate_text(100 + n_extra, n_extra)}"
        for n_extra in range(1, 40)
    ]
    texts += [generate_text(10, 50).upper()] * 100
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(
    changes=st.lists(
        st.sets(st.integers(0, 220), max_size=25), min_size=1, max_size=12
    ),
    percent=st.sampled_from([80, 90, 100]),
    data=st.data(),
)
def test_prefix_tree_link_counts_and_components_match_brute_force(
    changes, percent, data
):
    sets = [set(range(150)) ^ change for change in changes]
    exclusion_keys = [data.draw(st.sets(st.integers(0, 6), max_size=1)) for _ in sets]
    duplicate_counts = np.arange(1, len(sets) + 1)
    link_counts, component_ids = join_similar_sets(
        make_members(sets), make_members(exclusion_keys), duplicate_counts, percent
    )
    neighbors, roots = brute_force_components(
        sets, percent, lambda i, j: exclusion_keys[i].isdisjoint(exclusion_keys[j])
    )
    assert link_counts.tolist() == [
        sum(duplicate_counts[indices]) for indices in neighbors
    ]
    assert (
        len(set(zip(component_ids, roots, strict=True)))
        == len(set(component_ids))
        == len(set(roots))
    )


@pytest.mark.parametrize(("percent", "block_sets"), [(80, 512), (80, 7), (50, 16)])
def test_clusters_match_brute_force_across_block_sizes(spark, percent, block_sets):
    rows = make_near_duplicate_rows()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), percent=percent, block_sets=block_sets
    )
    assert collect_rows(clusters_df) == multiset(*expected_groups(rows, percent))


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_join_tiles = jaccard_join._join_tiles
    tile_row_counts = []

    def spy_join_tiles(tiles_df, percent):
        tile_row_counts.append(tiles_df.count())
        return original_join_tiles(tiles_df, percent)

    monkeypatch.setattr(jaccard_join, "_join_tiles", spy_join_tiles)
    words = generate_text(1, 100).split()
    texts = (
        " ".join([*words[: i % 100], str(i), *words[i % 100 :]]) for i in range(6000)
    )
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), block_sets=50
    )
    assert collect_rows(clusters_df, "component_id", "n_links") == {(0, 5999): 6000}
    assert tile_row_counts == [0]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_clusters_edge_case_rows(spark, rows):
    assert collect_rows(
        cluster_near_duplicates(make_documents_df(spark, rows))
    ) == multiset(*expected_groups(rows))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, None),
        (6, None),
        (None, other_text),
    ]
    rows += [(7, "b c d"), (7, "a b c"), (8, "B c d")]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == multiset(
        (3, text), (5, None), (6, None), (7, "a b c"), (None, other_text)
    )


def test_query_matches_plain_sql(spark, sample_dir):
    expected = run_sql(sample_dir, get_plain_sql(near_duplicate_groups))
    assert_same_table(near_duplicate_groups(spark, sample_dir).toArrow(), expected)
