"""Test frequent itemsets, PageRank and community detection against brute-force results and synthetic ground truth."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations
from math import log, prod

import numpy as np
import pytest

from tallyhouse.mining import centrality
from tallyhouse.mining.audiences import store_communities
from tallyhouse.mining.baskets import frequent_product_sets
from tallyhouse.mining.centrality import copurchase_product_rank
from tallyhouse.mining.identities import customer_identity_clusters
from tallyhouse.operators.communities import (
    MIN_LIFT,
    MAX_DILUTION,
    STRICTNESS,
    find_communities,
)
from tallyhouse.statements import load_statement
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_rows,
    task_metrics,
    write_shop,
)


def write_basket_shop(shop_dir, baskets):
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    return write_shop(
        shop_dir,
        store_orders=[{"order_id": order} for order in range(len(baskets))],
        order_items=[
            {"order_item_id": n, "order_id": order, "product_id": product}
            for n, (order, product) in enumerate(lines)
        ],
    )


@pytest.fixture
def shop_of_odd_shapes(tmp_path):
    """Build worst cases for PageRank convergence: a star, a long path, a high-weight edge and an isolated vertex."""
    star = [[-1, leaf] for leaf in range(100, 300)]
    path = [[n, n + 1] for n in range(60)]
    return write_basket_shop(
        tmp_path, [*star, *path, *[[60, 61, 61, None]] * 500, [999], [-64, -65, 10**15]]
    )


@pytest.mark.parametrize("shop", ["rough_shop", "shop_of_odd_shapes"])
def test_product_rank_is_within_one_percent_of_exact_solution(
    request, spark, monkeypatch, shop
):
    monkeypatch.setattr(centrality, "GIANT_ABOVE", 5)
    shop_dir = request.getfixturevalue(shop)
    lines_sql = f"FROM ({load_statement('live_lines')}) WHERE product_id NOT NULL"
    baskets = query_duckdb(
        shop_dir, f"SELECT list(DISTINCT product_id) {lines_sql} GROUP BY order_id"
    )
    edges = Counter(pair for (basket,) in baskets for pair in permutations(basket, 2))
    product_index = {
        product: index
        for index, product in enumerate(sorted({product for product, _ in edges}))
    }
    weights = np.zeros((len(product_index), len(product_index)))
    for (src, dst), weight in edges.items():
        weights[product_index[src], product_index[dst]] = weight
    exact_scores = np.linalg.solve(
        np.eye(len(product_index)) - 0.85 * weights / weights.sum(0),
        np.full(len(product_index), 0.15 / len(product_index)),
    )

    products, degrees, scores = zip(
        *sorted(collect_rows(copurchase_product_rank(spark, shop_dir))), strict=True
    )
    assert list(products) == list(product_index) and list(degrees) == list(
        (weights > 0).sum(0)
    )
    np.testing.assert_allclose(scores, exact_scores, rtol=0.01)


def test_product_rank_does_not_shuffle_baskets_per_iteration(at_scale, tmp_path):
    baskets = [[n, n + 1] for n in range(40)] * 50 + [
        [0, leaf] for leaf in range(100, 140)
    ] * 50
    shop = write_basket_shop(tmp_path / "landed", baskets)
    with task_metrics(at_scale, tmp_path) as tasks:
        assert len(collect_rows(copurchase_product_rank(at_scale, shop))) == 81
    shuffle_records = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for _, metrics in tasks
    )
    assert shuffle_records < 10 * sum(map(len, baskets))


@pytest.mark.parametrize("bulky_above", [4, 1000])
def test_frequent_itemsets_are_exact_regardless_of_basket_size_threshold(
    spark, tmp_path, bulky_above
):
    rng = random.Random(8)
    baskets = [rng.sample(range(-2, 11), size) for size in (1, 2, 4, 6, 12) * 8]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 5)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (
            ",".join(map(str, itemset)),
            len(itemset),
            count,
            count / 40 / prod(counts[product,] / 40 for product in itemset),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= 9
    ]
    itemsets_df = frequent_product_sets(
        spark,
        write_basket_shop(tmp_path, baskets),
        min_orders=9,
        bulky_above=bulky_above,
    )
    assert {size for _, size, _, _ in expected} == {2, 3, 4}
    assert_same_rows(collect_rows(itemsets_df), expected)


def test_accounts_sharing_skewed_email_key_form_one_cluster(spark, tmp_path):
    # These email addresses are synthetic test data.
    customers = [
        {"customer_id": n, "email": f"own{n}@shop.test" if n % 3 else " Same@shop.test"}
        for n in range(15_000)
    ]
    clusters = collect_rows(
        customer_identity_clusters(spark, write_shop(tmp_path, customers=customers))
    )
    assert_same_rows(
        clusters, [(n, n, 1) if n % 3 else (n, 0, 5000) for n in range(15_000)]
    )


@pytest.mark.parametrize("resellers", [3, 30])
def test_recovers_planted_communities_without_merging_stores_linked_only_by_resellers(
    spark, tmp_path, resellers
):
    rng = random.Random(4)
    planted_communities = [
        range(start, start + size)
        for start in range(100, 1300, 100)
        for size in [2 + start // 200]
    ]
    hub_store = 1
    inactive_store = 2
    small_stores = range(10_000, 11_500)
    stores = [store for community in planted_communities for store in community]
    purchases = [
        (-1 - reseller, store)
        for reseller in range(resellers)
        for store in (*stores, *small_stores)
    ]
    purchases += [(10**6 + store, store) for store in small_stores]
    for community in planted_communities:
        for customer in range(
            community[0] * 100, community[0] * 100 + 30 * len(community)
        ):
            noise_stores = [hub_store] * (rng.random() < 0.6) + [rng.choice(stores)] * (
                rng.random() < 0.3
            )
            purchases += [
                (customer, store)
                for store in [*rng.choices(community, k=4), *noise_stores]
            ]
    shop = write_shop(
        tmp_path / "landed",
        stores=[
            {"store_id": store}
            for store in (hub_store, inactive_store, *stores, *small_stores)
        ],
        store_orders=[
            {"order_id": n, "customer_id": customer, "store_id": store}
            for n, (customer, store) in enumerate(purchases)
        ],
    )
    actual = defaultdict(set)
    with task_metrics(spark, tmp_path) as tasks:
        for store, community, size in collect_rows(store_communities(spark, shop)):
            actual[community, size].add(store)
    singletons = [[store] for store in (hub_store, inactive_store, *small_stores)]
    assert actual == {
        (min(members), len(members)): set(members)
        for members in [*singletons, *planted_communities]
    }
    shuffle_records = [
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for _, metrics in tasks
    ]
    assert len(purchases) < sum(shuffle_records) < 40 * len(purchases)


def test_detects_dominant_community_with_high_degree_customers(spark, tmp_path):
    rng = random.Random(5)
    large_community = range(30)
    small_communities = [range(start, start + 16) for start in range(100, 2100, 100)]
    stores_by_customer = [
        rng.sample(community, 16)
        for community in [large_community] * 3000 + small_communities * 300
    ]
    purchases = [
        (customer, store)
        for customer, stores in enumerate(stores_by_customer)
        for store in stores
    ]
    expected = [
        (store, community[0], len(community))
        for community in (large_community, *small_communities)
        for store in community
    ]
    shop = write_shop(
        tmp_path,
        stores=[{"store_id": store} for store, _, _ in expected],
        store_orders=[
            {"order_id": n, "customer_id": customer, "store_id": store}
            for n, (customer, store) in enumerate(purchases)
        ],
    )
    assert_same_rows(collect_rows(store_communities(spark, shop)), expected)


def communities_from_all_pairs(sets_by_element, min_share):
    labels = {set_id: set_id for set_ids in sets_by_element for set_id in set_ids}
    while True:
        volume = Counter()
        edge_weights = Counter()
        squared_weights = Counter()
        merge_candidates = defaultdict(list)
        for set_ids in sets_by_element:
            label_counts = Counter(labels[set_id] for set_id in set_ids)
            volume.update(
                {a: 2 * count / len(set_ids) for a, count in label_counts.items()}
            )
            for a, b in permutations(label_counts, 2):
                weight = (
                    2
                    * label_counts[a]
                    * label_counts[b]
                    / len(set_ids)
                    / (len(set_ids) - 1)
                )
                edge_weights[a, b] += weight
                squared_weights[a, b] += weight**2
        for (a, b), observed in edge_weights.items():
            expected = (
                volume[a] * volume[b] / max(2 * len(sets_by_element) - volume[a], 1)
            )
            significance = min(observed / squared_weights[a, b], MAX_DILUTION) * (
                observed * log(observed / expected) - observed + expected
            )
            if observed >= max(
                min_share * volume[a], MIN_LIFT * expected
            ) and significance >= STRICTNESS * log(len(labels) + 1):
                merge_candidates[a].append((-significance, b))
        if not merge_candidates:
            return labels
        for a, candidates in merge_candidates.items():
            low, high = sorted((labels[a], labels[min(candidates)[1]]))
            labels = {
                set_id: low if community == high else community
                for set_id, community in labels.items()
            }


@pytest.mark.parametrize("min_share", [0, 0.08])
def test_communities_match_all_pairs_reference(spark, min_share):
    """At the higher min_share, most edge weight comes from elements in too many sets to reach the threshold alone."""
    rng = random.Random(6)
    groups = [range(start, start + 16) for start in range(0, 84, 14)]
    sets_by_element = [
        rng.sample(group, size) for group in groups for size in (3, 6, 14, 14, 15) * 25
    ]
    sets_by_element += [rng.sample(range(86), size) for size in (2, 5, 40) * 10]
    expected = communities_from_all_pairs(sets_by_element, min_share)
    memberships = [
        (set_id, element)
        for element, set_ids in enumerate(sets_by_element)
        for set_id in set_ids
    ]
    communities_df = find_communities(
        spark.createDataFrame(memberships, "set_id long, element long"), min_share
    )
    assert 1 < len(set(expected.values())) < len(expected)
    assert dict(collect_rows(communities_df, "set_id community")) == expected


def test_full_catalogue_basket_avoids_pairwise_expansion(spark, tmp_path):
    """Expanding a basket of 60,000 products would generate nearly two billion pairs."""
    shop = write_basket_shop(tmp_path, [range(60_000), *[[1, 2]] * 19])
    assert collect_rows(frequent_product_sets(spark, shop), "product_ids orders") == [
        ("1,2", 20)
    ]
    rank_stats_df = copurchase_product_rank(spark, shop).selectExpr(
        "count(*)", "min(neighbours)", "round(sum(score), 2)"
    )
    assert collect_rows(rank_stats_df) == [(60_000, 59_999, 1)]


def test_neighbour_counts_for_large_overlapping_baskets_with_sparse_ids(
    spark, tmp_path
):
    large_baskets = [
        range(start * 1009, (start + 20_000) * 1009, 1009)
        for start in (0, 10_000, 20_000)
    ]
    ranks_df = copurchase_product_rank(
        spark, write_basket_shop(tmp_path, [*large_baskets, [0, -1]]), tolerance=0.5
    )
    assert dict(collect_rows(ranks_df.groupBy("neighbours").count())) == {
        1: 1,
        19_999: 19_999,
        20_000: 1,
        29_999: 20_000,
    }
