"""Test random assignment and sampling jobs for output size, distribution and seed reproducibility."""

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations
from math import sqrt

import numpy as np
import pytest

from tallyhouse import open_shop
from tallyhouse.campaigns.assignments import (
    assign_foreign_key,
    assign_uniform,
    assign_unique_codes,
    assign_weighted,
    split_cohorts,
)
from tallyhouse.campaigns.samples import sample_exact, sample_per_group
from tallyhouse.functions.draws import RandomDraws
from tallyhouse.operators.codes import CodeFormat, with_unique_codes
from tallyhouse.orders.offers import select_promotions
from tallyhouse.statements import load_statement
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_rows,
    table,
    write_shop,
)

RANDOM_JOBS = [
    assign_weighted,
    assign_uniform,
    assign_foreign_key,
    split_cohorts,
    assign_unique_codes,
    sample_per_group,
    sample_exact,
    select_promotions,
]


@pytest.mark.parametrize("job", RANDOM_JOBS)
def test_output_depends_on_seed_but_not_partitioning(spark, small_shop, job):
    repartitioned_shop = {
        name: df.repartition(5) for name, df in open_shop(spark, small_shop).items()
    }
    result = sorted(collect_rows(job(spark, small_shop)))
    assert result == sorted(collect_rows(job(spark, repartitioned_shop)))
    assert result != sorted(collect_rows(job(spark, small_shop, seed=7)))


def test_group_sizes_match_weights_across_id_subsets(spark, large_shop):
    assignments = sorted(collect_rows(assign_weighted(spark, large_shop)))
    for subset in (
        assignments,
        assignments[: len(assignments) // 2],
        [row for row in assignments if row[0] % 2 == 0],
    ):
        sizes = Counter(group for _, group in subset)
        for group, weight in {"a": 0.5, "b": 0.35, "c": 0.15}.items():
            assert abs(sizes[group] - len(subset) * weight) <= 4 * sqrt(
                len(subset) * weight * (1 - weight)
            )


def test_every_ordered_sample_is_equally_likely(spark):
    draws = RandomDraws("id")
    samples_df = spark.range(24_000).selectExpr(
        draws.sample("s", "3", "4"),
        draws.sample("s", "0", "4"),
        draws.sample("s", "3", "0"),
    )
    counts = Counter(tuple(map(tuple, row)) for row in samples_df.collect())
    assert set(counts) == {
        (permutation, (), ()) for permutation in permutations(range(1, 5), 3)
    }
    assert all(abs(count - 1000) <= 4 * sqrt(1000) for count in counts.values())


def test_rejects_invalid_weights():
    with pytest.raises(ValueError, match="weights"):
        RandomDraws("id").weighted("group", {"a": 1, "b": -1})


def test_draws_are_uniform_uncorrelated_and_cover_their_range(spark, large_shop):
    order_times = dict(
        query_duckdb(large_shop, "SELECT order_id, order_datetime FROM store_orders")
    )
    rows = collect_rows(assign_uniform(spark, large_shop))
    draws = np.array(
        [
            (delay, factor, (ts - order_times[order]).total_seconds())
            for order, delay, factor, ts in rows
        ]
    )
    assert (
        len(draws) == len(order_times)
        and set(draws[:, 0]) == set(range(1, 121))
        and not (draws[:, 2] % 1).any()
    )
    tolerance = 3 / sqrt(len(draws))
    for values, (low, high) in zip(
        draws.T, [(0, 120), (0.95, 1.05), (2 * 86400, 45 * 86400)], strict=True
    ):
        assert low <= values.min() and values.max() <= high
        empirical_cdf = np.searchsorted(np.sort(values), values, side="right") / len(
            values
        )
        assert np.abs(empirical_cdf - (values - low) / (high - low)).max() <= tolerance
    assert np.abs(np.corrcoef(draws.T) - np.eye(3)).max() <= tolerance


def test_assigned_foreign_keys_are_valid_and_skewed_to_hot_keys(spark, tmp_path):
    stores = [n**2 - 3 for n in range(25)]
    shop = write_shop(
        tmp_path,
        stores=[{"store_id": store} for store in stores],
        customers=[{"customer_id": n} for n in range(5000)],
    )
    store_counts = Counter(
        store for _, store in collect_rows(assign_foreign_key(spark, shop))
    )
    assert set(store_counts) == set(stores) and store_counts.total() == 5000
    for store in stores:
        expected = 5000 * (0.6 / 25 + (0.4 / 2 if store in stores[:2] else 0))
        assert abs(store_counts[store] - expected) <= 4 * sqrt(expected)


def test_assigned_foreign_key_is_null_when_stores_table_is_empty(spark, tmp_path):
    shop = write_shop(tmp_path, customers=table("customer_id", (1,), (2,)))
    assert sorted(collect_rows(assign_foreign_key(spark, shop))) == [
        (1, None),
        (2, None),
    ]


def test_cohorts_have_exact_sizes_and_no_id_order_bias(spark, tmp_path):
    cohorts = collect_rows(
        split_cohorts(
            spark,
            write_shop(tmp_path, customers=[{"customer_id": n} for n in range(2003)]),
        )
    )
    assert Counter(cohort for _, cohort in cohorts) == {1: 400, 2: 1001, 3: 602}
    assert (
        abs(sum(customer < 1001 for customer, cohort in cohorts if cohort == 1) - 200)
        <= 40
    )


def assert_uniform_sampling(rows, members_by_group, k):
    samples = defaultdict(dict)
    for group, draw_no, member, size in rows:
        assert member in members_by_group[group] and size == len(
            members_by_group[group]
        )
        samples[group][member] = draw_no
    assert all(
        sorted(samples[group].values()) == list(range(1, min(k, len(members)) + 1))
        for group, members in members_by_group.items()
    )
    min_drawn_first_count = sum(
        samples[group].get(min(members)) == 1
        for group, members in members_by_group.items()
    )
    assert abs(
        min_drawn_first_count
        - sum(1 / len(members) for members in members_by_group.values())
    ) <= 2 * sqrt(len(members_by_group))


def test_products_are_sampled_uniformly_per_store(spark, large_shop):
    products_by_store = dict(
        query_duckdb(
            large_shop,
            "SELECT store_id, list(product_id) FROM products WHERE is_active = 1 GROUP BY 1",
        )
    )
    assert_uniform_sampling(
        collect_rows(sample_per_group(spark, large_shop)), products_by_store, 3
    )


@pytest.mark.parametrize(
    ("shop", "asked", "given"), [("medium_shop", 2, 2), ("rough_shop", 9, 3)]
)
def test_eligible_promotions_are_sampled_uniformly(request, spark, shop, asked, given):
    shop_dir = request.getfixturevalue(shop)
    eligible_by_order = dict(
        query_duckdb(
            shop_dir,
            f"SELECT order_id, list(promo_id) FROM ({load_statement('eligible_promotions')}) GROUP BY 1",
        )
    )
    assert_uniform_sampling(
        collect_rows(select_promotions(spark, shop_dir, k=asked)),
        eligible_by_order,
        given,
    )


def test_ineligible_promotions_do_not_affect_selection(spark, tmp_path):
    active_dates = {"start_date": date(2024, 1, 1), "end_date": date(2024, 2, 1)}
    eligible = [
        {"promo_id": 1000 * n, "min_spend": n % 3, **active_dates} for n in range(9)
    ]
    expired_dates = {"start_date": date(2020, 1, 1), "end_date": date(2020, 2, 1)}
    expired = [{"promo_id": 7 * n + 1, **expired_dates} for n in range(140)]
    high_min_spend = [
        {"promo_id": -n - 1, "min_spend": 99, **active_dates} for n in range(140)
    ]
    orders = [{"order_id": n, "order_subtotal": 5} for n in range(200)]
    expected, actual = (
        collect_rows(
            select_promotions(
                spark,
                write_shop(tmp_path / name, store_orders=orders, promotions=promotions),
            )
        )
        for name, promotions in (
            ("few", eligible),
            ("many", [*eligible, *expired, *high_min_spend]),
        )
    )
    assert len(expected) == 400
    assert_same_rows(actual, expected)


def test_exact_sample_has_expected_size_and_respects_cap(spark, medium_shop):
    population = sorted(
        row[0] for row in query_duckdb(medium_shop, load_statement("returnable_orders"))
    )
    sample = dict(collect_rows(sample_exact(spark, medium_shop)))
    assert sorted(sample) == list(range(1, len(population) // 10 + 1))
    assert len(set(sample.values()) & set(population)) == len(sample)
    below_median_count = sum(
        order < population[len(population) // 2] for order in sample.values()
    )
    assert abs(below_median_count - len(sample) / 2) <= 2 * sqrt(len(sample))
    assert (
        sorted(collect_rows(sample_exact(spark, medium_shop, cap=25)))
        == sorted(sample.items())[:25]
    )


def test_generated_codes_do_not_collide_with_existing_promo_codes(spark, tmp_path):
    customers = [
        {"customer_id": n * 10**10, "marketing_opt_in": (1, 1, 0, 2, None)[n % 5]}
        for n in range(100)
    ]
    first_run = dict(
        collect_rows(
            assign_unique_codes(spark, write_shop(tmp_path / "a", customers=customers))
        )
    )
    existing_promotions = [
        {"promo_id": n, "promo_code": code}
        for n, code in enumerate([*first_run.values(), *first_run.values()])
    ]
    second_run = dict(
        collect_rows(
            assign_unique_codes(
                spark,
                write_shop(
                    tmp_path / "b", customers=customers, promotions=existing_promotions
                ),
            )
        )
    )
    assert len(first_run) == 40 and first_run.keys() == second_run.keys()
    codes = {*first_run.values(), *second_run.values()}
    assert len(codes) == 80 and all(
        re.fullmatch("PX[A-Z]{5}[0-9]{2}", code) for code in codes
    )


def test_unique_codes_use_full_capacity_and_raise_when_exceeded(spark):
    code_format = CodeFormat("X", letters=2, digits=1)
    existing_df = spark.sql("VALUES ('XAA0'), ('other') AS taken(code)")
    codes = collect_rows(
        with_unique_codes(
            spark.range(code_format.capacity - 1),
            "code",
            existing_df,
            code_format,
            RandomDraws("id"),
        ),
        "code",
    )
    assert len({("XAA0",), *codes}) == code_format.capacity
    with pytest.raises(ValueError, match="too few free codes"):
        with_unique_codes(
            spark.range(code_format.capacity),
            "code",
            existing_df,
            code_format,
            RandomDraws("id"),
        )
