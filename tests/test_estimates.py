"""Test that sketch-based approximations stay within their error bounds."""

from collections import Counter

from tallyhouse.analytics.estimates import (
    approx_best_sellers,
    approx_category_reach,
    approx_order_value_quantiles,
)
from tallyhouse.operators.frequent import heavy_hitters
from tallyhouse.statements import load_statement
from tests.support import query_duckdb, collect_rows


def test_approx_category_reach_is_close_to_exact_counts(spark, large_shop):
    exact_rows = query_duckdb(
        large_shop,
        f"""SELECT category_id, coalesce(month, 'all'), count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
            FROM (SELECT *, strftime(order_datetime, '%Y-%m') AS month FROM ({load_statement("live_lines")}))
            JOIN products USING (product_id) JOIN categories USING (category_id)
            GROUP BY category_id, ROLLUP (month)""",
    )
    pairs = list(
        zip(
            sorted(collect_rows(approx_category_reach(spark, large_shop))),
            sorted(exact_rows),
            strict=True,
        )
    )
    assert all(estimated[:3] == exact[:3] for estimated, exact in pairs)
    for column in (3, 4):
        assert all(
            abs(estimated[column] - exact[column]) <= 0.03 * exact[column] + 1
            for estimated, exact in pairs
        )


def test_approx_quantiles_are_order_totals_within_rank_error_bound(spark, large_shop):
    exact_rows = query_duckdb(
        large_shop,
        f"""SELECT store_id, used_any_promo, list(order_total::DOUBLE ORDER BY order_total)
            FROM ({load_statement("order_promo_usage")}) JOIN (SELECT order_id, store_id FROM store_orders) USING (order_id)
            GROUP BY ALL""",
    )
    estimated_rows = sorted(
        collect_rows(approx_order_value_quantiles(spark, large_shop))
    )
    for row, (store, used_any_promo, totals) in zip(
        estimated_rows, sorted(exact_rows), strict=True
    ):
        assert row[:3] == (store, used_any_promo, len(totals))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [rank for rank, total in enumerate(totals, 1) if total == estimate]
            assert (
                min(abs(rank - quantile * len(totals)) for rank in ranks)
                <= 0.001 * len(totals) + 1
            )


def assert_heavy_hitters(estimated_counts, exact_counts, min_share):
    threshold = min_share * sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count > threshold} <= set(
        estimated_counts
    )
    assert all(
        exact_counts[key] >= 0.75 * threshold
        and 0 <= exact_counts[key] - estimated_counts[key] <= threshold / 4
        for key in estimated_counts
    )


def test_approx_best_sellers_includes_all_heavy_hitters(spark, large_shop):
    exact_counts = dict(
        query_duckdb(
            large_shop,
            "SELECT product_id, count(*) FROM order_items WHERE product_id NOT NULL GROUP BY 1",
        )
    )
    assert_heavy_hitters(
        dict(collect_rows(approx_best_sellers(spark, large_shop))), exact_counts, 0.001
    )


def test_heavy_hitters_are_found_when_partition_sketches_reach_capacity(spark):
    key_expr = "CASE WHEN id % 19 = 0 THEN -1 WHEN id % 23 = 0 THEN NULL WHEN id > 56000 THEN -2 ELSE id END AS key"
    df = spark.range(0, 60_000, numPartitions=5).selectExpr(key_expr)
    exact_counts = Counter(key for (key,) in collect_rows(df) if key is not None)
    estimated_counts = dict(collect_rows(heavy_hitters(df, "key", 0.05)))
    assert set(estimated_counts) == {-1, -2}
    assert_heavy_hitters(estimated_counts, exact_counts, 0.05)
