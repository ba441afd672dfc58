"""Test that models outperform simple baselines on held-out data without data leakage."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import expr, translate

from tallyhouse import open_shop
from tallyhouse.models.customers import (
    customer_behaviour_clusters,
    repeat_purchase_model,
)
from tallyhouse.models.demand import category_demand_forecast
from tallyhouse.models.listings import product_category_model
from tallyhouse.models.recommendations import product_recommendations
from tallyhouse.models.returns import return_risk_model
from tallyhouse.models.uplift import promo_causal_uplift
from tallyhouse.statements import load_statement
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_rows,
    table,
    write_shop,
    written_plans,
)


@pytest.fixture(scope="module")
def shop(spark, medium_shop):
    return dict(open_shop(spark, medium_shop))


def collect_column_arrays(df):
    return [np.array(column) for column in zip(*sorted(collect_rows(df)), strict=True)]


def area_under_curve(labels, scores):
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(
        negative_scores, scores[labels], "left"
    ) + np.searchsorted(negative_scores, scores[labels], "right")
    return doubled_ranks.mean() / 2 / len(negative_scores)


def without_orders_from(shop, cutoff_date):
    return {
        **shop,
        "store_orders": shop["store_orders"].filter(
            f"order_datetime < TIMESTAMP_NTZ '{cutoff_date}'"
        ),
    }


def test_return_risk_is_calibrated_without_label_leakage(spark, shop, medium_shop):
    predictions_df = return_risk_model(spark, shop)
    order_item_ids, returned, risk = collect_column_arrays(predictions_df)
    labels_sql = """SELECT order_item_id, order_item_id IN (SELECT order_item_id FROM return_items)
                FROM order_items JOIN store_orders USING (order_id)
                WHERE order_status = 'delivered' AND order_datetime >= '2025-07-01'"""
    assert_same_rows(
        zip(order_item_ids, returned, strict=True),
        query_duckdb(medium_shop, labels_sql),
    )
    assert (
        area_under_curve(returned, risk) >= 0.62
        and abs(risk.mean() - returned.mean()) <= 0.01
    )

    masked_shop = {
        **shop,
        "return_items": shop["return_items"].join(
            predictions_df, "order_item_id", "left_anti"
        ),
    }
    np.testing.assert_allclose(
        collect_column_arrays(return_risk_model(spark, masked_shop))[2], risk, rtol=1e-6
    )


def test_return_risk_uses_sort_merge_joins_even_for_small_inputs(spark, small_shop):
    with written_plans() as plans:
        return_risk_model(spark, small_shop)
    assert set(
        re.findall(r"(\w+Join) \[(?:order|product|customer)_id", "\n".join(plans))
    ) == {"SortMergeJoin"}


def test_repeat_purchase_predictions_use_only_historical_orders(
    spark, shop, medium_shop
):
    customers, past_orders, ordered_again, probability = collect_column_arrays(
        repeat_purchase_model(spark, shop)
    )
    labels_sql = """SELECT customer_id, count_if(order_datetime < '2025-07-01') AS past,
                       bool_or(order_datetime >= '2025-07-01' AND order_datetime < '2025-09-29')
                FROM store_orders WHERE order_status <> 'cancelled' AND customer_id NOT NULL
                GROUP BY customer_id HAVING past > 0"""
    assert_same_rows(
        zip(customers, past_orders, ordered_again, strict=True),
        query_duckdb(medium_shop, labels_sql),
    )
    assert area_under_curve(ordered_again, probability) >= 0.72
    masked_predictions_df = repeat_purchase_model(
        spark, without_orders_from(shop, "2025-07-01")
    )
    np.testing.assert_allclose(
        collect_column_arrays(masked_predictions_df)[3], probability, rtol=1e-6
    )


def test_behaviour_clusters_are_compact_and_converged(spark, shop, medium_shop):
    customers, orders, spend, recency, promo_share, labels = collect_column_arrays(
        customer_behaviour_clusters(spark, shop)
    )
    features_sql = """SELECT customer_id, count(*), sum(order_total), DATE '2026-01-01' - max(order_datetime)::DATE,
                          avg((order_id IN (SELECT order_id FROM order_promotions))::INT)
                   FROM store_orders WHERE order_status <> 'cancelled' AND customer_id NOT NULL GROUP BY 1"""
    assert_same_rows(
        zip(customers, orders, spend, recency, promo_share, strict=True),
        query_duckdb(medium_shop, features_sql),
    )
    features = np.column_stack(
        [np.log(orders), np.log1p(spend.clip(0)), recency, promo_share]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((features - features[labels == cluster_no].mean(0)) ** 2).sum(1)
            for cluster_no in range(5)
        ]
    )
    assert (distances.argmin(0) == labels).mean() >= 0.97
    assert (
        distances[labels, np.arange(len(features))].sum() <= 0.40 * (features**2).sum()
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, shop, medium_shop
):
    history, holdout = defaultdict(set), set()
    purchases_sql = f"""SELECT customer_id, product_id, order_datetime < '2025-07-01'
                    FROM ({load_statement("live_lines")}) SEMI JOIN products USING (product_id) WHERE customer_id NOT NULL"""
    for customer, product, is_history in query_duckdb(medium_shop, purchases_sql):
        if is_history:
            history[customer].add(product)
        else:
            holdout.add((customer, product))
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (c, product)
        for c, purchased in history.items()
        for product in islice((p for p in popularity_ranking if p not in purchased), 10)
    }

    rows = sorted(collect_rows(product_recommendations(spark, shop)))
    recommended = {(customer, product) for customer, _, product in rows}
    assert [row[:2] for row in rows] == [
        (customer, position)
        for customer in sorted(history)
        for position in range(1, 11)
    ]
    assert len(recommended) == len(rows) and all(
        p in buyer_counts and p not in history[c] for c, p in recommended
    )
    assert len(recommended & holdout) >= 1.5 * len(baseline & holdout)
    assert (
        sorted(
            collect_rows(
                product_recommendations(spark, without_orders_from(shop, "2025-07-01"))
            )
        )
        == rows
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, shop, medium_shop):
    units_sql = f"""SELECT (category_id, order_datetime::DATE), sum(quantity)
                FROM ({load_statement("live_lines")}) JOIN products USING (product_id) WHERE quantity > 0 GROUP BY 1"""
    units_sold = Counter(dict(query_duckdb(medium_shop, units_sql)))
    categories, days, actual, forecast = collect_column_arrays(
        category_demand_forecast(spark, shop)
    )
    category_days = list(zip(categories, days, strict=True))
    assert len(category_days) == 40 * 28 and list(actual) == [
        units_sold[key] for key in category_days
    ]
    baseline = [
        units_sold[category, date(2025, 9, 24 + (day.day - 1) % 7)]
        for category, day in category_days
    ]
    assert np.abs(forecast - actual).sum() <= 0.8 * np.abs(baseline - actual).sum()
    assert set(categories[forecast == 0]) == set(categories) - {
        category for category, _ in units_sold
    }
    masked_predictions_df = category_demand_forecast(
        spark, without_orders_from(shop, "2025-10-01")
    )
    np.testing.assert_allclose(
        collect_column_arrays(masked_predictions_df)[3], forecast
    )


def test_category_predictions_are_case_insensitive_without_label_leakage(
    spark, shop, medium_shop
):
    rows = collect_rows(product_category_model(spark, shop))
    listings_sql = """SELECT product_id, known.category_id FROM products LEFT JOIN categories known USING (category_id)
                  WHERE known.category_id IS NULL OR created_date IS NULL OR created_date >= '2023-10'"""
    assert_same_rows([row[:2] for row in rows], query_duckdb(medium_shop, listings_sql))
    assert (
        np.mean(
            [label == predicted for _, label, predicted in rows if label is not None]
        )
        >= 0.8
    )
    column_overrides = {
        "category_id": expr("if(created_date < '2023-10', category_id, 1)"),
        "product_name": translate("product_name", "aeiouAEIOU", "AEIOUaeiou"),
    }
    masked_predictions_df = product_category_model(
        spark, {**shop, "products": shop["products"].withColumns(column_overrides)}
    )
    assert_same_rows(
        collect_rows(masked_predictions_df, "product_id predicted_category_id"),
        [(row[0], row[2]) for row in rows],
    )


def test_models_handle_minimal_training_data(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        categories=table("category_id", (1,), (2,)),
        products=table(
            "product_id product_name created_date",
            (1, "Mug", "2020-01-01"),
            (2, None, None),
            (3, "茶" * 9000, "2024"),
        ),
        store_orders=table(
            "order_id customer_id order_datetime order_status",
            (1, 1, datetime(2025, 6, 30), "paid"),
            (2, 2, datetime(2025, 6, 30), "paid"),
            (3, None, datetime(2025, 7, 1), "delivered"),
        ),
        order_items=table(
            "order_item_id order_id product_id", (1, 1, 1), (2, 2, 2), (3, 3, None)
        ),
    )
    assert collect_rows(return_risk_model(spark, shop)) == [(3, False, 0.5)]
    assert sorted(collect_rows(repeat_purchase_model(spark, shop))) == [
        (1, 1, False, 0.5),
        (2, 1, False, 0.5),
    ]
    assert collect_rows(customer_behaviour_clusters(spark, shop), "cluster_no") == [
        (0,),
        (0,),
    ]
    assert sorted(collect_rows(product_recommendations(spark, shop))) == [
        (1, 1, 2),
        (2, 1, 1),
    ]
    assert sorted(collect_rows(product_category_model(spark, shop))) == [
        (2, 1, 1),
        (3, 1, 1),
    ]


def test_fit_raises_if_not_converged_within_max_iterations(spark, shop, monkeypatch):
    monkeypatch.setattr("tallyhouse.models.convergence.MOST_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        promo_causal_uplift(spark, shop)


def test_uplift_recovers_known_effect_despite_seasonality(spark, tmp_path):
    """Baseline orders triple in peak season. Each promotion adds two orders a day at store 1, one at store 2 and none at store 3."""
    base_date = datetime(2024, 1, 1)
    promo_specs = {
        1: (1, 10, 20, 2),
        2: (2, 8, 16, 1),
        3: (2, 12, 24, 1),
        4: (3, 10, 20, 0),
        5: (5, -9, 99, 0),
        6: (4, 9, 3, 0),
    }
    orders = [
        {"store_id": store, "order_datetime": base_date + timedelta(day, hours=9)}
        for store in range(1, 6)
        for day in range(30)
        for _ in range(
            store * (3 if 10 <= day < 20 else 1)
            + sum(
                uplift
                for promo_store, start, end, uplift in promo_specs.values()
                if promo_store == store and start <= day < end
            )
        )
    ]
    shop = write_shop(
        tmp_path,
        products=table("product_id unit_cost", (1, 6)),
        promotions=[
            {
                "promo_id": promo,
                "store_id": store,
                "start_date": base_date + timedelta(start),
                "end_date": base_date + timedelta(end),
            }
            for promo, (store, start, end, _) in promo_specs.items()
        ],
        store_orders=[{"order_id": n, **order} for n, order in enumerate(orders)],
        order_items=[
            {"order_item_id": n, "order_id": n, "line_total": 10}
            for n in range(len(orders))
        ],
        order_promotions=table(
            "promo_id order_id discount_amount_applied", (1, 20, 30)
        ),
    )
    effects = sorted(
        collect_rows(
            promo_causal_uplift(spark, shop), "promo_id extra_orders extra_margin"
        )
    )
    assert effects.pop(4) == (5, None, None)
    np.testing.assert_allclose(
        effects, [(1, 20, 50), (2, 8, 32), (3, 12, 48), (4, 0, 0), (6, 0, 0)], atol=1
    )
