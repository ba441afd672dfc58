"""Test physical plans at a scale where no table is small enough to broadcast."""

import re

import pytest

from tallyhouse.analytics.allocation import (
    line_discount_allocation,
    order_category_sales,
)
from tallyhouse.analytics.customers import customer_segments
from tallyhouse.analytics.promotions import order_promo_usage
from tallyhouse.analytics.stores import store_margin, top_products_per_store
from tallyhouse.jobs import all_jobs
from tallyhouse.orders.offers import eligible_pairs
from tallyhouse.quality.audits import order_total_reconciliation
from tallyhouse.sources.bucketed import bucket_by_order
from tallyhouse.sources.shop import open_shop
from tests.support import UNSCALABLE_PLAN_PATTERN, get_physical_plan

REPORTING_PACKAGES = (
    "tallyhouse.analytics",
    "tallyhouse.quality",
    "tallyhouse.orders",
    "tallyhouse.campaigns",
)
REPORTS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__.startswith(REPORTING_PACKAGES)
}


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cross_join_row_wise_udf_or_single_partition_window(
    at_scale, tea_shop, name
):
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, get_physical_plan(REPORTS[name](at_scale, tea_shop))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(at_scale, tea_shop):
    plan = get_physical_plan(customer_segments(at_scale, tea_shop))
    assert "Not(EqualTo(order_status,cancelled))" in plan
    assert "ReadSchema: struct<customer_id:bigint,order_status:string>" in plan


@pytest.mark.parametrize(
    "name", ["store_margin", "allocate_discounts", "store_monthly_contribution"]
)
def test_hot_product_key_triggers_skew_join(at_scale, rough_shop, name):
    report_df = REPORTS[name](at_scale, rough_shop)
    report_df.collect()
    assert re.search(r"Join\(skew=true\) \[product_id", get_physical_plan(report_df))


def test_lines_of_large_order_are_distributed_across_tasks(at_scale, rough_shop):
    lines_pdf = (
        line_discount_allocation(at_scale, rough_shop)
        .selectExpr("order_id", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        lines_pdf[lines_pdf.order_id == 1].task.value_counts(normalize=True).max() < 0.5
    )


def test_top_n_limit_is_applied_before_shuffle(at_scale, tea_shop):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial",
        get_physical_plan(top_products_per_store(at_scale, tea_shop)),
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        store_margin(at_scale, tea_shop)
    )


def test_orders_join_promotions_on_store_and_time_bucket(at_scale, tea_shop):
    shop = open_shop(at_scale, tea_shop)
    plan = get_physical_plan(eligible_pairs(shop["store_orders"], shop["promotions"]))
    assert re.search(r"SortMergeJoin \[store_id#\w+, _bucket", plan)


def test_category_reports_shuffle_each_table_by_order_id_once(at_scale, tea_shop):
    plan = get_physical_plan(order_category_sales(open_shop(at_scale, tea_shop)))
    assert plan.count("Exchange hashpartitioning(order_id") == 3


def test_bucketed_tables_join_on_order_id_without_shuffle(at_scale, tea_shop, tmp_path):
    at_scale.sql(f"CREATE SCHEMA bucketed LOCATION '{tmp_path}'")
    shop = bucket_by_order(at_scale, tea_shop, "bucketed")
    for report in (order_promo_usage, order_total_reconciliation):
        assert "Exchange" not in get_physical_plan(report(at_scale, shop))
        assert sorted(report(at_scale, shop).collect()) == sorted(
            report(at_scale, tea_shop).collect()
        )
