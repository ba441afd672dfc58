"""Verify that the rough_shop fixture has the data quality issues and key skew that comparison tests rely on."""

import re

import pytest

from tallyhouse import open_shop
from tallyhouse.operators.groups import Groups
from tallyhouse.statements import load_statement
from tests.support import query_duckdb

AUDITS = (
    "payment_exceptions",
    "applied_promotion_audit",
    "return_item_audit",
    "order_line_audit",
    "price_lines",
)


@pytest.mark.parametrize("audit", AUDITS)
def test_fixture_covers_every_audit_problem(rough_shop, audit):
    problems = query_duckdb(
        rough_shop,
        f"SELECT DISTINCT problem FROM ({load_statement(audit)}) WHERE problem NOT NULL",
    )
    assert {problem for (problem,) in problems} == set(
        re.findall(r"THEN '(\w+)'", load_statement(audit))
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("order_items", "order_id"),
        ("order_items", "product_id"),
        ("payments", "order_id"),
        ("order_promotions", "order_id"),
        ("return_items", "order_item_id"),
    ],
)
def test_large_tables_have_hot_keys(spark, rough_shop, name, key):
    assert Groups.of(open_shop(spark, rough_shop)[name], key).hot
