"""Promotions are exploded into one row per overlapping time bucket, so they must never be broadcast."""

import re

import pytest

from tallyhouse.jobs import all_jobs
from tests.support import written_plans

PERIOD_JOIN_JOBS = [
    "promo_before_during",
    "settle_payments",
    "capped_promo_discounts",
    "checkout_booking",
    "stream_checkout_booking",
]


@pytest.mark.parametrize("name", PERIOD_JOIN_JOBS)
def test_exploded_promotions_use_sort_merge_join_even_for_small_inputs(
    spark, small_shop, tmp_path, name
):
    with written_plans() as plans:
        all_jobs()[name](spark, small_shop).write.parquet(str(tmp_path / "result"))
    assert set(re.findall(r"(\w+Join) \[store_id#\w+, _bucket", "\n".join(plans))) == {
        "SortMergeJoin"
    }
