"""Publish the six standard business reports in a single job."""

from collections import ChainMap
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.analytics import facts
from tallyhouse.analytics.categories import category_net_margin
from tallyhouse.analytics.customers import segment_aov
from tallyhouse.analytics.products import product_return_rates
from tallyhouse.analytics.promotions import promo_discount_ratio, promo_stacking_risk
from tallyhouse.analytics.stores import store_margin
from tallyhouse.functions.columns import literal, named_columns
from tallyhouse.functions.rules import SEGMENT_RANK
from tallyhouse.operators.parallel import map_in_parallel
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.outputs import Location, OutputFolder
from tallyhouse.sources.shop import Source, open_shop

HEADLINES = "headlines"
SHARED_RELATIONS = (
    facts.promotions_per_order,
    facts.order_sales_by_category,
    facts.accepted_return_items,
)


class Report(NamedTuple):
    """A report definition: its query (`run`), row identifier (`subject`) and key metric (`headline`).

    Rows are sorted by `rank` if set, otherwise by `headline`, with ties broken by `subject`.
    """

    run: Callable[[SparkSession, Source], DataFrame]
    subject: str
    headline: str
    ascending: bool = False
    rank: str | None = None

    def numbered(self, df: DataFrame) -> DataFrame:
        """Sort the rows in a single partition and add a 1-based `position` column.

        One partition is enough because every report is a top-N list or has one row per segment or category.
        """
        sort_columns = [expr(self.rank or self.headline), expr(self.subject)]
        sorted_df = df.repartition(1).sortWithinPartitions(
            sort_columns, ascending=[self.ascending, True]
        )
        return sorted_df.selectExpr(
            "INT(monotonically_increasing_id()) + 1 AS position", "*"
        )


REPORTS = {
    "store_margin": Report(store_margin, "store_id", "gross_margin_per_order"),
    "segment_aov": Report(
        segment_aov,
        "customer_segment",
        "avg_order_value",
        ascending=True,
        rank=SEGMENT_RANK,
    ),
    "promo_discount_ratio": Report(
        promo_discount_ratio, "promo_id", "discount_to_revenue_pct"
    ),
    "promo_stacking_risk": Report(promo_stacking_risk, "'all'", "avg_discount_pct"),
    "product_return_rates": Report(
        product_return_rates, "product_id", "return_rate_pct"
    ),
    "category_net_margin": Report(
        category_net_margin, "category_id", "net_margin_pct", ascending=True
    ),
}


def analysis_report_pack(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Run the six reports in parallel on the same tables and publish them, replacing the previous version.

    Relations shared by multiple reports are computed once. Each report is written as a single sorted
    file with a `position` column. Returns the `headlines` table published alongside them, which holds
    the position, subject and key metric of every report row.
    """
    shop = facts.with_shared_relations(
        spark, open_shop(spark, source), *SHARED_RELATIONS
    )
    # The per-category aggregate has the same totals, so reuse it to shuffle the lines by order only once.
    shop = ChainMap(
        {facts.order_sales.__name__: facts.order_sales_by_category(shop)}, shop
    )
    with OutputFolder.at(spark, output, "reports").publish("reports") as version:

        def write_report(name: str) -> DataFrame:
            report = REPORTS[name]
            report_df = version.write(name, report.numbered(report.run(spark, shop)))
            headline_columns = named_columns(
                subject=f"STRING({report.subject})", headline=report.headline
            )
            return report_df.select(
                *named_columns(report=literal(name)), "position", *headline_columns
            )

        return version.write(
            HEADLINES,
            union_by_name(map_in_parallel(spark, write_report, REPORTS).values()),
        )
