"""Flatten nested app orders to match the shop's order tables."""

from collections import ChainMap

from tallyhouse.sources.shop import Shop


def with_app_orders(shop: Shop) -> Shop:
    """Return the shop with its orders, items and order promotions replaced by the app's, which have fewer columns."""
    orders = shop["app_orders"].withColumnRenamed("app_order_id", "order_id")
    app_tables = {
        "store_orders": orders.drop("lines", "offers"),
        "order_items": orders.selectExpr("order_id", "inline(lines)"),
        "order_promotions": orders.selectExpr("order_id", "inline(offers)"),
    }
    return ChainMap(app_tables, shop)
