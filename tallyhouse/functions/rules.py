"""Business rules shared across jobs. Statuses are always compared by exact match."""

from tallyhouse.functions.columns import array_literal, first_label, literal, is_in
from tallyhouse.functions.money import chargeable_amount
from tallyhouse.functions.times import midnight

# Orders count towards sales unless their status is cancelled or null.
LIVE_ORDER = "order_status <> 'cancelled'"
DELIVERED_ORDER = "order_status = 'delivered'"
ACCEPTED_RETURN = is_in("return_status", ("approved", "received", "refunded"))
COLLECTED_PAYMENT = is_in("payment_status", ("succeeded", "partial_refund", "refunded"))
MEETS_MIN_SPEND = "order_subtotal >= min_spend"

# Flags are numeric in landed tables and boolean in loaded tables; the cast handles both.
ACTIVE_PRODUCT = "CAST(is_active AS INT) <=> 1"
OPTED_IN = "CAST(marketing_opt_in AS INT) <=> 1"

# Tax is charged on the subtotal before discounts, and returned units are refunded at the price paid.
ORDER_TOTAL = chargeable_amount(
    "order_subtotal + shipping_fee + tax_amount - discount_total"
)
ITEM_REFUND = chargeable_amount("return_quantity * unit_price_at_purchase")

CURRENCY = "GBP"
STACK_LIMIT = 3
RISKY_DISCOUNT_SHARE = 0.30
MIN_CATALOG_SIZE = 5

# Minimum number of non-cancelled orders for each customer segment.
OCCASIONAL_FROM = 2
REPEAT_FROM = 6
SEGMENTS = {"One-Time": 1, "Occasional": OCCASIONAL_FROM, "Repeat": REPEAT_FROM}
SEGMENT_RANK = f"array_position({array_literal(SEGMENTS)}, customer_segment)"


def segment_of(order_count: str) -> str:
    """Map a customer's non-cancelled order count to a segment."""
    return first_label(
        {
            segment: f"{order_count} >= {SEGMENTS[segment]}"
            for segment in reversed(SEGMENTS)
        }
    )


def is_deep_discount(threshold: float = RISKY_DISCOUNT_SHARE) -> str:
    """Check whether an order's `total_discount` strictly exceeds the given fraction of its subtotal."""
    return f"total_discount > {literal(threshold)} * order_subtotal"


def promotion_valid_at(timestamp: str) -> str:
    """Check whether a promotion is valid at `timestamp`. It expires just after 00:00:00 on its end date."""
    return f"({timestamp} >= {midnight('start_date')} AND {timestamp} <= {midnight('end_date')})"


def amount_due(is_failed: str) -> str:
    """Return an order's payment amount: 0 if the payment failed, otherwise the full `order_total`."""
    return f"if({is_failed}, 0, order_total)"


def capped_refund(items_total: str, amount_paid: str) -> str:
    """Calculate a refund as the total of the returned items, capped at the amount paid for the order."""
    return chargeable_amount(f"least({items_total}, {amount_paid})")
