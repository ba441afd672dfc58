"""Exact money arithmetic. Amounts are decimals or integer cents, and ties round away from zero."""

ONE_CENT = "0.01"


def amount(sql: str) -> str:
    """Cast to a reporting amount, rounded to two decimal places."""
    return f"CAST({sql} AS DECIMAL(18, 2))"


def amount_or_zero(sql: str) -> str:
    """Cast to a reporting amount, treating null as 0."""
    return amount(f"coalesce({sql}, 0)")


def to_cents(sql: str) -> str:
    """Convert a stored amount to integer cents, which Spark sums about twice as fast as wide decimals.

    Amounts of up to 15 digits take a fast path through DOUBLE, which is exact in that range.
    """
    return f"if(abs(DOUBLE({sql})) < 1E13, BIGINT(rint(100 * DOUBLE({sql}))), BIGINT(100 * {sql}))"


def from_cents(sql: str) -> str:
    """Convert integer cents to a reporting amount."""
    return amount(f"CAST({sql} AS DECIMAL(18)) * {ONE_CENT}")


def total(sql: str) -> str:
    """Sum a stored amount exactly. The result is null if there are no non-null values."""
    return from_cents(f"sum({to_cents(sql)})")


def chargeable_amount(sql: str) -> str:
    """Round a charge or refund to cents and clamp negative values to 0, preserving nulls."""
    return amount(f"if(({sql}) < 0, 0, {sql})")


def ratio(numerator: str, denominator: str) -> str:
    """Divide two amounts or counts, returning null if the denominator is 0.

    Dividing wide sums directly makes Spark reduce the scale to 6, and rounding that to two decimal
    places could be off by a cent. Narrowing the operands first keeps a scale of 18.
    """
    return f"try_divide(CAST({numerator} AS DECIMAL(20, 2)), {amount(denominator)})"


def average(total_amount: str, count: str) -> str:
    """Divide a total by a count, rounded to two decimal places."""
    return amount(ratio(total_amount, count))


def exact_percent(part: str, whole: str) -> str:
    """Return an unrounded percentage, or null if `whole` is 0."""
    return ratio(f"100 * ({part})", whole)


def percent(part: str, whole: str) -> str:
    """Return a percentage rounded to two decimal places, or null if `whole` is 0."""
    return amount(exact_percent(part, whole))


def pro_rata(order_amount: str, part: str, whole: str) -> str:
    """Prorate an order-level amount by `part` / `whole` to 12 decimal places, or return null if `whole` is 0."""
    product = f"CAST({amount(order_amount)} * {amount(part)} AS DECIMAL(28, 4))"
    return f"try_divide({product}, {amount(whole)})"
