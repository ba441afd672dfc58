"""Calendar arithmetic on wall-clock timestamps, independent of the session time zone."""


def day_of(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def month_of(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc({day_of(timestamp)}, 'MM')"


def midnight(day: str) -> str:
    """Convert a date to a TIMESTAMP_NTZ at 00:00:00."""
    return f"CAST({day} AS TIMESTAMP_NTZ)"


def hour_of(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"timestampadd(HOUR, hour({timestamp}), {midnight(day_of(timestamp))})"


def month_number(day: str) -> str:
    """Return a month index that increases by one per calendar month, across years."""
    return f"(12 * year({day}) + month({day}))"
