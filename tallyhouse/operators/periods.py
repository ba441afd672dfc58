"""Binned range joins between dated events and periods, avoiding a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import named_columns

BIN_DAYS = 16

# Dates outside this range are clamped to the first or last bin, which bounds the replication of
# open-ended periods (e.g. ending 9999-12-31). Join results are still exact.
MIN_BINNED_DATE = "DATE '2000-01-01'"
MAX_BINNED_DATE = "DATE '2060-01-01'"


def _bucket(day: str) -> str:
    return f"unix_date(least(greatest({day}, {MIN_BINNED_DATE}), {MAX_BINNED_DATE})) DIV {BIN_DAYS}"


def join_periods(
    events: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    day: str,
    first_day: str = "start_date",
    last_day: str = "end_date",
) -> DataFrame:
    """Join each event to the periods that match on `on` and contain its `day` (bounds inclusive).

    Dates are binned, and each period is replicated for every bin it overlaps. Adding the bin to the
    join key distributes hot keys across tasks and compares each event only with nearby periods.

    A sort-merge join is forced because Spark estimates the size of `periods` before the explode,
    and would otherwise broadcast a table that takes hundreds of megabytes on every executor.
    """
    bins_expr = f"explode(sequence({_bucket(first_day)}, {_bucket(last_day)}))"
    binned_periods = periods.filter(f"{first_day} <= {last_day}").select(
        "*", *named_columns(_bucket=bins_expr)
    )
    return (
        events.select("*", *named_columns(_bucket=_bucket(day)))
        .join(binned_periods.hint("merge"), [*on, "_bucket"])
        .filter(f"{day} >= {first_day} AND {day} <= {last_day}")
        .drop("_bucket")
    )


def find_overlapping_periods(
    periods: DataFrame, on: Sequence[str], period_id: str
) -> DataFrame:
    """Find pairs of periods that match on `on` and whose `start_date` to `end_date` ranges share at least one day.

    Two periods overlap if and only if one starts within the other, so only start dates are joined.
    Returns `on`, `lower_id`, `higher_id`, `overlap_start` and `overlap_end`.
    """
    starts = periods.select(
        *on,
        *named_columns(
            later_id=period_id, overlap_start="start_date", later_end="end_date"
        ),
    )
    earlier_periods = periods.select(
        *on, "start_date", "end_date", *named_columns(earlier_id=period_id)
    )
    return (
        join_periods(
            starts.filter("overlap_start <= later_end"),
            earlier_periods,
            on,
            "overlap_start",
        )
        .filter("start_date < overlap_start OR earlier_id < later_id")
        .select(
            *on,
            *named_columns(
                lower_id="least(earlier_id, later_id)",
                higher_id="greatest(earlier_id, later_id)",
            ),
            "overlap_start",
            *named_columns(overlap_end="least(end_date, later_end)"),
        )
    )
