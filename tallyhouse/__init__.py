"""Tallyhouse: ingestion, validation, accounting and analytics for multi-store retail data on Spark."""

from tallyhouse.session import build_session
from tallyhouse.sources.shop import open_shop, register_views

__all__ = ["build_session", "open_shop", "register_views"]
