"""Reproducible random assignment and sampling of customers, orders and products."""
