"""Data quality: schema constraints, validation checks, and audits of orders, payments and returns."""
