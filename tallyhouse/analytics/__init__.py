"""Business reports on stores, customers, promotions, products and categories."""
