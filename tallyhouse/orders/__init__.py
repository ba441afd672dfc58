"""Order business rules as DataFrame transformations: pricing, promotions, payment, numbering and refunds."""
