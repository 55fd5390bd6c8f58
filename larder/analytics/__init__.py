"""Reports on prices, promotions, products, stores and case counts."""
