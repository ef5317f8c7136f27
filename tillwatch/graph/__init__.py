"""Analytics on the customer-merchant graph."""
