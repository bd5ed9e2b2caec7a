"""Order, customer, seller and market basket analytics."""
