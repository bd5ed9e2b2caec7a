"""Models trained on the order history: delivery risk, freight, categories, demand and customers."""
