"""Models trained on historical flights: predictions, forecasts, route clusters and adjusted effects."""
