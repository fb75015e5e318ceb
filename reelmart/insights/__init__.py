"""Analytics beyond the dashboard: customer behaviour, graph analysis and approximate aggregates."""
