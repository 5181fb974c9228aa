"""Time-series price aggregations."""
