"""Queries over the currency pair graph."""
