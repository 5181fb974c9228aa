"""Data sources and sinks: input tables, the store, JSON exports and databases."""
