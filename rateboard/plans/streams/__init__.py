"""Queries that replay the input logs through the streaming jobs."""
