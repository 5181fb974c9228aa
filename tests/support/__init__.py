"""Test helpers: synthetic tables, row comparison and pure-Python reference implementations of queries."""
