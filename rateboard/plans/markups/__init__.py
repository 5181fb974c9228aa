"""Markups and markup change requests."""
