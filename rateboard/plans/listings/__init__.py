"""Listings and exports of the quote history."""
