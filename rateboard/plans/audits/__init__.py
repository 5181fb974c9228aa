"""Data quality checks for the quote history and incoming rows."""
