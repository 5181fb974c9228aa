"""Price board queries."""
