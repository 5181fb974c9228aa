"""Quote feed parsing and ingestion."""
