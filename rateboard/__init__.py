"""Currency and gold price boards on Spark: ingest the feed, store the history, publish prices."""

__version__ = "0.1.0"
