"""Flight on-time analytics on Spark: load, label, train, score and count by route."""

__version__ = "0.1.0"
