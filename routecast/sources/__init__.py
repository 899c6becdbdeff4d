"""Data sources and sinks. Nothing in this package overwrites or deletes a file."""
