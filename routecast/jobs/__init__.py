"""Batch jobs whose sources and sinks are supplied by the caller."""
