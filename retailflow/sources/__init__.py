"""Data sources and sinks: topics, input datasets, lake tables and scratch space."""
