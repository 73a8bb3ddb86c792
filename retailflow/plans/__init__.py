"""Batch jobs that move data between topics, lake layers, the catalog and the warehouse."""
