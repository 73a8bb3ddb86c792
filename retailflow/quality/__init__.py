"""Data quality: event validation, deduplication and audits."""
