"""Incremental ingestion of daily sales deliveries."""
