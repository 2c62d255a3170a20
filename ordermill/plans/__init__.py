"""Batch jobs that load deliveries and refresh derived tables."""
