"""Ingestion of deliveries into the staging tables, and maintenance of those tables."""
