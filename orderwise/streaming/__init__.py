"""Structured Streaming versions of the live dashboards and the sync queue."""
