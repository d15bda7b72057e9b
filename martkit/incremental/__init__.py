"""Incremental loads that update stored tables without a full refresh."""
