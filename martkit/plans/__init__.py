"""Warehouse model definitions, their dependencies, and build and test orchestration."""
