"""Staging relations, facts, snapshots, dimensions and aggregates."""
