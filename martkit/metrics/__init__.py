"""Measure, dimension and metric definitions, and the reports built on them."""
