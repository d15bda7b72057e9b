"""Dimensional marts, lifecycle histories, metrics and data tests for a tour-booking marketplace."""
