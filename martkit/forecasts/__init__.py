"""Risk scoring and forecasting models trained on historical marketplace data."""
