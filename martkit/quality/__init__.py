"""Data tests, reconciliations, audits and column profiles."""
