"""File-based warehouse imports and exports: samples, anonymised extracts and CSV seeds."""
