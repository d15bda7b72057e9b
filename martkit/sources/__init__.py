"""Reading raw tables and publishing results."""
