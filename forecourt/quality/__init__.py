"""Data quality checks and audits for incoming feeds and stored tables."""
