"""Readers and writers for stored tables, CSV files, weather API responses and SQL databases."""
