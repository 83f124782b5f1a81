"""Batch jobs that load the raw tables and keep the hourly fact table in sync with them."""
