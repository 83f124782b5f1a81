"""Read-only reports for the dashboard and for analysts."""
