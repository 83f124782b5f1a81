"""Structured Streaming jobs over the inbox and the two live feeds."""
