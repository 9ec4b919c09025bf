"""Data sources: stored tables, provider responses and topic messages."""
