"""Structured Streaming jobs that keep interactions, monthly revenue and rating cells current."""
