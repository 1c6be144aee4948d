"""Structured Streaming jobs over the trip change feed and the event feed."""
