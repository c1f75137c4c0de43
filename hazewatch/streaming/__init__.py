"""Incremental jobs over Structured Streaming and the touched-date refresh they share."""
