"""Structured Streaming jobs over the topic of live flight messages."""
