"""Structured Streaming jobs over the ``tweets`` topic."""
