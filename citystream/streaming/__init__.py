"""Checkpointed Structured Streaming jobs over broker records or file streams."""
