"""Structured Streaming drivers: feed batches arriving as a file stream."""
