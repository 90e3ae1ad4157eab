"""Validation of staged loans arriving as a stream."""
