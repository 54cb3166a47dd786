"""Structured Streaming forms of the operators and helpers to run them to completion."""
