"""Outputs: text lines, durable alert tables, keyed upserts and HTTP endpoints."""
