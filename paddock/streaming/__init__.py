"""Continuous application of deliveries with Structured Streaming."""
