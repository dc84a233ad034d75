"""Readers of the raw line tables, record framing, text sinks and data generators."""
