"""Schemas, table reading, delivered CSV parsing and sinks."""
