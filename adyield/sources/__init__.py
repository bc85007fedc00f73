"""Declared schemas, table readers and CSV sources/sinks."""
