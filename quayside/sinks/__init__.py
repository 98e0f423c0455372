"""Sinks: files, tables and delivery to external systems."""
