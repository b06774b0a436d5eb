"""Readers for the intake tables."""

from fileintake.sources.tables import Tables, read_stream, read_table

__all__ = ["Tables", "read_stream", "read_table"]
