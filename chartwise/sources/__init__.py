"""Readers for chart tables and export files, and writers for results."""

from chartwise.sources.tables import load_table

__all__ = ["load_table"]
