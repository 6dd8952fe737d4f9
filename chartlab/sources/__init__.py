"""Readers for raw pages, entries and API responses, plus table and file I/O."""
