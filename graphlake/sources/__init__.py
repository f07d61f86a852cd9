"""Readers for tables, journals, operator-supplied lists and graph files."""
