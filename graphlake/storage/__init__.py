"""Storage utilities for metadata files, scratch tables and output directories."""
