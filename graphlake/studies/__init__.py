"""Analyses of a published dataset: visits, commits, files, contributors and integrity audits."""
