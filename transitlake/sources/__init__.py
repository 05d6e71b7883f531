"""Readers of the listing tables, delivered CSV files and the processed zone."""
