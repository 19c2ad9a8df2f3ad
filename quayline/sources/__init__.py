"""Readers and writers for raw tables, incoming CSV files, CSV exports and the warehouse."""
