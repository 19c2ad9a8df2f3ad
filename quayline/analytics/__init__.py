"""Analyses that supplement the reports. Each takes silver order lines and returns a DataFrame."""
