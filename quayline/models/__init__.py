"""Explanatory and predictive statistical models built on silver lines."""
