"""Transformations from raw lines through bronze and silver to the gold star schema and its checks."""
