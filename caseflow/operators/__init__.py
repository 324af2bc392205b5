"""Reusable DataFrame operators: versions, last rows, positions, labels, checks."""
