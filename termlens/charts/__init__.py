"""Datasets for the dashboard charts. Null groups are excluded because they cannot be plotted on an axis."""
