"""Exact analyses beyond the standard reports: engagement, courses, curriculum and statistical tests."""
