"""Approximate queries for very large logs, using fixed-size sketches and sampling."""
