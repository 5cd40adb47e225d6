"""Ingestion of the portal's text exports into typed tables."""
