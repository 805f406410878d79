"""Geospatial analysis jobs."""
