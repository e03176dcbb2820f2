"""Geospatial analysis of charge points: positions, density, coverage and site clustering."""
