"""Queries over the large skill catalog, including discovery of missing terms."""
