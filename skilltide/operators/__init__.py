"""Reusable DataFrame transformations for the pipeline layers and analyses."""
