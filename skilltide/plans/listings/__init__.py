"""Posting lifecycle across fetches."""
